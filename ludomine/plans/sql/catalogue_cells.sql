-- Every cell of the catalogue as text, null where it is missing, with its column's kind.
-- uses: csv_export_round_trip
SELECT column_name, cell,
    CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float' ELSE 'integer' END AS value_type
FROM (SELECT COLUMNS(*)::VARCHAR FROM csv_export_round_trip)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE games) USING (column_name)
