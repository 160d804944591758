-- uses: catalogue_cells
WITH gaps AS (
    SELECT column_name AS variable_name, count(*) - count(cell) AS n_missing, 100 * n_missing / count(*) AS missing_pct
    FROM catalogue_cells GROUP BY column_name)
SELECT gaps.*, row_number() OVER (ORDER BY n_missing DESC, variable_name)::INT AS place,
    coalesce(decision, '') AS decision, coalesce(justification, '') AS justification
FROM gaps LEFT JOIN variable_notes USING (variable_name)
