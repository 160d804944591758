-- Every hand-typed cell, with whether it is missing and the number that it spells.
WITH cells AS (
    SELECT *, try_cast(trim(cell, ' ' || chr(9)) AS DOUBLE) AS parsed
    FROM game_sheets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
SELECT row_id, column_name,
    coalesce(cell, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AS is_missing,
    if(regexp_full_match(cell, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AND isfinite(parsed),
       parsed, NULL) AS number
FROM cells
