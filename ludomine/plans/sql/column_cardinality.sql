-- uses: catalogue_cells
WITH cells AS (
    SELECT column_name, value_type,
        CASE WHEN value_type <> 'float' THEN cell WHEN cell IN ('0.0', '-0.0') THEN '0' WHEN cell = '1.0' THEN '1'
             ELSE cell END AS cell
    FROM catalogue_cells)
SELECT column_name, count(cell) AS n_values, count(DISTINCT cell) AS n_distinct,
    value_type <> 'text' AS is_numeric, n_distinct <= 1 AS is_constant,
    is_numeric AND coalesce(bool_and(cell IN ('0', '1')), true) AS only_zero_one,
    coalesce(bool_and(cell IN ('0', '1')), false) AS is_binary
FROM cells GROUP BY column_name, value_type
