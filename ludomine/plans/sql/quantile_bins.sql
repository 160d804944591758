-- uses: measure_values
WITH sorted AS (
    SELECT variable_name, list(x ORDER BY x) AS xs, count(*) - 1 AS top, unnest([2, 3, 4]) AS k
    FROM measure_values GROUP BY variable_name),
cuts AS (
    SELECT variable_name, k, list_transform(range(k + 1), lambda i:
        xs[i * top // k + 1] + (xs[(i * top + k - 1) // k + 1] - xs[i * top // k + 1]) * (i * top % k) / k) AS edges
    FROM sorted),
bins AS (
    SELECT variable_name, chosen.edges, unnest(range(1, chosen.k + 1)) AS bin
    FROM cuts chosen JOIN cuts quartiles USING (variable_name)
    WHERE quartiles.k = 4 AND chosen.k = list_unique(quartiles.edges) - 1 AND list_unique(chosen.edges) = chosen.k + 1)
SELECT variable_name, 'Q' || bin AS bin_label, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge,
    count(*) FILTER ((bin = 1 OR x > edges[bin]) AND x <= edges[bin + 1]) AS n_games
FROM bins JOIN measure_values USING (variable_name) GROUP BY variable_name, bin, edges
