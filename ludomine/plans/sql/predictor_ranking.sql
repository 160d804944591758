-- uses: feature_values, regression_split
WITH filled AS (
    SELECT target_name, feature, y, coalesce(x, median(x) OVER (PARTITION BY target_name, feature)) AS x
    FROM feature_values JOIN regression_split USING (game_id) WHERE split_name = 'train')
SELECT target_name, feature, corr(y, x) AS correlation,
    row_number() OVER (PARTITION BY target_name ORDER BY round(abs(corr(y, x)), 12) DESC, feature)::INT AS place
FROM filled GROUP BY target_name, feature HAVING min(x) < max(x) AND min(y) < max(y)
