-- uses: prepared_values, cluster_feature_selection
WITH filled AS (
    SELECT id AS game_id, feature, coalesce(x, median(x) OVER (PARTITION BY feature)) AS filled_value
    FROM prepared_values JOIN cluster_feature_selection USING (feature) WHERE verdict = 'selected')
SELECT *, (filled_value - avg(filled_value) OVER same_feature) / stddev_pop(filled_value) OVER same_feature AS z
FROM filled WINDOW same_feature AS (PARTITION BY feature)
