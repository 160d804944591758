-- uses: cluster_features, cluster_sizes
WITH overall AS (
    SELECT feature, avg(filled_value) AS global_mean, stddev_samp(filled_value) AS deviation
    FROM cluster_features GROUP BY feature)
SELECT cluster_id, feature, avg(filled_value) AS cluster_mean, global_mean,
    abs(cluster_mean - global_mean) / deviation AS abs_z_diff
FROM cluster_features JOIN overall USING (feature) JOIN games USING (game_id)
JOIN cluster_sizes ON games.family_name IS NOT DISTINCT FROM cluster_sizes.family_name
GROUP BY cluster_id, feature, global_mean, deviation
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY round(abs_z_diff, 9) DESC, feature) <= 12
