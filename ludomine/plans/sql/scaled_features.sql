-- uses: feature_values, stratified_split
WITH medians AS (
    SELECT *, median(x) FILTER (split_name = 'train') OVER (PARTITION BY feature) AS fill
    FROM feature_values JOIN stratified_split USING (game_id)),
filled AS (SELECT * REPLACE (if(fill IS NULL, 0, coalesce(x, fill)) AS x) FROM medians),
moments AS (
    SELECT feature, favg(x) AS m, if(min(x) = max(x), 1, stddev_pop(x)) AS s
    FROM filled WHERE split_name = 'train' GROUP BY feature)
SELECT game_id, feature, split_name,
    if(is_binary, x, (x - m) / s) AS x_plain, if(is_binary, x, x - m) / s AS x_scaled
FROM filled JOIN moments USING (feature)
