-- uses: scaled_features, stratified_split
WITH training AS (
    SELECT * FROM scaled_features JOIN stratified_split USING (game_id, split_name) WHERE split_name = 'train'),
variances AS (SELECT var_pop(x_scaled) AS v FROM training GROUP BY feature),
model AS (
    SELECT rating_class AS candidate, feature, count(*) AS size, avg(x_scaled) AS m,
        var_pop(x_scaled) + 1e-9 * (SELECT max(v) FROM variances) AS v
    FROM training GROUP BY rating_class, feature),
scores AS (
    SELECT game_id, candidate, ln(size) - fsum(if(v = 0, 0, ln(v) + (x_scaled - m) ** 2 / v)) / 2 AS score
    FROM scaled_features JOIN model USING (feature) WHERE split_name = 'test' GROUP BY game_id, candidate, size),
odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY game_id)) AS odds FROM scores),
chances AS (SELECT *, odds.odds / sum(odds.odds) OVER (PARTITION BY game_id) AS p FROM odds)
SELECT game_id, rating_class, first(candidate ORDER BY p DESC, candidate) AS predicted_class,
    sum(if(candidate = 'low' AND p >= 1e-12, p, 0)) AS p_low,
    sum(if(candidate = 'medium' AND p >= 1e-12, p, 0)) AS p_medium,
    sum(if(candidate = 'high' AND p >= 1e-12, p, 0)) AS p_high
FROM chances JOIN stratified_split USING (game_id) GROUP BY game_id, rating_class
