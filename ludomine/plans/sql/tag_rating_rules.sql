-- uses: rating_labels, tag_occurrences
WITH classes AS (
    SELECT rating_class, count(*) AS r, sum(count(*)) OVER () AS n FROM rating_labels GROUP BY rating_class),
counts AS (
    SELECT item_list AS lhs, rating_class, count(*) AS c, sum(count(*)) OVER (PARTITION BY item_list) AS l
    FROM tag_occurrences JOIN rating_labels USING (game_id) WHERE len(item_list) <= 2 GROUP BY item_list, rating_class)
SELECT lhs, rating_class, c AS support_count, c / n AS support, c / l AS confidence, (c * n) / (l * r) AS lift
FROM counts JOIN classes USING (rating_class) WHERE 100 * c >= n AND 5 * c >= 2 * l
