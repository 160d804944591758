WITH spellings AS (
    SELECT game_id, lower(regexp_replace(rating, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS word FROM games)
SELECT game_id,
    CASE
        WHEN word = 'l' OR contains(word, 'low') THEN 'low'
        WHEN word IN ('m', 'med', 'mid') OR contains(word, 'medium') THEN 'medium'
        WHEN word = 'h' OR contains(word, 'high') THEN 'high'
    END AS rating_class,
    (rating_class = 'low')::INT AS is_low,
    (rating_class = 'medium')::INT AS is_medium,
    (rating_class = 'high')::INT AS is_high
FROM spellings WHERE rating_class IS NOT NULL
