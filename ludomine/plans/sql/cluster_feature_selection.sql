-- uses: prepared_values
SELECT feature, count(x) AS n_values,
    CASE
        WHEN feature = 'game_id' THEN 'identifier'
        WHEN feature || '_log1p' IN (SELECT feature FROM prepared_values) THEN 'has_log'
        WHEN starts_with(feature, 'rank_') THEN 'rank'
        WHEN count(x) < 50 THEN 'sparse'
        WHEN min(x) = max(x) THEN 'constant'
        ELSE 'selected'
    END AS verdict
FROM prepared_values GROUP BY feature
