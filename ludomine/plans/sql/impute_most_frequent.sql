WITH cells AS (
    SELECT * FROM (SELECT game_id, COLUMNS('^(is_re|crowd|cat_|min_players|max_players|mfg_age_rec)') FROM games)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (game_id))))),
modes AS (
    SELECT name, first(x ORDER BY n DESC, x) AS commonest
    FROM (SELECT name, x, count(x) AS n FROM cells GROUP BY ALL) GROUP BY name),
filled AS (
    SELECT game_id, name, coalesce(x, commonest) AS y, count_if(x IS NULL) OVER (PARTITION BY game_id) AS n_gaps,
        count_if(coalesce(x, commonest) IS NULL) OVER (PARTITION BY game_id) AS n_left
    FROM cells JOIN modes USING (name))
SELECT * EXCLUDE (n_gaps, n_left), (n_gaps - n_left)::INT AS n_filled
FROM filled PIVOT (max(y) FOR name IN (
    is_reimplementation, crowdfunded, cat_strategy, cat_family, cat_social, cat_conflict, cat_abstract, cat_story,
    cat_children, cat_postal, min_players, max_players, mfg_age_rec))
