-- uses: finite_games, measure_values, quantile_bins
WITH numbers AS (
    SELECT * FROM (
        SELECT game_id,
            COLUMNS(* EXCLUDE (game_id, game_name, description, good_players, family_name, image_path, rating))::DOUBLE
        FROM finite_games)
    UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (game_id))))),
items(game_id, item) AS (
    SELECT game_id, name || '=1' FROM numbers QUALIFY bool_and(x IN (0, 1)) OVER (PARTITION BY name) AND x = 1
    UNION ALL
    SELECT game_id, variable_name || '=' || bin_label FROM measure_values JOIN quantile_bins USING (variable_name)
    WHERE variable_name IN ('mfg_playtime', 'num_owned', 'year_published', 'num_user_ratings')
        AND (bin_label = 'Q1' OR x > lower_edge) AND x <= upper_edge
    UNION ALL
    SELECT game_id, 'rating=' || rating FROM games WHERE rating <> '')
SELECT game_id, coalesce(list(item ORDER BY item) FILTER (item IS NOT NULL), [])[:60] AS item_list,
    len(item_list)::INT AS n_items
FROM games LEFT JOIN items USING (game_id) GROUP BY game_id
