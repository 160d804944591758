-- The model features of the labelled games in long form, before filling and scaling.
-- uses: repaired_games, rating_labels
WITH cells AS (
    SELECT *,
        coalesce(bool_and(raw IN (0, 1)) OVER (PARTITION BY feature), false) AS is_binary,
        starts_with(feature, 'num_') AND min(raw) OVER (PARTITION BY feature) >= 0 AS is_count
    FROM (
        SELECT game_id, COLUMNS(lambda c: NOT regexp_matches(
            c, '^(game_|rank_|rating|description|good_players|family_name|image_path|num_owned)|_missing$'))::DOUBLE
        FROM repaired_games SEMI JOIN rating_labels USING (game_id))
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (game_id)))))
SELECT game_id, feature, is_binary,
    CASE WHEN is_binary THEN coalesce(raw, 0) WHEN is_count THEN ln(1 + raw) ELSE raw END AS x
FROM cells
