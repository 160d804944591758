-- The known values of the 21 measures in long form.
-- uses: finite_games
SELECT * FROM (
    SELECT game_id, COLUMNS('^(year_|game_weight|com_|min_|max_|language_|best_|num_|mfg_)')::DOUBLE FROM finite_games)
UNPIVOT (x FOR variable_name IN (COLUMNS(* EXCLUDE (game_id))))
