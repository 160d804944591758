-- The numeric columns of the prepared table in long form.
-- uses: prepared_games
SELECT * FROM (SELECT game_id AS id, COLUMNS(* EXCLUDE (rating))::DOUBLE FROM prepared_games)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (id))))
