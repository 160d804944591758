-- Placeholders repaired and marked, with nothing filled in.
-- uses: finite_games
SELECT * REPLACE (
    nullif(min_players, 0)::DOUBLE AS min_players,
    if(max_players = 999, 20, nullif(max_players, 0))::DOUBLE AS max_players,
    nullif(game_weight, 0) AS game_weight,
    if(mfg_playtime > 1440, 1440, nullif(mfg_playtime, 0))::DOUBLE AS mfg_playtime),
    if(g.game_weight = 0, 1, 0) AS game_weight_missing,
    if(g.mfg_playtime = 0, 1, 0) AS mfg_playtime_missing,
    if(g.com_age_rec IS NULL, 1, 0) AS com_age_rec_missing
FROM finite_games g
