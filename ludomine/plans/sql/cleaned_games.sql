-- uses: repaired_games
SELECT * REPLACE (
    coalesce(min_players, median(min_players) OVER ()) AS min_players,
    coalesce(max_players, median(max_players) OVER ()) AS max_players,
    coalesce(game_weight, median(game_weight) OVER ()) AS game_weight,
    coalesce(mfg_playtime, median(mfg_playtime) OVER ()) AS mfg_playtime,
    coalesce(com_age_rec, median(com_age_rec) OVER ()) AS com_age_rec)
FROM repaired_games
