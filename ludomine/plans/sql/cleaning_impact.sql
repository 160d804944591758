-- uses: finite_games, repaired_games, cleaned_games
WITH stages AS (
    SELECT 'raw' AS stage, * FROM finite_games
    UNION ALL BY NAME SELECT 'repaired' AS stage, * FROM repaired_games
    UNION ALL BY NAME SELECT 'cleaned' AS stage, * FROM cleaned_games)
SELECT variable_name,
    count(*) FILTER (stage = 'raw' AND x IS NULL) AS n_missing,
    count(*) FILTER (stage = 'raw' AND x = 0 AND variable_name <> 'com_age_rec') AS n_zero,
    count(*) FILTER (variable_name = 'max_players' AND x = 999 AND stage = 'raw'
                     OR variable_name = 'mfg_playtime' AND x > 1440) AS n_capped,
    median(x) FILTER (stage = 'repaired') AS fill_value,
    avg(x) FILTER (stage = 'raw') AS mean_before,
    avg(x) FILTER (stage = 'cleaned') AS mean_after
FROM stages
UNPIVOT INCLUDE NULLS (x FOR variable_name IN (min_players, max_players, game_weight, mfg_playtime, com_age_rec))
GROUP BY variable_name
