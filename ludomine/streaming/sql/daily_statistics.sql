WITH cells AS (
    SELECT timezone('UTC', coalesce(sent_at, received_at))::DATE AS sent_day, variable_name,
        if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT DISTINCT ON (update_id) * FROM game_updates) UNPIVOT INCLUDE NULLS (raw FOR variable_name IN (
        year_published, game_weight, min_players, max_players, com_age_rec,
        num_owned, num_want, num_wish, num_user_ratings, mfg_playtime)))
SELECT sent_day, variable_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM cells GROUP BY sent_day, variable_name
