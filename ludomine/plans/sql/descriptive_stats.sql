-- uses: cleaned_games
SELECT variable_name, count(x) AS n_values, round(100 * (count(*) - count(x)) / count(*), 2) AS missing_pct,
    round(avg(x), 4) AS mean_value, round(median(x), 4) AS median_value, round(stddev_samp(x), 4) AS std_value,
    min(x) AS min_value, max(x) AS max_value, if(min(x) < max(x), round(skewness(x), 4), NULL) AS skew
FROM cleaned_games UNPIVOT INCLUDE NULLS (x FOR variable_name IN (
    year_published, game_weight, min_players, max_players, com_age_rec,
    num_owned, num_want, num_wish, num_user_ratings, mfg_playtime))
GROUP BY variable_name
