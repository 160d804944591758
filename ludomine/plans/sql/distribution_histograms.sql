-- uses: cleaned_games
WITH owners AS (SELECT greatest(num_owned, 0)::DOUBLE AS owned FROM cleaned_games WHERE num_owned IS NOT NULL),
points(series, bins, x) AS (
    SELECT 'year', 40, year_published::DOUBLE FROM cleaned_games WHERE year_published BETWEEN 1900 AND 2021
    UNION ALL SELECT 'weight', 30, game_weight FROM cleaned_games WHERE game_weight IS NOT NULL
    UNION ALL SELECT 'owned', 60, owned FROM owners
    UNION ALL SELECT 'owned_log_40', 40, ln(1 + owned) FROM owners
    UNION ALL SELECT 'owned_log_60', 60, ln(1 + owned) FROM owners),
every_bin AS (
    SELECT series, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
        unnest(range(bins))::INT AS bin_no
    FROM points GROUP BY series, bins)
SELECT series, bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge, lo + (bin_no + 1) * (hi - lo) / bins AS upper_edge,
    count(*) FILTER (least(floor((x - lo) * bins / (hi - lo)), bins - 1) = bin_no) AS n_games
FROM every_bin JOIN points USING (series, bins) GROUP BY series, bin_no, lo, hi, bins
