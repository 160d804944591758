-- uses: repaired_games, rating_labels
WITH targets AS (
    SELECT game_id, ln(1 + if(num_owned < 0, 0, num_owned)::DOUBLE) AS num_owned, game_weight
    FROM repaired_games SEMI JOIN rating_labels USING (game_id)),
shuffled AS (
    SELECT *, row_number() OVER (PARTITION BY target_name ORDER BY md5('42:' || game_id), game_id) AS place,
        ceil(count(*) OVER (PARTITION BY target_name) / 5) AS n_test
    FROM targets UNPIVOT (y FOR target_name IN (num_owned, game_weight)))
SELECT target_name, game_id, y, if(place <= n_test, 'test', 'train') AS split_name,
    if(place <= n_test, NULL, ntile(4) OVER (PARTITION BY target_name, place <= n_test ORDER BY place) - 1)::INT AS fold
FROM shuffled
