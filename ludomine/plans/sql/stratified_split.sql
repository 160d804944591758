-- uses: rating_labels
WITH shuffled AS (
    SELECT game_id, rating_class,
        row_number() OVER (PARTITION BY rating_class ORDER BY md5('42:' || game_id), game_id)
            - round(count(*) OVER (PARTITION BY rating_class) / 5)::BIGINT - 1 AS train_index
    FROM rating_labels)
SELECT game_id, rating_class, if(train_index < 0, 'test', 'train') AS split_name,
    if(train_index < 0, NULL, train_index % 4)::INT AS fold
FROM shuffled
