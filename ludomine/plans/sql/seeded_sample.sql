SELECT game_id, row_number() OVER (ORDER BY md5('42:' || game_id), game_id)::INT AS sample_no, game_name, rating
FROM games QUALIFY sample_no <= 1500
