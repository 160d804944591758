SELECT *, NULL::BIGINT AS update_id FROM games ANTI JOIN game_updates USING (game_id)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at, received_at) FROM game_updates
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY coalesce(sent_at, received_at) DESC, update_id DESC) = 1
