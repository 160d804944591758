-- uses: cleaned_games
SELECT game_id, game_weight, ln(1 + greatest(num_user_ratings, 0)::DOUBLE) AS num_user_ratings_log1p
FROM cleaned_games WHERE game_weight IS NOT NULL AND num_user_ratings IS NOT NULL
