-- uses: finite_games
SELECT * REPLACE (
    nullif(game_name, '') AS game_name, nullif(description, '') AS description,
    nullif(good_players, '') AS good_players, nullif(family_name, '') AS family_name,
    nullif(image_path, '') AS image_path, nullif(rating, '') AS rating)
FROM finite_games
