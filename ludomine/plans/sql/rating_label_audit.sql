-- uses: rating_labels
SELECT rating, rating_class, rating_class IS NOT NULL AS is_kept, count(*) AS n_games,
    100 * count(*) / (SELECT count(*) FROM games) AS pct
FROM games LEFT JOIN rating_labels USING (game_id) GROUP BY rating, rating_class
