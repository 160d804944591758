-- uses: rating_labels, feature_values
SELECT count(*) AS n_rows, 46 AS cols_original, 36 AS cols_after_clean_and_drops, 8 AS num_cat_cols, 8 AS num_rank_cols,
    coalesce(string_agg(DISTINCT rating, ', ' ORDER BY rating), '') AS rating_classes,
    count(rating_class) AS n_labelled,
    count(*) - count(rating_class) AS n_dropped,
    (SELECT count(DISTINCT feature) FROM feature_values WHERE is_binary)::INT AS n_binary_features,
    (SELECT 29 - count(DISTINCT feature) FROM feature_values WHERE is_binary)::INT AS n_numeric_features
FROM games LEFT JOIN rating_labels USING (game_id)
