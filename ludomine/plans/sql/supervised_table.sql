-- uses: feature_values, repaired_games, rating_labels
WITH cells AS (
    SELECT game_id, feature, x FROM feature_values
    UNION ALL SELECT game_id, 'game_weight', game_weight FROM repaired_games
    UNION ALL SELECT game_id, 'num_owned', num_owned FROM repaired_games)
SELECT *
FROM (SELECT game_id, rating_class, feature, x FROM cells JOIN rating_labels USING (game_id))
PIVOT (max(x) FOR feature IN (
    year_published, game_weight, com_weight, min_players, max_players, com_age_rec, language_ease, best_players,
    num_owned, num_want, num_wish, num_weight_votes, mfg_playtime, com_min_playtime, com_max_playtime, mfg_age_rec,
    num_user_ratings, num_comments, num_alternates, num_expansions, num_implementations, is_reimplementation,
    crowdfunded, cat_strategy, cat_family, cat_social, cat_conflict, cat_abstract, cat_story, cat_children, cat_postal))
