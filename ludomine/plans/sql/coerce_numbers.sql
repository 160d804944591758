-- uses: sheet_cells
WITH cells AS (
    SELECT * FROM sheet_cells
    WHERE column_name NOT IN
        ('game_id', 'game_name', 'description', 'good_players', 'family_name', 'image_path', 'rating')),
counts AS (
    SELECT row_id, count_if(is_missing)::INT AS n_missing,
        count_if(NOT is_missing AND number IS NULL)::INT AS n_unparsable
    FROM cells GROUP BY row_id)
SELECT *
FROM (SELECT row_id, column_name, number FROM cells) PIVOT (max(number) FOR column_name IN (
    year_published, game_weight, com_weight, min_players, max_players, com_age_rec, language_ease, best_players,
    num_owned, num_want, num_wish, num_weight_votes, mfg_playtime, com_min_playtime, com_max_playtime, mfg_age_rec,
    num_user_ratings, num_comments, num_alternates, num_expansions, num_implementations, is_reimplementation,
    crowdfunded, rank_strategy, rank_family, rank_social, rank_conflict, rank_abstract, rank_story, rank_children,
    rank_postal, cat_strategy, cat_family, cat_social, cat_conflict, cat_abstract, cat_story, cat_children, cat_postal))
JOIN counts USING (row_id)
