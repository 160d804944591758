-- uses: sheet_cells
SELECT column_name,
    count_if(NOT is_missing)::BIGINT AS n_values,
    n_values - count(number) AS n_unparsable,
    CASE
        WHEN column_name IN ('game_id', 'game_name', 'description', 'image_path', 'good_players', 'family_name')
            THEN 'excluded'
        WHEN starts_with(column_name, 'rank_') THEN 'rank'
        WHEN column_name IN ('rating', 'num_owned', 'game_weight') THEN 'target'
        WHEN n_unparsable > 0 THEN if(starts_with(column_name, 'cat_'), 'binary', 'text')
        WHEN bool_and(number IN (0, 1)) THEN 'binary'
        ELSE 'numeric'
    END AS column_role,
    column_role IN ('binary', 'numeric') AS is_feature
FROM sheet_cells GROUP BY column_name
