-- uses: catalogue_cells
SELECT column_name AS variable_name, value_type,
    min(if(value_type = 'text', NULL, cell)::DOUBLE) AS min_value,
    max(if(value_type = 'text', NULL, cell)::DOUBLE) AS max_value,
    round(100 * (count(*) - count(cell)) / count(*), 2) AS missing_pct
FROM catalogue_cells
WHERE regexp_matches(column_name, '^(rank|cat)_') OR column_name IN (
    'game_id', 'year_published', 'game_weight', 'min_players', 'max_players', 'num_owned', 'num_user_ratings',
    'mfg_playtime', 'com_age_rec', 'family_name', 'rating')
GROUP BY column_name, value_type
