SELECT game_id, coalesce(list(tag ORDER BY tag) FILTER (tag IS NOT NULL), [])[:60] AS item_list,
    count(tag) AS n_tags, n_tags > 60 AS is_cut
FROM (SELECT DISTINCT game_id, nullif(tag_text, '') AS tag FROM game_tags WHERE game_id IS NOT NULL) GROUP BY game_id
