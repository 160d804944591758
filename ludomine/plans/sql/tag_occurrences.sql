-- Every set of up to three tags of every game.
-- uses: tag_transactions
WITH tags AS (SELECT game_id, unnest(item_list) AS tag FROM tag_transactions)
SELECT game_id, [tag] AS item_list FROM tags
UNION ALL SELECT game_id, [a.tag, b.tag] FROM tags a JOIN tags b USING (game_id) WHERE a.tag < b.tag
UNION ALL SELECT game_id, [a.tag, b.tag, c.tag]
FROM tags a JOIN tags b USING (game_id) JOIN tags c USING (game_id) WHERE a.tag < b.tag AND b.tag < c.tag
