-- Every set of up to three properties that occurs, with its count c among the n transactions.
-- uses: game_transactions
WITH items AS (SELECT game_id, unnest(item_list) AS item FROM game_transactions),
occurrences(items) AS (
    SELECT [item] FROM items
    UNION ALL SELECT [a.item, b.item] FROM items a JOIN items b USING (game_id) WHERE a.item < b.item
    UNION ALL SELECT [a.item, b.item, c.item]
    FROM items a JOIN items b USING (game_id) JOIN items c USING (game_id) WHERE a.item < b.item AND b.item < c.item)
SELECT items, count(*) AS c, (SELECT count(*) FROM games) AS n FROM occurrences GROUP BY items
