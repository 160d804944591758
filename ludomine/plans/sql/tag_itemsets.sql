-- uses: tag_transactions, tag_occurrences
SELECT item_list, len(item_list)::INT AS n_items, count(*) AS support_count,
    count(*) / (SELECT count(*) FROM tag_transactions) AS support
FROM tag_occurrences GROUP BY item_list HAVING 100 * count(*) >= (SELECT count(*) FROM tag_transactions)
