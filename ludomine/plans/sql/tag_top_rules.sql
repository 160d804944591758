-- uses: tag_transactions, tag_itemsets
WITH splits AS (
    SELECT *, unnest(item_list) AS rhs, (SELECT count(*) FROM tag_transactions) AS n
    FROM tag_itemsets WHERE n_items > 1),
rules AS (
    SELECT l.item_list AS lhs, rhs, s.support, s.support_count / l.support_count AS confidence,
        (s.support_count * n) / (l.support_count * r.support_count) AS lift,
        l.support AS lhs_support, r.support AS rhs_support
    FROM splits s
    JOIN tag_itemsets l ON l.item_list = list_filter(s.item_list, lambda tag: tag <> rhs)
    JOIN tag_itemsets r ON r.item_list = [rhs])
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, support DESC, lhs, rhs)::INT AS place, *,
    count(*) OVER () AS n_rules_total
FROM rules WHERE confidence >= 0.3 QUALIFY place <= 5000
