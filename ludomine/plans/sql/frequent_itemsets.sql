-- uses: property_sets
SELECT pct / 100 AS min_sup, array_to_string(items, ' & ') AS itemset, len(items)::INT AS n_items,
    c AS support_count, c / n AS support
FROM (SELECT *, unnest([1, 2, 3]) AS pct FROM property_sets) WHERE 100 * c >= pct * n
