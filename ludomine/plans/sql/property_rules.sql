-- Every rule with a support of at least 2%.
-- uses: property_sets
WITH splits AS (SELECT *, unnest(items) AS rhs FROM property_sets WHERE len(items) > 1 AND 50 * c >= n)
SELECT l.items AS lhs_items, array_to_string(l.items, ' & ') AS lhs, rhs, s.c / s.n AS support, s.c / l.c AS confidence,
    (s.c * s.n) / (l.c * r.c) AS lift, l.c / s.n AS lhs_support, r.c / s.n AS rhs_support, len(l.items)::INT AS len_lhs
FROM splits s
JOIN property_sets l ON l.items = list_filter(s.items, lambda item: item <> rhs)
JOIN property_sets r ON r.items = [rhs]
