-- uses: property_rules
SELECT * EXCLUDE (lhs_items),
    row_number() OVER (PARTITION BY min_conf ORDER BY lift DESC, confidence DESC, support DESC, lhs, rhs)::INT AS place
FROM (SELECT unnest([0.3, 0.4, 0.5, 0.6])::DOUBLE AS min_conf, * FROM property_rules)
WHERE confidence >= min_conf QUALIFY place <= 5000
