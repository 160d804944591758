-- uses: property_sets, property_rules
SELECT pct / 100 AS min_sup, (SELECT count(*) FROM games) AS n_transactions,
    (SELECT count(*) FROM property_sets WHERE 100 * c >= pct * n) AS n_patterns,
    0.02::DOUBLE AS min_sup_for_rules,
    (SELECT count(*) FROM property_rules WHERE confidence >= 0.3) AS n_rules_minconf_30,
    (SELECT count(*) FROM property_rules WHERE confidence >= 0.4) AS n_rules_minconf_40,
    (SELECT count(*) FROM property_rules WHERE confidence >= 0.5) AS n_rules_minconf_50,
    (SELECT count(*) FROM property_rules WHERE confidence >= 0.6) AS n_rules_minconf_60
FROM (VALUES (1), (2), (3)) levels(pct)
