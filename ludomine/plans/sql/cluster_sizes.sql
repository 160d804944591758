SELECT if(family_name IS NULL, -1, row_number() OVER (ORDER BY family_name NULLS LAST) - 1)::INT AS cluster_id,
    family_name, count(*) AS n_games, 100 * count(*) / (SELECT count(*) FROM games) AS pct
FROM games GROUP BY family_name
