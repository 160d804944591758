-- uses: property_rules
WITH points AS (
    SELECT series, x FROM (FROM property_rules WHERE confidence >= 0.4) UNPIVOT (x FOR series IN (confidence, lift))),
every_bin AS (
    SELECT series, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
        unnest(range(30))::INT AS bin_no
    FROM points GROUP BY series)
SELECT series, bin_no, lo + bin_no * (hi - lo) / 30 AS lower_edge, lo + (bin_no + 1) * (hi - lo) / 30 AS upper_edge,
    count(*) FILTER (least(floor((x - lo) * 30 / (hi - lo)), 29) = bin_no) AS n_rules
FROM every_bin JOIN points USING (series) GROUP BY series, bin_no, lo, hi
