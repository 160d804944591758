-- The rank-sum form of the area.
-- uses: scored_cases
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY forecaster, curve ORDER BY score)
        + (count(*) OVER (PARTITION BY forecaster, curve, score) - 1) / 2 AS middle_rank
    FROM scored_cases)
SELECT forecaster, curve, sum(positive)::BIGINT AS n_positive, count(*) - n_positive AS n_negative,
    (sum(middle_rank * positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY forecaster, curve
