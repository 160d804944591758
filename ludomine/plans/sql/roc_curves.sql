-- uses: scored_cases
SELECT DISTINCT forecaster, curve, score AS threshold,
    (sum(positive) OVER at_least)::BIGINT AS n_true_positive,
    (sum(1 - positive) OVER at_least)::BIGINT AS n_false_positive,
    sum(positive) OVER at_least / nullif(sum(positive) OVER whole, 0) AS tpr,
    sum(1 - positive) OVER at_least / nullif(sum(1 - positive) OVER whole, 0) AS fpr
FROM scored_cases
WINDOW whole AS (PARTITION BY forecaster, curve), at_least AS (PARTITION BY forecaster, curve ORDER BY score DESC)
