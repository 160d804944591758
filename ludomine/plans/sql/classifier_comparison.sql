-- uses: label_scores
SELECT forecaster, sum(n_true)::BIGINT AS n_cases, sum(n_correct) / n_cases AS accuracy,
    avg(precision_score) AS precision_macro, avg(recall_score) AS recall_macro, avg(f1_score) AS f1_macro,
    sum(f1_score * n_true) / n_cases AS f1_weighted,
    row_number() OVER (ORDER BY round(avg(f1_score), 12) DESC, forecaster)::INT AS place
FROM label_scores GROUP BY forecaster
