-- Each forecaster's precision, recall and F1 for every label that occurs in its cases.
-- uses: forecast_cases
SELECT forecaster, class_label,
    count(*) FILTER (rating_class = class_label) AS n_true,
    count(*) FILTER (rating_class = forecast_class) AS n_correct,
    if(n_correct = 0, 0, n_correct / count(*) FILTER (forecast_class = class_label)) AS precision_score,
    if(n_correct = 0, 0, n_correct / n_true) AS recall_score,
    if(n_correct = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score
FROM (SELECT *, unnest(list_distinct([rating_class, forecast_class])) AS class_label FROM forecast_cases)
GROUP BY forecaster, class_label
