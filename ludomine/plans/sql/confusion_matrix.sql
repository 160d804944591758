-- uses: forecast_cases
WITH by_truth AS (SELECT *, unnest(['low', 'medium', 'high']) AS true_class FROM forecast_cases),
by_cell AS (SELECT *, unnest(['low', 'medium', 'high']) AS predicted_class FROM by_truth)
SELECT forecaster, true_class, predicted_class,
    count(*) FILTER (rating_class = true_class AND forecast_class = predicted_class) AS n_cases
FROM by_cell GROUP BY forecaster, true_class, predicted_class
