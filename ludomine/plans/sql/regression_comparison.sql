WITH cases(target_name, forecaster, y, predicted) AS (
    SELECT 'num_owned', forecaster, ln(1 + greatest(num_owned, 0)::DOUBLE), ln(1 + greatest(forecast_owned, 0))
    FROM forecasts JOIN games USING (game_id) WHERE num_owned IS NOT NULL AND isfinite(forecast_owned)
    UNION ALL
    SELECT 'game_weight', forecaster, game_weight, forecast_weight
    FROM forecasts JOIN games USING (game_id)
    WHERE isfinite(game_weight) AND game_weight <> 0 AND isfinite(forecast_weight))
SELECT target_name, forecaster, count(*) AS n_cases, sqrt(avg((y - predicted) ** 2)) AS rmse,
    avg(abs(y - predicted)) AS mae, if(min(y) < max(y), 1 - rmse ** 2 / var_pop(y), NULL) AS r2,
    row_number() OVER (PARTITION BY target_name ORDER BY round(rmse, 12), forecaster)::INT AS place
FROM cases WHERE forecaster IS NOT NULL GROUP BY target_name, forecaster
