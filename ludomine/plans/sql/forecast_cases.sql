-- Forecasts of a class next to the true class.
-- uses: rating_labels
SELECT forecaster, rating_class, forecast_class
FROM forecasts JOIN rating_labels USING (game_id) WHERE forecaster IS NOT NULL AND forecast_class IS NOT NULL
