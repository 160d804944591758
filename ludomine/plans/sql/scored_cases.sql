-- Every case of every ROC curve.
-- uses: rating_labels
WITH per_class AS (
    SELECT forecaster, unnest(['low', 'medium', 'high']) AS curve, unnest([p_low, p_medium, p_high]) AS score,
        unnest([is_low, is_medium, is_high]) AS positive
    FROM forecasts JOIN rating_labels USING (game_id)
    WHERE forecaster IS NOT NULL AND isfinite(p_low) AND isfinite(p_medium) AND isfinite(p_high))
SELECT * FROM per_class UNION ALL SELECT * REPLACE ('micro' AS curve) FROM per_class
