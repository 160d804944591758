-- The catalogue with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(game_weight), game_weight, NULL) AS game_weight,
    if(isfinite(com_weight), com_weight, NULL) AS com_weight,
    if(isfinite(com_age_rec), com_age_rec, NULL) AS com_age_rec,
    if(isfinite(language_ease), language_ease, NULL) AS language_ease)
FROM games
