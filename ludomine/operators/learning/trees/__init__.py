"""Decision trees, random forests and gradient boosting on binned features."""
