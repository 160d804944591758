"""Supervised learning with cross-validated grid search.

Spark ML's `CrossValidator` fits each fold and hyperparameter setting separately, rescanning the data each time.
Here a learner handles all folds and settings in the same scans, and shares computation between
nested settings, such as tree depths or numbers of neighbours.
"""
