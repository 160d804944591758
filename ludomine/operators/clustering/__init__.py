"""K-means, DBSCAN and Ward clustering, and metrics for comparing them.

All clusterings from a parameter grid are stored in one DataFrame, keyed by an integer `labelling`, so that
they are evaluated in the same Spark stages.
"""
