"""Streaming jobs that clean, classify and cluster each update using parameters fitted on the catalogue."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.labels import RATING_CLASSES
from ludomine.functions.vectors import name_at
from ludomine.operators.cleaning import LOG_SUFFIX, MARKER_SUFFIX
from ludomine.operators.clustering.kmeans import KMeansModel
from ludomine.operators.clustering.space import FeatureSpace
from ludomine.operators.distributed.batches import vectorised_udf
from ludomine.operators.learning.bayes import posteriors
from ludomine.operators.learning.task import FINAL_FIT
from ludomine.operators.learning.tuning import predicted_class
from ludomine.operators.scaling import build_scaling_matrix, standardise
from ludomine.plans.classifiers import fit_default_naive_bayes
from ludomine.plans.features import FeatureRoles, load_modelling_data
from ludomine.plans.game_space import GameSpace
from ludomine.plans.preparation import fit_fill_values, prepare_catalogue, repaired
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import read_games
from ludomine.sources.versions import UPDATE_ID
from ludomine.streaming.feed import (
    append_to_table,
    deduplicate_updates,
    read_updates,
    load_or_fit_parameters,
)

KEYS = (UPDATE_ID, catalogue.ID_COLUMN)


def stream_clean_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the batch cleaning rules to updates, imputing with medians from the catalogue, never the stream."""
    output = OutputFolder.at(spark, output_dir, "clean-updates")
    fill_values = load_or_fit_parameters(
        output, "cleaning_medians", lambda: fit_fill_values(read_games(spark, data_dir))
    )
    updates = prepare_catalogue(read_updates(spark, data_dir), fill_values)
    cleaned_columns = [
        name
        for name in updates.columns
        if name in fill_values or name.endswith((MARKER_SUFFIX, LOG_SUFFIX))
    ]
    return append_to_table(
        deduplicate_updates(updates.select(*KEYS, *cleaned_columns)),
        output,
        "cleaned_updates",
    )


def stream_rating_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rating class of each update with a naive Bayes model trained on the catalogue."""

    def fit() -> dict:
        data = load_modelling_data(spark, data_dir)
        bayes = fit_default_naive_bayes(data)
        return {
            "roles": asdict(data.roles),
            "scales": build_scaling_matrix(bayes.task.scales(FINAL_FIT)).tolist(),
            "classes": bayes.task.classes,
            "terms": bayes.terms[FINAL_FIT, 0].tolist(),
        }

    output = OutputFolder.at(spark, output_dir, "rating-scores")
    model = load_or_fit_parameters(output, "rating_model", fit)
    roles = FeatureRoles(**model["roles"])
    classes = model["classes"]
    scales = np.array(model["scales"])
    terms = np.array(model["terms"])
    posterior_udf = vectorised_udf(
        lambda features: posteriors(standardise(features, scales), terms),
        "array<double>",
    )
    updates = deduplicate_updates(
        repaired(read_updates(spark, data_dir)).select(
            *KEYS, roles.values().alias("raw")
        )
    )
    scores = updates.withColumn("scores", posterior_udf("raw")).select(
        *KEYS,
        name_at(classes, predicted_class(len(classes))).alias("predicted_class"),
        *(
            F.col("scores")[classes.index(name)].alias(f"p_{name}")
            for name in RATING_CLASSES
        ),
    )
    return append_to_table(scores, output, "rating_scores")


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each update to the nearest centroid of the catalogue's reproducible segmentation."""

    def fit() -> dict:
        game_space = GameSpace.of_raw(read_games(spark, data_dir))
        return {
            "space": asdict(game_space.space),
            "centres": game_space.segmentation().means.tolist(),
        }

    output = OutputFolder.at(spark, output_dir, "cluster-assignment")
    model = load_or_fit_parameters(output, "cluster_model", fit)
    features = FeatureSpace.from_dict(model["space"]).point()
    # The feature space already holds the catalogue's medians, so skip imputation during cleaning.
    points = deduplicate_updates(
        prepare_catalogue(read_updates(spark, data_dir), fills={}).select(
            *KEYS, features.alias("x")
        )
    )
    clustered_df = KMeansModel.around(model["centres"]).assign(points)
    assignments = clustered_df.select(
        *KEYS, F.col("cluster").alias("cluster_id"), "distance"
    )
    return append_to_table(assignments, output, "cluster_assignments")
