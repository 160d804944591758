"""Evaluate external forecasters against the catalogue's actual ratings, ownership and complexity.

Both tables are large, so they use a shuffle join, and adaptive query execution handles skew from games
with a large share of the forecasts. All downstream steps use partial aggregation before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.cells import finite_or_null, log_count
from ludomine.functions.labels import RATING_CLASSES
from ludomine.operators.distributed.ordering import with_rank
from ludomine.operators.evaluation import classification, roc
from ludomine.operators.evaluation.regression import regression_scores
from ludomine.plans.features import target_value
from ludomine.plans.labels import filter_labelled
from ludomine.plans.preparation import repaired
from ludomine.sources.tables import read_games, read_table

BY_FORECASTER = ("forecaster",)
FORECAST_COLUMNS = {"num_owned": "forecast_owned", "game_weight": "forecast_weight"}


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts").filter(F.isnotnull("forecaster"))


def _read_labelled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    actuals = filter_labelled(read_games(spark, data_dir)).select(
        catalogue.ID_COLUMN, "rating_class"
    )
    return _read_forecasts(spark, data_dir).join(actuals, catalogue.ID_COLUMN)


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = _read_labelled_forecasts(spark, data_dir).filter(
        F.isnotnull("forecast_class")
    )
    return classification.count_cases(
        forecasts, BY_FORECASTER, F.col("rating_class"), F.col("forecast_class")
    )


def _compute_roc_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = {name: F.col(f"p_{name}") for name in RATING_CLASSES}
    forecasts = _read_labelled_forecasts(spark, data_dir)
    for score in scores.values():
        forecasts = forecasts.filter(finite_or_null(score).isNotNull())
    return roc.roc_steps(forecasts, BY_FORECASTER, F.col("rating_class"), scores)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full 3x3 confusion matrix of actual and forecast classes for each forecaster."""
    return classification.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), BY_FORECASTER, RATING_CLASSES
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's per-class precision, recall and F1, with averages and accuracy."""
    return classification.report(
        _compute_confusion_counts(spark, data_dir), BY_FORECASTER
    )


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forecasters by the macro-F1 of their rating class forecasts."""
    scores = classification.summary_scores(
        _compute_confusion_counts(spark, data_dir), BY_FORECASTER
    )
    scores = scores.drop("precision_weighted", "recall_weighted")
    return with_rank(scores, [F.round("f1_macro", 12).desc(), "forecaster"])


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each forecaster's one-vs-rest and micro-averaged ROC curves."""
    return roc.roc_points(_compute_roc_steps(spark, data_dir), BY_FORECASTER)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each forecaster's ROC curves."""
    return roc.roc_areas(_compute_roc_steps(spark, data_dir), BY_FORECASTER)


def regression_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forecasters by RMSE, separately for ownership (on a log scale) and complexity."""
    actuals = repaired(read_games(spark, data_dir)).select(
        catalogue.ID_COLUMN,
        *(target_value(target).alias(target) for target in FORECAST_COLUMNS),
    )
    target_structs = []
    for target, forecast_column in FORECAST_COLUMNS.items():
        forecast = finite_or_null(F.col(forecast_column))
        predicted = log_count(forecast) if target in catalogue.LOG_TARGETS else forecast
        target_structs.append(
            F.struct(
                F.lit(target).alias("target_name"),
                F.col(target).alias("y"),
                predicted.alias("predicted_y"),
            )
        )
    forecasts = (
        _read_forecasts(spark, data_dir)
        .join(actuals, catalogue.ID_COLUMN)
        .select("forecaster", F.inline(F.array(*target_structs)))
    )
    scores = regression_scores(forecasts.dropna(), ["target_name", "forecaster"])
    return with_rank(scores, [F.round("rmse", 12), "forecaster"], ["target_name"])
