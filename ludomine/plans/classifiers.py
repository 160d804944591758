"""Rating class prediction. Models are tuned by cross-validation and evaluated on the held-out test set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.labels import RATING_CLASSES
from ludomine.functions.vectors import name_at
from ludomine.operators.evaluation import roc
from ludomine.operators.learning import importance, knn
from ludomine.operators.learning.bayes import BAYES_GRID, BayesModels, fit_bayes
from ludomine.operators.learning.linear import fit_logistic
from ludomine.operators.learning.task import FINAL_FIT, LearningTask
from ludomine.operators.learning.trees.boosting import fit_boosting
from ludomine.operators.learning.trees.forest import DecisionTrees, RandomForests
from ludomine.operators.learning.tuning import TuningResult, tune, skip_tuning
from ludomine.operators.spatial.distances import EUCLIDEAN
from ludomine.plans.features import ModellingData, load_modelling_data
from ludomine.runtime import create_small_table

PROBABILITIES = tuple(f"p_{name}" for name in RATING_CLASSES)
DEFAULT_KNN_SETTING = knn.NeighbourSetting(k=15, p=EUCLIDEAN, weighting="distance")
TARGET_RECALL = 0.94


def predict_ratings(model: TuningResult) -> DataFrame:
    """Return the true class, predicted class and class probabilities for each game in the test set."""
    predictions = model.test_predictions().withColumnsRenamed(
        {"id": catalogue.ID_COLUMN, "true_class": "rating_class"}
    )
    return predictions.select(
        catalogue.ID_COLUMN, "rating_class", "predicted_class", *PROBABILITIES
    )


def rating_roc_steps(predictions: DataFrame, label_column: str) -> DataFrame:
    """Compute one classifier's ROC curve steps from its class probabilities."""
    return roc.roc_steps(
        predictions,
        [],
        F.col(label_column),
        dict(zip(RATING_CLASSES, map(F.col, PROBABILITIES))),
    )


def best_param_columns(model: TuningResult, score_name: str) -> list[Column]:
    """Return the best hyperparameters and their CV score as literal columns; unlimited depth is null."""
    param_columns = [
        (F.lit(None).cast("int") if value is None else F.lit(value)).alias(name)
        for name, value in model.setting._asdict().items()
    ]
    return [*param_columns, F.lit(model.cv_score).cast("double").alias(score_name)]


def fit_default_naive_bayes(data: ModellingData) -> BayesModels:
    """Fit naive Bayes on the full training set with the smallest smoothing value in the grid."""
    return fit_bayes(
        data.rating_task().with_scaled_flags(), BAYES_GRID[:1], [FINAL_FIT]
    )


def _task(spark: SparkSession, data_dir: str) -> LearningTask:
    return load_modelling_data(spark, data_dir).rating_task()


def _predict_with_best_params(model: TuningResult) -> DataFrame:
    return predict_ratings(model).select("*", *best_param_columns(model, "cv_f1_macro"))


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the penalty and class weights of a multinomial logistic regression and predict on the test set."""
    return _predict_with_best_params(tune(fit_logistic(_task(spark, data_dir))))


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the depth and leaf size of a 400-tree random forest and predict on the test set."""
    return _predict_with_best_params(tune(RandomForests(_task(spark, data_dir))))


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the learning rate and depth of gradient-boosted trees and predict on the test set."""
    return _predict_with_best_params(tune(fit_boosting(_task(spark, data_dir)))).drop(
        *PROBABILITIES
    )


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a pruned decision tree over 144 hyperparameter combinations and predict on the test set."""
    return _predict_with_best_params(
        tune(DecisionTrees(_task(spark, data_dir).with_scaled_flags()))
    )


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on the test set with distance-weighted k-nearest neighbours (k = 15)."""
    task = _task(spark, data_dir).with_scaled_flags()
    return predict_ratings(
        skip_tuning(knn.NearestNeighbours(task, [DEFAULT_KNN_SETTING]))
    )


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the number of neighbours, distance metric and weighting, and flag the best combination."""
    model = tune(knn.NearestNeighbours(_task(spark, data_dir).with_scaled_flags()))
    rows = [
        (*params, score, score is not None and params == model.setting)
        for params, score in zip(knn.NEIGHBOUR_GRID, model.cv_scores)
    ]
    return create_small_table(
        spark,
        rows,
        "k int, p int, weighting string, cv_f1_macro double, is_best boolean",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test game's 15 approximate nearest training neighbours, probing far fewer cells than exact search."""
    task = _task(spark, data_dir).with_scaled_flags()
    index = knn.training_index(task, [FINAL_FIT], DEFAULT_KNN_SETTING.k)
    probes = knn.as_probes(task.held_out([FINAL_FIT]))
    n_cells = index.cells_for_recall(probes, task.n_held_out(FINAL_FIT), TARGET_RECALL)
    return index.search_nearest_cells(probes, n_cells).select(
        F.col("id").alias(catalogue.ID_COLUMN),
        "neighbour_no",
        "neighbour_id",
        name_at(task.classes, F.col("neighbour_y").cast("int")).alias(
            "neighbour_class"
        ),
        "distance",
    )


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities on the test set with Gaussian naive Bayes."""
    return predict_ratings(
        skip_tuning(fit_default_naive_bayes(load_modelling_data(spark, data_dir)))
    )


def naive_bayes_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class and micro-averaged ROC AUC of naive Bayes on the test set."""
    return roc.roc_areas(
        rating_roc_steps(naive_bayes_predictions(spark, data_dir), "rating_class"), []
    )


def naive_bayes_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the variance smoothing of naive Bayes and return per-fold scores."""
    model = tune(fit_bayes(_task(spark, data_dir).with_scaled_flags()))
    rows = [
        (
            *params,
            fold,
            model.task.n_held_out(fold),
            score,
            cv_score,
            params == model.setting,
        )
        for params, fold_scores, cv_score in zip(
            BAYES_GRID, model.fold_scores, model.cv_scores
        )
        for fold, score in fold_scores.items()
    ]
    schema = "var_smoothing double, fold int, n_games bigint, f1_macro double, cv_f1_macro double, is_best boolean"
    return create_small_table(spark, rows, schema)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in naive Bayes test macro-F1 when each feature is permuted."""
    return importance.permutation_importance(
        skip_tuning(fit_default_naive_bayes(load_modelling_data(spark, data_dir)))
    )
