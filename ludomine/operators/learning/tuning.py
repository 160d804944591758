"""Cross-validated grid search for any learner."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple, Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.functions.vectors import name_at
from ludomine.operators.distributed.batches import to_record_batch
from ludomine.operators.evaluation import classification
from ludomine.operators.learning.task import FINAL_FIT, LearningTask, by_fit

# Scores equal to this many decimal places are tied. Ties resolve to the first setting or class.
TIE_DECIMALS = 12


class Learner(Protocol):
    """A set of models for one task, with one model per fit and hyperparameter setting."""

    task: LearningTask
    settings: Sequence[NamedTuple]

    def predict(
        self, df: DataFrame, fits: Sequence[int], setting_indices: Sequence[int]
    ) -> DataFrame:
        """Score (`fit`, `id`, `y`, `x`) rows, returning (`fit`, `id`, `y`, `setting`, `scores`) per selected setting.

        `scores` holds the class probabilities, or a single predicted value for regression.
        """


@runtime_checkable
class SupportsConfusionCounts(Protocol):
    """A classifier that can compute confusion counts more cheaply than per-row predictions."""

    def count_cases(
        self, df: DataFrame, fits: Sequence[int], setting_indices: Sequence[int]
    ) -> DataFrame:
        """Return the equivalent of `compute_confusion_counts` on `Learner.predict` output, per `setting` and `fit`."""


class ExportedModel(NamedTuple):
    """A fitted model independent of its task: JSON-serialisable parameters, plus tables for potentially large data."""

    kind: str
    parameters: dict
    tables: Mapping[str, DataFrame]


@dataclass(frozen=True)
class TuningResult:
    """A learner and its `fold_scores[setting][fold]`: macro-F1 for classification, MSE or RMSE for regression."""

    learner: Learner
    fold_scores: Sequence[Mapping[int, float]]

    @property
    def task(self) -> LearningTask:
        return self.learner.task

    @property
    def cv_scores(self) -> list[float | None]:
        return [
            fmean(scores.values()) if scores else None for scores in self.fold_scores
        ]

    @property
    def best(self) -> int:
        sign = -1 if self.task.classes else 1
        losses = [
            round(sign * (score or 0.0), TIE_DECIMALS) for score in self.cv_scores
        ]
        return losses.index(min(losses))

    @property
    def setting(self) -> NamedTuple:
        return self.learner.settings[self.best]

    @property
    def cv_score(self) -> float | None:
        return self.cv_scores[self.best]

    def describe_setting(self) -> str:
        return ", ".join(
            f"{name}={value}" for name, value in self.setting._asdict().items()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score rows with the best setting, refitted on all training rows."""
        return self.learner.predict(df, [FINAL_FIT], [self.best])

    def test_predictions(self) -> DataFrame:
        """Return test set predictions, keyed by `id`.

        Classification returns `true_class`, `predicted_class` and `p_<class>`; regression returns `y` and `predicted_y`.
        """
        test_df = self.task.held_out([FINAL_FIT])
        classes = self.task.classes
        predictions_df = self.predict(
            test_df if self.task.n_training(FINAL_FIT) else test_df.limit(0)
        )
        if not classes:
            return predictions_df.select(
                "id", "y", F.col("scores")[0].alias("predicted_y")
            )
        return predictions_df.select(
            "id",
            name_at(classes, F.col("y").cast("int")).alias("true_class"),
            name_at(classes, predicted_class(len(classes))).alias("predicted_class"),
            *(
                F.col("scores")[index].alias(f"p_{name}")
                for index, name in enumerate(classes)
            ),
        )


def skip_tuning(learner: Learner) -> TuningResult:
    """Wrap a single-setting learner in a `TuningResult` without running cross-validation."""
    return TuningResult(learner, [{}])


def tune(learner: Learner, use_rmse: bool = False) -> TuningResult:
    """Evaluate every setting on every fold. `use_rmse` compares regression models by RMSE instead of MSE."""
    task = learner.task
    fold_scores = [{} for _ in learner.settings]
    if fits := task.validation_fits:
        predict_args = (task.held_out(fits), fits, range(len(fold_scores)))
        group_cols = ["setting", "fit"]
        if isinstance(learner, SupportsConfusionCounts):
            scores_df = _macro_f1_from_counts(
                learner.count_cases(*predict_args), group_cols
            )
        elif task.classes:
            scores_df = compute_macro_f1(
                learner.predict(*predict_args), group_cols, len(task.classes)
            )
        else:
            scores_df = (
                learner.predict(*predict_args)
                .groupBy(*group_cols)
                .agg(F.avg(F.pow(F.col("scores")[0] - F.col("y"), 2)))
            )
        for setting, fit, score in sorted(scores_df.collect()):
            fold_scores[setting][fit] = math.sqrt(score) if use_rmse else score
    return TuningResult(learner, fold_scores)


def predicted_class(n_classes: int) -> Column:
    """Return the argmax of `scores`, breaking ties by lowest index."""
    rounded_scores = F.array(
        *(
            F.rint(F.col("scores")[index] * 10.0**TIE_DECIMALS)
            for index in range(n_classes)
        )
    )
    return (F.array_position(rounded_scores, F.array_max(rounded_scores)) - 1).cast(
        "int"
    )


def compute_macro_f1(
    predictions_df: DataFrame, group_cols: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute `f1_macro` per group from the `y` and `scores` columns."""
    return _macro_f1_from_counts(
        compute_confusion_counts(predictions_df, group_cols, n_classes), group_cols
    )


def compute_confusion_counts(
    predictions_df: DataFrame, group_cols: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute `n_cases` per group, `true_class` and `predicted_class` from the `y` and `scores` columns."""
    return classification.count_cases(
        predictions_df, group_cols, F.col("y").cast("int"), predicted_class(n_classes)
    )


def _macro_f1_from_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return classification.summary_scores(counts_df, group_cols).select(
        *group_cols, "f1_macro"
    )


def score_rows(
    df: DataFrame,
    setting_indices: Sequence[int],
    score_fn: Callable[[int, int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Implement `Learner.predict` without a shuffle for models of bounded size, using `score_fn(fit, setting, x)`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit, ids, x, y in itertools.chain.from_iterable(map(by_fit, batches)):
            fits = np.full(len(y), fit, np.int32)
            for setting in setting_indices:
                yield to_record_batch(
                    fit=fits,
                    id=ids,
                    y=y,
                    setting=np.full_like(fits, setting),
                    scores=score_fn(fit, setting, x),
                )

    return df.mapInArrow(
        score_batches, "fit int, id bigint, y double, setting int, scores array<double>"
    )


def softmax(logits: np.ndarray, axis: int = 1) -> np.ndarray:
    """Convert logits to probabilities, subtracting the maximum first so that extreme values do not produce NaN."""
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)
