"""Confusion matrices, per-class metrics and their averages.

All metrics are derived from the output of `count_cases`, which has one row per group and label pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.functions.cells import ratio_or_zero

METRICS = ("precision", "recall", "f1")


def count_cases(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    label: Column,
    prediction: Column,
) -> DataFrame:
    """Count rows as `n_cases` per group, `true_class` and `predicted_class`."""
    grouped = predictions_df.groupBy(
        *group_cols, label.alias("true_class"), prediction.alias("predicted_class")
    )
    return grouped.agg(F.count("*").alias("n_cases"))


def confusion_matrix(
    counts_df: DataFrame, group_cols: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Return a dense confusion matrix over `classes` for each group, with 0 for unobserved label pairs."""

    def build_cell(true_class: str, predicted_class: str) -> Column:
        in_cell = (F.col("true_class") == true_class) & (
            F.col("predicted_class") == predicted_class
        )
        return F.struct(
            F.lit(true_class).alias("true_class"),
            F.lit(predicted_class).alias("predicted_class"),
            _count_cases_where(in_cell).alias("n_cases"),
        )

    cells = F.array(
        *(
            build_cell(true_class, predicted_class)
            for true_class in classes
            for predicted_class in classes
        )
    )
    return (
        counts_df.groupBy(*group_cols)
        .agg(cells.alias("cells"))
        .select(*group_cols, F.inline("cells"))
    )


def class_scores(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each `class_label` that occurs as a true or predicted class."""
    exploded_df = counts_df.withColumn(
        "class_label",
        F.explode(F.array_distinct(F.array("true_class", "predicted_class"))),
    )
    is_true, is_predicted = (
        F.col(name) == F.col("class_label")
        for name in ("true_class", "predicted_class")
    )
    totals_df = exploded_df.groupBy(*group_cols, "class_label").agg(
        _count_cases_where(is_true).alias("n_true"),
        _count_cases_where(is_predicted).alias("n_predicted"),
        _count_cases_where(is_true & is_predicted).alias("n_correct"),
    )
    n_true = F.col("n_true")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_correct")
    return totals_df.withColumns(
        {
            "precision_score": ratio_or_zero(n_correct, n_predicted),
            "recall_score": ratio_or_zero(n_correct, n_true),
            "f1_score": ratio_or_zero(2 * n_correct, n_true + n_predicted),
        }
    )


def summary_scores(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group `n_cases` and `accuracy`, plus `<metric>_macro` and `<metric>_weighted` for all `METRICS`."""
    n_cases = F.sum("n_true")
    return (
        class_scores(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_cases.alias("n_cases"),
            (F.sum("n_correct") / n_cases).alias("accuracy"),
            *(F.avg(f"{metric}_score").alias(f"{metric}_macro") for metric in METRICS),
            *(
                (F.sum(F.col(f"{m}_score") * F.col("n_true")) / n_cases).alias(
                    f"{m}_weighted"
                )
                for m in METRICS
            ),
        )
    )


def report(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a classification report: per-class metrics, then 'macro', 'weighted' and 'accuracy' rows labelled 'all'."""

    def build_summary_row(kind: str, source_cols: Sequence[str]) -> Column:
        return F.struct(
            F.lit(kind).alias("row_kind"),
            F.lit("all").alias("class_label"),
            *(
                F.col(source_col).alias(f"{metric}_score")
                for metric, source_col in zip(METRICS, source_cols)
            ),
            F.col("n_cases").alias("n_true"),
        )

    rows = [
        build_summary_row(kind, [f"{metric}_{kind}" for metric in METRICS])
        for kind in ("macro", "weighted")
    ]
    rows.append(build_summary_row("accuracy", ["accuracy"] * len(METRICS)))
    summary_df = summary_scores(counts_df, group_cols).select(
        *group_cols, F.inline(F.array(*rows))
    )
    return (
        class_scores(counts_df, group_cols)
        .withColumn("row_kind", F.lit("class"))
        .select(summary_df.columns)
        .union(summary_df)
    )


def _count_cases_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n_cases")).otherwise(0))
