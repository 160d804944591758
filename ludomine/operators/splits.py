"""Reproducible samples, train/test splits and cross-validation folds with exact sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.functions.draws import SEED, draw
from ludomine.operators.distributed.ordering import take_top_n, with_shuffled_position

N_FOLDS = 4
HOLD_OUT_ONE_IN = 5


def sample(df: DataFrame, id_column: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows without replacement, or all rows if there are fewer, numbered by `sample_no`."""
    return take_top_n(
        df, [draw(F.col(id_column), seed), id_column], size, place="sample_no"
    )


def stratified_split(
    df: DataFrame, id_column: str, label_column: str, seed: int = SEED
) -> DataFrame:
    """Add `split_name` and `fold`, holding out 20% of each class and assigning the rest to folds round-robin."""
    n_test = _integer_divide(
        2 * F.col("position_total") + HOLD_OUT_ONE_IN, 2 * HOLD_OUT_ONE_IN
    )
    train_index = F.col("position") - n_test - 1
    return _assign_split_columns(
        with_shuffled_position(df, id_column, [label_column], seed),
        df,
        train_index,
        train_index % N_FOLDS,
    )


def random_split(
    df: DataFrame, id_column: str, group_columns: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add `split_name` and `fold`, holding out 20% (rounded up) and splitting the rest into contiguous folds.

    Each group is split independently. Fold sizes differ by at most one, with larger folds first.
    """
    n_test = _integer_divide(
        F.col("position_total") + HOLD_OUT_ONE_IN - 1, HOLD_OUT_ONE_IN
    )
    n_train = F.col("position_total") - n_test
    train_index = F.col("position") - n_test - 1
    fold_starts = [
        fold * _integer_divide(n_train, N_FOLDS)
        + F.least(F.lit(fold), n_train % N_FOLDS)
        for fold in range(1, N_FOLDS)
    ]
    fold = sum((train_index >= start).cast("int") for start in fold_starts)
    return _assign_split_columns(
        with_shuffled_position(df, id_column, group_columns, seed),
        df,
        train_index,
        fold,
    )


def _assign_split_columns(
    shuffled_df: DataFrame, original_df: DataFrame, train_index: Column, fold: Column
) -> DataFrame:
    return shuffled_df.select(
        *original_df.columns,
        F.when(train_index < 0, "test").otherwise("train").alias("split_name"),
        F.when(train_index >= 0, fold).cast("int").alias("fold"),
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
