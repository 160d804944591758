import itertools

import numpy as np
import pandas as pd
import pytest

from ludomine.operators.correlation import correlate
from ludomine.operators.distributed.quantiles import summarise_columns
from ludomine.operators.profiling import describe, compute_histograms
from ludomine.plans import profiling


@pytest.fixture(scope="module")
def numbers(awkward):
    return awkward.sql("cleaned_games").select_dtypes("number").astype(float)


def test_correlations_are_pairwise_complete(awkward, numbers):
    actual = awkward.run(profiling.correlation_matrix).pivot(
        index="variable_a", columns="variable_b"
    )
    columns = numbers.columns
    non_null_mask = numbers.notna().astype(int)
    assert len(actual) == 43
    np.testing.assert_allclose(
        actual.correlation.loc[columns, columns], numbers.corr(), atol=1e-10
    )
    np.testing.assert_array_equal(
        actual.n_pairs.loc[columns, columns], non_null_mask.T @ non_null_mask
    )


def test_high_correlation_pairs_are_unique_and_in_column_order(awkward, numbers):
    abs_corr = numbers.corr().abs()
    expected = [
        pair for pair in itertools.combinations(numbers, 2) if abs_corr.loc[pair] > 0.85
    ]
    actual = awkward.run(profiling.high_correlation_pairs)
    assert sorted(zip(actual.variable_a, actual.variable_b)) == sorted(expected)


def test_redundant_column_references_first_correlated_retained_column(awkward, numbers):
    abs_corr, actual, retained_columns = (
        numbers.corr().abs(),
        awkward.run(profiling.redundant_columns),
        [],
    )
    assert list(actual.variable_name) == [
        name for name in numbers.columns[1:] if not name.startswith("rank_")
    ]
    for row in actual.itertuples():
        redundant_with = next(
            (
                name
                for name in retained_columns
                if abs_corr.loc[name, row.variable_name] > 0.85
            ),
            None,
        )
        assert (row.is_kept, row.redundant_with) == (
            redundant_with is None,
            redundant_with,
        )
        retained_columns += [row.variable_name] * row.is_kept


def test_correlation_is_stable_with_large_offsets_and_partly_constant_columns(spark):
    x = np.arange(300.0)
    pdf = pd.DataFrame(
        {
            "far": 1e15 + x,
            "late": np.where(x < 100, np.nan, np.sin(x) + x / 100),
            "settles": np.where(x < 100, 1e6 * np.cos(x), 0.1),
            "shrinks": np.where(x < 100, 1e12, x),
        }
    )
    actual = correlate(
        spark.createDataFrame(pdf).repartition(7), list(pdf)
    ).coefficients
    expected = np.corrcoef(x[100:], pdf.late[100:])[0, 1]
    assert actual[0, 1] == pytest.approx(expected, abs=1e-4) and actual[
        3, 1
    ] == pytest.approx(expected, abs=1e-12)
    assert (
        np.isnan(actual[1, 2]) and np.isnan(actual[2, 1]) and not np.isnan(actual[0, 2])
    )


def test_approximate_profile_is_within_error_bounds(awkward):
    games = awkward.sql("finite_games").select_dtypes("number")
    profile = awkward.run(profiling.approximate_profile).set_index("column_name")
    assert sorted(profile.index) == sorted(games)
    for name, row in profile.iterrows():
        values = np.sort(games[name].dropna().astype(float))
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(games[name].nunique(), rel=0.05, abs=1)
        if not len(values):
            assert row.iloc[2:].isna().all()
            continue
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        for prob, quartile in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
            assert (
                np.abs(
                    np.flatnonzero(values == quartile) + 1 - prob * len(values)
                ).min()
                <= len(values) / 1000 + 1
            )


def test_statistics_are_null_with_insufficient_values(spark):
    rows = [(None, 1, 1, 7), (None, None, 3, 7), (None, None, None, 7)]
    df = spark.createDataFrame(rows, "none int, one int, two int, constant int")
    assert describe(spark, summarise_columns(df, df.columns)).collect() == [
        ("none", 0, 100.0, None, None, None, None, None, None),
        ("one", 1, 66.67, 1.0, 1.0, None, 1.0, 1.0, None),
        ("two", 2, 33.33, 2.0, 2.0, 1.4142, 1.0, 3.0, None),
        ("constant", 3, 0.0, 7.0, 7.0, 0.0, 7.0, 7.0, None),
    ]
    bins_df = compute_histograms(
        df, {"flat": (df.constant, 2), "void": (df.none, 5)}, "n"
    )
    assert sorted(bins_df.collect()) == [
        ("flat", 0, 6.5, 7.0, 0),
        ("flat", 1, 7.0, 7.5, 3),
    ]
