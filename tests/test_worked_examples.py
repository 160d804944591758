"""Edge cases with hand-computed expected results, to validate both the queries and their SQL equivalents."""

import logging
import math

import pyarrow as pa
import pytest

from ludomine import catalogue
from ludomine.plans import (
    classifiers,
    features,
    forecasts,
    ingest,
    labels,
    preparation,
    profiling,
    tags,
)
from tests.support.awkward_tables import make_games_table
from tests.support.tables import write_table

NUMERIC_FORECAST_COLUMNS = (
    "p_low",
    "p_medium",
    "p_high",
    "forecast_owned",
    "forecast_weight",
)


def write_games(data_dir, **columns):
    rows = [
        dict(zip(columns, values), game_id=index)
        for index, values in enumerate(zip(*columns.values()))
    ]
    write_table(data_dir, "games", make_games_table(rows))
    return str(data_dir)


def write_forecasts(data_dir, **columns):
    n_rows = len(columns["game_id"])
    defaults = {
        "forecaster": ["f"] * n_rows,
        "forecast_class": [""] * n_rows,
    } | dict.fromkeys(NUMERIC_FORECAST_COLUMNS, [0.0] * n_rows)
    write_table(data_dir, "forecasts", pa.table(defaults | columns))
    return str(data_dir)


def test_rating_labels_use_first_matching_pattern_and_log_dropped_rows(
    spark, tmp_path, caplog
):
    ratings = ["below medium", "medium-high", "\xa0MID\t", "H", "middle", None]
    with caplog.at_level(logging.WARNING):
        actual = sorted(
            labels.rating_labels(spark, write_games(tmp_path, rating=ratings)).collect()
        )
    assert [row[1:] for row in actual] == [
        ("low", 1, 0, 0),
        *[("medium", 0, 1, 0)] * 2,
        ("high", 0, 0, 1),
    ]
    assert "Dropped 2 games without a rating class; 4 remain." in caplog.messages


def test_cleaning_computes_median_after_replacing_sentinel_values(spark, tmp_path):
    data_dir = write_games(
        tmp_path,
        max_players=[0, 999, 2, 4, None],
        com_age_rec=[0.0, math.inf, math.nan, 9.0, None],
    )
    actual = {
        row[0]: row[1:]
        for row in preparation.cleaning_impact(spark, data_dir).collect()
    }
    assert actual["max_players"] == pytest.approx((1, 1, 1, 4, 1005 / 4, 34 / 5))
    assert actual["com_age_rec"] == (3, 0, 0, 4.5, 4.5, 4.5)
    assert actual["min_players"] == (5, 0, 0, None, None, None)


def test_log_transform_skips_columns_with_negative_counts(spark, tmp_path):
    counts = {
        "num_wish": [3, 0, -7],
        "num_want": [3, -1, 2],
        "num_comments": [1, None, 5],
    }
    columns = counts | {"mfg_playtime": [0, 2000, 1]}
    df = features.supervised_table(
        spark, write_games(tmp_path, rating=["Low", "High", "junk"], **columns)
    )
    actual = [row[1:] for row in sorted(df.select("game_id", *columns).collect())]
    assert actual == [(pytest.approx(math.log(4)), 3, 1, None), (0, -1, 0, 1440)]


def test_histograms_include_upper_edge_and_widen_range_of_constant_column(
    spark, tmp_path
):
    data_dir = write_games(
        tmp_path, year_published=[1899, 1900, 1901, 1940, 2022], game_weight=[2.0] * 5
    )
    actual = profiling.distribution_histograms(spark, data_dir).collect()
    assert len(actual) == 40 + 30
    assert sorted(tuple(row) for row in actual if row.n_games) == [
        ("weight", 15, 2, pytest.approx(2 + 1 / 30), 5),
        ("year", 0, 1900, 1901, 1),
        ("year", 1, 1901, 1902, 1),
        ("year", 39, 1939, 1940, 1),
    ]


def test_stratified_split_rounds_test_size_per_class(spark, tmp_path):
    split_df = features.stratified_split(
        spark, write_games(tmp_path, rating=["l"] * 2 + ["m"] * 3 + ["h"] * 7)
    )
    folds = (
        split_df.fillna(-1)
        .orderBy("fold")
        .toPandas()
        .groupby("rating_class")
        .fold.agg(list)
        .to_dict()
    )
    assert folds == {
        "low": [0, 1],
        "medium": [-1, 0, 1],
        "high": [-1, 0, 0, 1, 1, 2, 3],
    }


def test_knn_grid_search_selects_no_best_params_with_single_fold(spark, tmp_path):
    grid_df = classifiers.knn_grid_search(
        spark, write_games(tmp_path, rating=["l", "m", "h"], num_wish=[1, 2, 3])
    )
    assert [row[3:] for row in grid_df.collect()] == [(None, False)] * 24


def test_coerce_numbers_handles_numeric_missing_and_unparsable_cells(spark, tmp_path):
    cells = ["\t+3 ", "5.", ".5", "1E-2", "n/a", " ", " NA", "1d", "0x1F", "1e999"]
    record = dict.fromkeys(catalogue.COLUMN_TYPES, "") | dict(
        zip(catalogue.NUMERIC_COLUMNS, cells)
    )
    write_table(
        tmp_path, "game_sheets", pa.Table.from_pylist([{"row_id": 1, **record}])
    )
    (actual,) = ingest.coerce_numbers(spark, str(tmp_path)).collect()
    assert actual[1:] == (3, 5, 0.5, 0.01, *[None] * 35, 30, 5)


def test_confusion_matrix_excludes_invalid_and_missing_labels(spark, tmp_path):
    write_games(tmp_path, rating=["Low", "High", None])
    data_dir = write_forecasts(
        tmp_path,
        game_id=[0, 0, 1, 2, 9],
        forecast_class=["high", "high", "High", "low", "low"],
    )
    actual = forecasts.confusion_matrix(spark, data_dir).collect()
    assert len(actual) == 9 and [tuple(row) for row in actual if row.n_cases] == [
        ("f", "low", "high", 2)
    ]


def test_roc_auc_gives_half_credit_for_tied_scores(spark, tmp_path):
    write_games(tmp_path, rating=["Low", "Low", "High"])
    data_dir = write_forecasts(
        tmp_path, game_id=[0, 1, 2, 2], p_low=[0.9, 0.4, 0.4, math.nan]
    )
    actual = {
        row.curve: row[2:] for row in forecasts.roc_auc(spark, data_dir).collect()
    }
    micro_auc = pytest.approx((6 + 5.5 + 2.5) / 18)
    assert actual == {
        "low": (2, 1, 0.75),
        "medium": (0, 3, None),
        "high": (1, 2, 0.5),
        "micro": (3, 6, micro_auc),
    }


def test_r_squared_is_null_for_constant_target_and_unrated_weights_are_excluded(
    spark, tmp_path
):
    write_games(tmp_path, game_weight=[2.0, 2.0, 0.0])
    data_dir = write_forecasts(
        tmp_path, game_id=[0, 1, 1, 2], forecast_weight=[3.0, 9.0, math.inf, 1.0]
    )
    actual = forecasts.regression_comparison(spark, data_dir).collect()
    assert list(map(tuple, actual)) == [("game_weight", "f", 2, 5, 4, None, 1)]


def test_tags_are_truncated_in_code_point_order_and_blank_tags_yield_empty_list(
    spark, tmp_path
):
    tag_texts = ["🎲", "～", *(f"tag {index:02d}" for index in range(59))]
    columns = {
        "game_id": [1] * 122 + [2, 2, None],
        "tag_text": [*tag_texts * 2, "", None, "x"],
    }
    write_table(tmp_path, "game_tags", pa.table(columns))
    actual = sorted(map(tuple, tags.tag_transactions(spark, str(tmp_path)).collect()))
    assert actual == [(1, [*tag_texts[2:], "～"], 61, True), (2, [], 0, False)]
