"""End-to-end job tests, run through the CLI where relevant."""

import pandas as pd
import pyarrow.csv
import pytest

from ludomine import cli
from ludomine.sources.outputs import OutputFolder
from tests.support.awkward_tables import make_games_table, make_games
from tests.support.tables import assert_same_rows, read_report, write_table

FEW_COLUMNS = [
    "game_id",
    "com_weight",
    "num_owned",
    "num_wish",
    "num_comments",
    "cat_family",
    "rating",
]


def run_command(*args):
    return cli.main([str(arg) for arg in args])


def list_outputs(folder):
    return {
        str(marker.parent.relative_to(folder)) for marker in folder.rglob("_SUCCESS")
    }


@pytest.fixture
def narrow_csv(tmp_path):
    """Write a CSV export with a subset of columns and unnormalised headers such as ' NumOwned'."""
    games = make_games_table(make_games(300)).select(FEW_COLUMNS)
    headers = [" " + name.title().replace("_", "") for name in FEW_COLUMNS]
    pyarrow.csv.write_csv(games.rename_columns(headers), tmp_path / "in")
    return tmp_path / "in"


def test_prepare_skips_missing_columns_and_overwrites_only_its_own_output(
    spark, narrow_csv, tmp_path
):
    output = tmp_path / "output"
    OutputFolder.at(spark, output, "earlier run").write_reports(
        {"cleaned_games": spark.range(5)}
    )
    (output / "remarks.txt").write_text("not the job's")
    (tmp_path / "notes.csv").write_text(
        "variable_name,decision,justification,author\nrating,keep,The label.,me\n"
    )
    options = ("--correlation-threshold", 1, "--notes", tmp_path / "notes.csv")
    assert (
        run_command("prepare", "--input", narrow_csv, "--output", output, *options) == 0
    )

    assert list_outputs(output) == {
        *(
            "cleaned_games",
            "reduced_games",
            "prepared_games",
            "dataset_summary",
            "missingness_report",
        ),
        *(
            "data_dictionary",
            "descriptive_stats",
            "correlation_matrix",
            "high_correlation_pairs",
        ),
        *("distribution_histograms", "weight_popularity_points"),
    }
    assert (
        len(read_report(output, "cleaned_games")) == 300
        and (output / "remarks.txt").exists()
    )
    assert list(read_report(output, "reduced_games")) == [
        name for name in FEW_COLUMNS if name != "com_weight"
    ]
    assert list(read_report(output, "descriptive_stats").variable_name) == [
        "num_owned",
        "num_wish",
    ]
    assert read_report(output, "high_correlation_pairs").empty
    assert list(read_report(output, "missingness_report").decision.dropna()) == ["keep"]


def test_prepare_keeps_language_ease_when_requested(spark, tmp_path):
    path = write_table(
        tmp_path,
        "games",
        make_games_table(make_games(20)).select([*FEW_COLUMNS, "language_ease"]),
    )
    assert (
        run_command(
            "prepare",
            "--input",
            path,
            "--output",
            tmp_path / "output",
            "--keep-language-ease",
        )
        == 0
    )
    assert "language_ease" in read_report(tmp_path / "output", "prepared_games")


def test_pattern_mining_applies_options_and_removes_stale_output(
    spark, narrow_csv, tmp_path
):
    output = tmp_path / "output"
    assert run_command("mine-patterns", "--input", narrow_csv, "--output", output) == 0
    assert len(read_report(output, "rule_classifier_metrics")) == 1

    options = (
        "--rating-column",
        "Verdict",
        "--binned-columns",
        "NumWish",
        "ComWeight",
        "Absent",
        "--bins",
        3,
    )
    options += (
        "--max-length",
        2,
        "--supports",
        0.05,
        "--confidences",
        0.25,
        "--rule-cap",
        4,
    )
    assert (
        run_command(
            "mine-patterns", "--input", narrow_csv, "--output", output, *options
        )
        == 0
    )
    config = read_report(output, "configuration").set_index("setting").value
    assert list(config[["binary_columns", "binned_columns"]]) == [
        "cat_family",
        "num_wish, com_weight",
    ]
    assert config["skipped_columns"] == "Absent"
    assert [
        folder.name for folder in (output / "frequent_itemsets").glob("min_sup=*")
    ] == ["min_sup=0.05"]
    assert read_report(output, "frequent_itemsets").n_items.max() == 2
    assert read_report(
        output, "frequent_itemsets"
    ).support_count.is_monotonic_decreasing
    n_rules = read_report(output, "summary").n_rules_minconf_25.item()
    assert (
        list(read_report(output, "association_rules").place) == [1, 2, 3, 4]
        and n_rules > 4
    )
    assert read_report(output, "rule_counts").values.tolist() == [
        [0.05, 0.25, n_rules, 4]
    ]
    assert read_report(output, "rule_classifier_metrics").empty


def test_cli_runs_streaming_job(spark, awkward, tmp_path):
    assert (
        run_command("stream-clean", "--data", awkward.path, "--output", tmp_path) == 0
    )
    n_updates = len(awkward.table("game_updates")["update_id"].unique())
    assert spark.read.parquet(str(tmp_path / "cleaned_updates")).count() == n_updates


def test_cli_runs_single_query(spark, awkward, tmp_path):
    assert (
        run_command(
            "query", "rating_label_audit", "--data", awkward.path, "--output", tmp_path
        )
        == 0
    )
    actual = spark.read.parquet(str(tmp_path / "rating_label_audit.parquet"))
    assert_same_rows(actual.toArrow(), awkward.sql_table("rating_label_audit"))


def test_cli_reports_missing_input_without_traceback(spark, tmp_path, capsys):
    assert (
        run_command(
            "cluster", "--input", tmp_path / "absent", "--output", tmp_path / "output"
        )
        == 1
    )
    assert (
        "There is no input at" in capsys.readouterr().err
        and not (tmp_path / "output").exists()
    )
