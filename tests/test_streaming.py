"""Test each stream on two overlapping batches, so that some updates are redelivered after a restart."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ludomine.plans.features import ModellingData
from ludomine.plans.game_space import GameSpace
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import read_catalogue, read_games
from ludomine.streaming import daily_profile, scoring, upsert
from tests.support import brute_force
from tests.support.tables import Tables, assert_same_rows, write_table

IMPUTED_COLUMNS = [
    "game_weight",
    "min_players",
    "max_players",
    "com_age_rec",
    "mfg_playtime",
]
COUNT_COLUMNS = [
    "num_owned",
    "num_wish",
    "num_comments",
    "num_alternates",
    "num_expansions",
    "num_implementations",
]


@pytest.fixture
def in_instalments(spark, awkward, tmp_path):
    def run_with_restart(run_stream, session=spark):
        feed = awkward.table("game_updates")
        data_dir = tmp_path / "data"
        write_table(data_dir, "games", awkward.table("games"))
        write_table(data_dir / "game_updates.parquet", "first", feed[: len(feed) // 2])
        run_stream(session, str(data_dir), tmp_path / "output")
        # The second run must resume from its saved state, even if the catalogue has changed.
        write_table(data_dir, "games", awkward.table("games")[:60])
        write_table(data_dir / "game_updates.parquet", "second", feed[len(feed) // 3 :])
        return run_stream(session, str(data_dir), tmp_path / "output").toArrow()

    return run_with_restart


@pytest.fixture(scope="module")
def updates(awkward):
    """Return deduplicated updates with sentinel values replaced and missing values flagged."""
    pdf = (
        awkward.table("game_updates")
        .to_pandas()
        .drop_duplicates("update_id")
        .sort_values("update_id")
    )
    pdf = (
        pdf.select_dtypes("number")
        .replace([np.inf, -np.inf], np.nan)
        .reset_index(drop=True)
    )
    pdf["game_weight_missing"], pdf["mfg_playtime_missing"] = (
        pdf.game_weight == 0,
        pdf.mfg_playtime == 0,
    )
    pdf["com_age_rec_missing"] = pdf.com_age_rec.isna()
    pdf = pdf.replace(
        dict.fromkeys(["game_weight", "min_players", "max_players", "mfg_playtime"], 0),
        np.nan,
    )
    return pdf.assign(
        max_players=pdf.max_players.replace(999, 20),
        mfg_playtime=pdf.mfg_playtime.clip(upper=1440),
    )


@pytest.fixture(scope="module")
def prepared_updates(awkward, updates):
    imputed = updates.fillna(awkward.sql("repaired_games")[IMPUTED_COLUMNS].median())
    return imputed.join(
        np.log1p(imputed[COUNT_COLUMNS].clip(lower=0)).add_suffix("_log1p")
    )


def test_updates_are_imputed_with_catalogue_medians(in_instalments, prepared_updates):
    actual = (
        in_instalments(scoring.stream_clean_updates).sort_by("update_id").to_pandas()
    )
    assert len(actual.columns) == 16
    pd.testing.assert_frame_equal(
        actual.astype(float), prepared_updates[actual.columns].astype(float)
    )


def test_daily_profile_uses_utc_regardless_of_session_time_zone(
    spark, awkward, in_instalments
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_same_rows(
        in_instalments(daily_profile.stream_daily_profile, session),
        awkward.sql_table("daily_statistics"),
    )


def test_upsert_keeps_latest_row_per_game(awkward, in_instalments):
    assert_same_rows(
        in_instalments(upsert.stream_upsert_games), awkward.sql_table("current_games")
    )


def test_small_upsert_writes_incrementally_and_is_readable_by_batch_jobs(
    spark, sample, tmp_path
):
    feed = sample.table("game_updates")
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_table(data_dir, "games", sample.table("games"))
    files = []
    for name, batch in [("first", feed[:40]), ("second", feed[40:80])]:
        write_table(data_dir / "game_updates.parquet", name, batch)
        actual = upsert.stream_upsert_games(spark, str(data_dir), output_dir).toArrow()
        files.append(set((output_dir / "games.parquet").rglob("part-*.parquet")))
    assert (
        files[0] < files[1]
        and sum(pq.read_metadata(file).num_rows for file in files[1] - files[0]) <= 40
    )

    write_table(tmp_path / "whole", "games", sample.table("games"))
    write_table(tmp_path / "whole", "game_updates", feed[:80])
    assert_same_rows(
        actual, Tables(spark, tmp_path / "whole").sql_table("current_games")
    )
    assert_same_rows(
        read_games(spark, str(output_dir)).toArrow(), actual.drop_columns("update_id")
    )
    upserted_df = read_catalogue(spark, str(output_dir / "games.parquet"))
    original_df = read_games(spark, sample.path)
    assert (
        ModellingData.of(upserted_df).roles.features
        == ModellingData.of(original_df).roles.features
    )
    assert (
        GameSpace.of_raw(upserted_df).space.features
        == GameSpace.of_raw(original_df).space.features
    )


def test_upsert_recovers_from_partial_write(spark, awkward, tmp_path, monkeypatch):
    original_replace_partitions = OutputFolder.replace_partitions

    def fail_after_partial_write(output, name, df, key):
        original_replace_partitions(output, name, df.limit(3), key)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(OutputFolder, "replace_partitions", fail_after_partial_write)
        upsert.stream_upsert_games(spark, awkward.path, tmp_path)
    recovered_df = upsert.stream_upsert_games(spark, awkward.path, tmp_path)
    assert_same_rows(recovered_df.toArrow(), awkward.sql_table("current_games"))


def test_updates_are_scored_by_model_trained_on_catalogue(
    awkward, in_instalments, updates
):
    features = awkward.features
    train = awkward.sql("stratified_split").dropna()
    repaired_games = (
        awkward.sql("repaired_games").set_index("game_id").loc[features.index]
    )
    incoming = updates[features.columns].set_axis(
        [f"update {n}" for n in updates.update_id]
    )
    for name in features:
        if features[name].isin([0, 1]).all():
            incoming[name] = (incoming[name] >= 1).astype(float)
        elif name.startswith("num_") and repaired_games[name].min() >= 0:
            incoming[name] = np.log1p(incoming[name].clip(lower=0))
    x = brute_force.scaled(
        pd.concat([features, incoming]), train.game_id, scale_flags=True
    )
    expected = brute_force.naive_bayes(
        x.loc[train.game_id].values, train.rating_class, x.loc[incoming.index].values
    )

    actual = (
        in_instalments(scoring.stream_rating_scores).sort_by("update_id").to_pandas()
    )
    np.testing.assert_array_equal(actual.game_id, updates.game_id)
    np.testing.assert_allclose(actual[brute_force.PROBABILITIES], expected, atol=1e-6)
    np.testing.assert_array_equal(
        actual.predicted_class, brute_force.most_probable_class(expected)
    )
