"""Catalogues with insufficient data produce empty or null results instead of raising errors."""

import pytest

from ludomine.plans import classifiers, clustering, patterns, profiling
from tests.support.awkward_tables import make_games_table, make_games
from tests.support.tables import write_table


@pytest.mark.parametrize(
    "query",
    [
        profiling.distribution_histograms,
        clustering.kmeans_labels,
        clustering.dbscan_labels,
        clustering.k_distance_curve,
        clustering.ward_labels,
        classifiers.tree_classifier,
        patterns.itemsets_any_length,
    ],
)
def test_empty_catalogue_returns_no_rows(spark, tmp_path, query):
    write_table(tmp_path, "games", make_games_table([]))
    assert query(spark, str(tmp_path)).collect() == []


def test_catalogue_too_small_for_features_forms_single_cluster(spark, tmp_path):
    write_table(tmp_path, "games", make_games_table(make_games(20)))
    assert {
        row[1:] for row in clustering.dbscan_labels(spark, str(tmp_path)).collect()
    } == {(0, True)}
    assert {
        row[1:] for row in clustering.pca_projection(spark, str(tmp_path)).collect()
    } == {(None, None)}


def test_naive_bayes_returns_priors_when_all_features_are_constant(spark, tmp_path):
    (game,) = make_games(1)
    games = [
        game | {"game_id": n, "rating": "Low" if n < 15 else "High"} for n in range(20)
    ]
    write_table(tmp_path, "games", make_games_table(games))
    actual = classifiers.naive_bayes_predictions(spark, str(tmp_path)).collect()
    assert [row[2:] for row in actual] == [pytest.approx(("low", 0.75, 0, 0.25))] * 4
