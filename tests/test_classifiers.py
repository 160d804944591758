import hashlib
import itertools

import numpy as np
import pytest

from ludomine.plans import classifiers
from tests.support import brute_force
from tests.support.brute_force import PROBABILITIES, macro_f1, most_probable_class


def get_train_test_splits(tables, scale_flags):
    return list(
        brute_force.train_test_splits(
            tables.features, tables.sql("stratified_split"), "rating_class", scale_flags
        )
    )


@pytest.fixture(scope="module")
def fits(awkward):
    return get_train_test_splits(awkward, scale_flags=True)


def test_logistic_classifier_converges_with_best_hyperparameters(awkward):
    *folds, (x, y, x_test, _) = get_train_test_splits(awkward, scale_flags=False)
    cv_scores = {
        params: np.mean(
            [
                macro_f1(
                    y_val, most_probable_class(brute_force.logistic(*fold, *params))
                )
                for *fold, y_val in folds
            ]
        )
        for params in itertools.product((0.3, 1.0, 3.0), ("none", "balanced"))
    }
    best_params = max(cv_scores, key=cv_scores.get)
    actual = awkward.run(classifiers.logistic_classifier).sort_values("game_id")
    assert set(zip(actual.c, actual.class_weight)) == {best_params}
    np.testing.assert_allclose(actual.cv_f1_macro, cv_scores[best_params])
    np.testing.assert_allclose(
        actual[PROBABILITIES],
        brute_force.logistic(x, y, x_test, *best_params),
        atol=1e-5,
    )


def test_knn_predictions_match_reference(awkward, fits):
    x, y, x_test, y_test = fits[-1]
    expected = brute_force.neighbour_votes(
        brute_force.pairwise_distances(x_test, x), y, 15, "distance"
    )
    actual = awkward.run(classifiers.knn_predictions).sort_values("game_id")
    np.testing.assert_allclose(actual[PROBABILITIES], expected, atol=1e-9)
    np.testing.assert_array_equal(actual.predicted_class, most_probable_class(expected))
    np.testing.assert_array_equal(actual.rating_class, y_test)


def test_naive_bayes_grid_search_matches_reference(awkward, fits):
    grid = awkward.run(classifiers.naive_bayes_grid_search)
    assert len(grid) == 16
    for row in grid.itertuples():
        x, y, x_val, y_val = fits[row.fold]
        score = macro_f1(
            y_val,
            most_probable_class(
                brute_force.naive_bayes(x, y, x_val, row.var_smoothing)
            ),
        )
        assert (row.n_games, row.f1_macro) == (len(y_val), pytest.approx(score))
    np.testing.assert_allclose(
        grid.cv_f1_macro, grid.groupby("var_smoothing").f1_macro.transform("mean")
    )
    assert set(grid.var_smoothing[grid.is_best]) == {
        grid.var_smoothing[grid.cv_f1_macro.round(12).idxmax()]
    }


def test_naive_bayes_roc_auc_matches_pairwise_concordance(awkward):
    predictions = awkward.run(classifiers.naive_bayes_predictions)
    scores = predictions[PROBABILITIES].values
    y_onehot = predictions.rating_class.values[:, None] == brute_force.CLASSES
    actual = awkward.run(classifiers.naive_bayes_roc_auc).set_index("curve").auc
    for curve, columns in {
        "high": [0],
        "low": [1],
        "medium": [2],
        "micro": [0, 1, 2],
    }.items():
        probabilities = scores[:, columns]
        is_positive = y_onehot[:, columns]
        concordance = np.sign(
            probabilities[is_positive][:, None] - probabilities[~is_positive]
        )
        assert actual[curve] == pytest.approx((concordance.mean() + 1) / 2)


def test_permutation_importance_matches_reference(awkward, fits):
    x, y, x_test, y_test = fits[-1]
    ids = sorted(awkward.sql("stratified_split").query("split_name == 'test'").game_id)
    permutations = [
        np.argsort([hashlib.md5(f"{repeat}:{i}".encode()).hexdigest() for i in ids])
        for repeat in range(1, 6)
    ]

    def score(rows):
        return macro_f1(
            y_test, most_probable_class(brute_force.naive_bayes(x, y, rows))
        )

    actual = awkward.run(classifiers.permutation_importance).set_index("feature")
    assert len(actual) == 29 and actual.importance_mean.max() > 0
    for feature in awkward.features:
        is_shuffled = awkward.features.columns == feature
        importances = [
            score(x_test) - score(np.where(is_shuffled, x_test[order], x_test))
            for order in permutations
        ]
        assert list(actual.loc[feature]) == pytest.approx(
            [np.mean(importances), np.std(importances)], abs=1e-12
        )


@pytest.mark.parametrize(
    "query",
    [
        classifiers.tree_classifier,
        classifiers.forest_classifier,
        classifiers.boosted_classifier,
    ],
)
def test_tree_models_meet_naive_bayes_baseline_on_test_set(sample, query):
    baseline = sample.sql("naive_bayes_predictions")
    actual = sample.run(query)
    assert sorted(zip(actual.game_id, actual.rating_class)) == sorted(
        zip(baseline.game_id, baseline.rating_class)
    )
    score = macro_f1(actual.rating_class, actual.predicted_class)
    assert score >= macro_f1(baseline.rating_class, baseline.predicted_class) - 0.02
    assert score == pytest.approx(actual.cv_f1_macro[0], abs=0.06)
    if "p_low" in actual:
        np.testing.assert_allclose(actual[PROBABILITIES].sum(axis=1), 1)
        np.testing.assert_array_equal(
            actual.predicted_class, most_probable_class(actual[PROBABILITIES].values)
        )
