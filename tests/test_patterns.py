import hashlib
import math
from collections import Counter

import pytest

from ludomine.errors import SettingError
from ludomine.operators.patterns import binning
from ludomine.operators.patterns.itemsets import (
    min_support_count,
    mine,
    mine_with_fp_growth,
)
from ludomine.operators.patterns.rules import derive_rules
from ludomine.plans import patterns, tags
from tests.support import brute_force
from tests.support.tables import read_report


@pytest.fixture(scope="module")
def transactions(awkward):
    pdf = awkward.sql("game_transactions")
    return dict(zip(pdf.game_id, map(tuple, pdf.item_list)))


def predict_by_rules(transactions, mined_on):
    """Return the number of rating rules and a (game_id, rating, prediction, rule, score) tuple per test game."""
    ratings = {
        game_id: item[7:]
        for game_id, items in transactions.items()
        for item in items
        if item.startswith("rating=")
    }
    shuffled = sorted(
        ratings, key=lambda game_id: hashlib.md5(f"42:{game_id}".encode()).hexdigest()
    )
    test_ids = shuffled[: math.ceil(len(shuffled) / 5)]
    train_ids = shuffled[math.ceil(len(shuffled) / 5) :]
    baskets = [
        transactions[game_id]
        for game_id in (train_ids if mined_on == "train" else transactions)
    ]
    counts = brute_force.itemset_counts(baskets, 3)
    rules = []
    for items, count in counts.items():
        for rhs in (
            item for item in items if item.startswith("rating=") and len(items) > 1
        ):
            lhs = tuple(item for item in items if item != rhs)
            confidence = count / counts[lhs]
            lift = count * len(baskets) / (counts[lhs] * counts[rhs,])
            if 50 * count >= len(baskets) and confidence >= 0.4:
                rules.append(
                    (
                        -confidence * lift,
                        -confidence,
                        -lift,
                        " & ".join(lhs),
                        rhs[7:],
                        set(lhs),
                    )
                )
    rules.sort()
    fallback = (
        Counter(sorted(ratings[game_id] for game_id in train_ids)).most_common(1)[0][0],
        None,
        None,
    )
    predictions = [
        next(
            ((r[4], r[3], -r[0]) for r in rules if r[5] <= set(transactions[g])),
            fallback,
        )
        for g in test_ids
    ]
    return len(rules), sorted(
        (game_id, ratings[game_id], *pred)
        for game_id, pred in zip(test_ids, predictions)
    )


def test_itemsets_of_any_length_match_brute_force(awkward, transactions):
    counts = brute_force.itemset_counts(transactions.values(), 60)
    expected = {
        " & ".join(items): count
        for items, count in counts.items()
        if 100 * count >= len(transactions)
    }
    actual = awkward.run(patterns.itemsets_any_length)
    assert (
        len(actual) == len(expected)
        and dict(zip(actual.itemset, actual.support_count)) == expected
    )
    assert actual.n_items.max() > 3


def test_tag_suggestions_use_all_matching_rules(spark, awkward):
    counts = {
        tuple(row.item_list): row.support_count
        for row in awkward.sql("tag_itemsets").itertuples()
    }
    n_games, rules, expected = len(awkward.sql("tag_transactions")), [], []
    for items, count in counts.items():
        for rhs in items if len(items) > 1 else ():
            lhs = tuple(item for item in items if item != rhs)
            confidence, lift = count / counts[lhs], count * n_games / (
                counts[lhs] * counts[rhs,]
            )
            rules += [(-confidence * lift, -confidence, -lift, list(lhs), rhs)] * (
                confidence >= 0.3
            )
    for game_id, game_tags in (
        awkward.table("game_tags")
        .drop_null()
        .to_pandas()
        .groupby("game_id")
        .tag_text.agg(set)
        .items()
    ):
        matches = [
            rule
            for rule in sorted(rules)
            if game_tags >= set(rule[3]) and rule[4] not in game_tags
        ]
        best_rules, n_rules = {rule[4]: rule for rule in reversed(matches)}, Counter(
            rule[4] for rule in matches
        )
        ranked = enumerate(
            sorted(best_rules.values(), key=lambda rule: (rule[0], rule[4])), 1
        )
        expected += [
            (game_id, rhs, rank, n_rules[rhs], lhs, -c, -lift, -score)
            for rank, (score, c, lift, lhs, rhs) in ranked
        ]
    assert expected and sorted(
        map(tuple, tags.tag_suggestions(spark, awkward.path).collect())
    ) == sorted(expected)


def test_rule_classifier(spark, awkward, transactions):
    actual = sorted(map(tuple, patterns.rule_classifier(spark, awkward.path).collect()))
    assert actual == predict_by_rules(transactions, "all")[1]


def test_rule_classifier_with_and_without_leakage(awkward, transactions, tmp_path):
    actual = awkward.run(patterns.rule_classifier_metrics, tmp_path).set_index(
        "mined_on"
    )
    for mined_on in ("all", "train"):
        n_rules, predictions = predict_by_rules(transactions, mined_on)
        _, y_true, y_pred, rules, _ = zip(*predictions)
        accuracy = sum(map(str.__eq__, y_true, y_pred)) / len(y_true)
        expected = [
            n_rules,
            len(y_true),
            rules.count(None),
            accuracy,
            brute_force.macro_f1(y_true, y_pred),
        ]
        assert list(actual.loc[mined_on]) == pytest.approx(expected)
        assert read_report(
            tmp_path, f"confusion_matrix/mined_on={mined_on}"
        ).n_cases.sum() == len(y_true)


@pytest.mark.parametrize(
    ("n_games", "items"), [(49, ["a=1", "rating=Low"]), (60, ["rating=Low"])]
)
def test_rule_classifier_returns_empty_with_too_few_games_or_no_rules(
    spark, n_games, items
):
    games_df = spark.createDataFrame(
        [(n, items) for n in range(n_games)], "game_id bigint, item_list array<string>"
    )
    assert (
        patterns.RuleExperiment.split(games_df)
        .predict(derive_rules(mine(games_df, 0.02, 2), 0.4))
        .isEmpty()
    )


def test_support_threshold_is_exact_and_includes_empty_transactions(spark):
    baskets = [["a", "b", "c", "d & e"]] * 7 + [["a", "z"]] * 6 + [[]] * 87
    df = spark.createDataFrame(
        [(items,) for items in baskets], "item_list array<string>"
    )
    expected = {
        items: count
        for items, count in brute_force.itemset_counts(baskets, 4).items()
        if count >= 7
    }
    assert min_support_count(0.07, 100) == 7
    for itemsets in (mine(df, 0.07, max_length=6), mine_with_fp_growth(df, 0.07)):
        assert {
            tuple(items): count for items, count in itemsets.counts.collect()
        } == expected


def test_duplicate_quantile_edges_merge_bins_or_skip_column(spark):
    columns = {
        "three_bins": [0, 1, 2, 2, 2, 2, 2, 3, 4, 5, 6, 7],
        "skipped": [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8],
        "four_bins": [1, 1, 1, 2, 2, 2, 2, 2, 3, 4, 5, 6],
        "constant": [3] * 12,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), list(columns))
    bins = binning.count_rows_per_bin(
        df, binning.compute_quantile_edges(df, df.columns, 4), "n"
    ).toPandas()
    bin_counts = (
        bins.sort_values("bin_label").groupby("variable_name").n.agg(list).to_dict()
    )
    assert bin_counts == {"three_bins": [7, 1, 4], "four_bins": [3, 5, 1, 3]}


@pytest.mark.parametrize(
    "mistake",
    [{"supports": [0]}, {"confidences": []}, {"supports": [0.1, 0.1]}, {"n_bins": 1}],
)
def test_rejects_invalid_mining_settings(mistake):
    with pytest.raises(SettingError):
        patterns.MiningSettings(**mistake)
