from ludomine.operators.patterns.rules import recommend_items


def test_selects_best_rule_of_any_length_without_sort_aggregate(spark, capsys):
    baskets_df = spark.createDataFrame(
        [(1, list("cab")), (2, list("ac")), (3, [])], "id int, item_list array<string>"
    )
    rows = [
        (["a"], "z", 0.5, 1.0),
        (["c", "a"], "z", 0.5, 2.0),
        (list("abc"), "z", 1.0, 3.0),
        (["a"], "b", 0.5, 2.0),
    ]
    rules_df = spark.createDataFrame(
        rows, "lhs array<string>, rhs string, confidence double, lift double"
    )
    actual = recommend_items(baskets_df, "id", rules_df, len(rows))
    assert sorted(map(tuple, actual.collect())) == [
        (1, "z", 1, 3, ["a", "b", "c"], 1.0, 3.0, 3.0),
        (2, "b", 1, 1, ["a"], 0.5, 2.0, 1.0),
        (2, "z", 2, 2, ["c", "a"], 0.5, 2.0, 1.0),
    ]
    actual.explain()
    assert "SortAggregate" not in capsys.readouterr().out
