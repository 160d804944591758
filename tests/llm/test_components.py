import itertools

import numpy as np
import pytest

from ludomine.llm.components import find_component_roots
from tests.llm.graphs import reference_connected_components


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_matches_reference_on_path_star_and_random_graphs(spark, broadcast_limit):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = np.random.default_rng(0)
    edges = [
        *itertools.pairwise(rng.permutation(60).tolist()),
        *itertools.pairwise(range(100, 160)),
    ]
    edges += [(999, leaf) for leaf in range(200, 400)] + rng.integers(
        1000, 1200, (120, 2)
    ).tolist()
    edges += [(-1, -2), (-2, -1), (500, 500)]
    roots = find_component_roots(
        spark.createDataFrame([*edges, (None, 1), (100, None)], "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, roots)) == sorted(
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    )


def test_long_path_converges_to_single_root(spark):
    roots_df = find_component_roots(
        spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert list(map(tuple, roots_df.groupBy("root").count().collect())) == [(0, 50_000)]


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        find_component_roots(spark.createDataFrame([], "a string, b string")).collect()
        == []
    )
