import math

import numpy as np
import pyarrow as pa
import pytest

from ludomine.llm import queries
from ludomine.llm.prefix_forest import PrefixForest
from ludomine.llm.vector_search import ForestSettings, nearest_neighbours
from tests.support.tables import write_table


def make_embeddings_table(vectors):
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": list(vectors),
            "x": np.zeros(len(vectors)),
        }
    )


def recall(neighbours, vectors, k):
    """Return mean recall@k, asserting that ranks are complete, scores are exact and results are sorted."""
    recalls = []
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert list(rows["rank"]) == list(range(1, k + 1))
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            zip(-rows.score, rows.vec_id)
        )
        recalls.append(
            np.isin(rows.vec_id, np.argsort(-scores, kind="stable")[:k]).mean()
        )
    return np.mean(recalls)


def test_candidates_use_longest_prefix_with_enough_entries_across_trees():
    vectors = np.random.default_rng(0).normal(size=(400, 6))
    forest = PrefixForest(vectors, n_trees=5, seed=0)
    query_vectors = vectors[:10]
    hashes = forest.hash_queries(query_vectors)
    for n_entries in (1, 30, 500, 10**6):
        for query_id, candidates in enumerate(
            forest.candidates(query_vectors, n_entries)
        ):
            prefix_lens = 64 - np.vectorize(lambda bits: int(bits).bit_length())(
                forest.hashes ^ hashes[:, [query_id]]
            )
            depth = max(
                (
                    depth
                    for depth in range(65)
                    if (prefix_lens >= depth).sum() >= n_entries
                ),
                default=0,
            )
            np.testing.assert_array_equal(
                candidates, np.flatnonzero(prefix_lens.max(axis=0) >= depth)
            )
            required_entries = forest.entries_to_reach(
                hashes[:, [query_id] * len(vectors)], np.arange(len(vectors))
            )
            np.testing.assert_array_equal(
                candidates, np.flatnonzero(required_entries <= n_entries)
            )


def test_recall_on_random_gaussian_vectors(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(20_000, 48)).astype(np.float32)
    write_table(tmp_path, "embeddings", make_embeddings_table(vectors))
    neighbours = queries.embedding_neighbours(spark, str(tmp_path)).toPandas()
    assert (
        set(neighbours.query_id) == set(range(0, len(vectors), 20))
        and 0.93 <= recall(neighbours, vectors, 20) < 1
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 9)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    df = spark.createDataFrame(make_embeddings_table(vectors))
    settings = ForestSettings(n_trees=8, shard_rows=500, block_queries=100)
    neighbours = nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), 5, settings
    ).toPandas()
    assert (
        neighbours.query_id.nunique() == 300 and recall(neighbours, vectors, 5) >= 0.9
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [2.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)],
        "vec_id bigint, embedding array<float>",
    )
    neighbours = nearest_neighbours(
        df, df.where("vec_id = 0 OR vec_id >= 10"), 20
    ).collect()
    assert sorted(map(tuple, neighbours)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("n_vectors", [0, 1])
def test_returns_no_neighbours_for_empty_or_single_row_input(spark, n_vectors):
    df = spark.createDataFrame(
        [(0, [1.0])] * n_vectors, "vec_id bigint, embedding array<float>"
    )
    assert nearest_neighbours(df, df, 3).collect() == []
