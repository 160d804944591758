"""Approximate nearest neighbour search by inner product, using hash-prefix forests.

Vectors are hash-partitioned into shards by id, so duplicate vectors cannot cause skew. Each task indexes one shard,
searches it for one block of queries and emits each query's top k. How far the search ascends the trees is calibrated
by a brute-force search on a bounded sample of the queries, which measures what is needed to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomine.errors import SettingError
from ludomine.functions.draws import SEED
from ludomine.llm.prefix_forest import PrefixForest
from ludomine.llm.storage import checkpoint
from ludomine.operators.distributed.batches import (
    to_record_batch,
    column_to_matrix,
    chunk_slices,
    column_to_vector,
)
from ludomine.operators.distributed.tiles import map_groups

MIN_SHARDS = 4
_QUERY_BATCH_SIZE = 1024
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. `recall` is the target on `sample_queries` queries; a task holds one shard and one query block."""

    recall: float = 0.96
    sample_queries: int = 256
    n_trees: int = 64
    shard_rows: int = 32_768
    block_queries: int = 8_192
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall <= 1
            or min(
                self.sample_queries, self.n_trees, self.shard_rows, self.block_queries
            )
            < 1
        ):
            raise SettingError(
                "The recall must lie in (0, 1], and all sizes must be positive."
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and exact inner product `score`.

    Both inputs have `vec_id` and `embedding`. A query never matches its own id, and matches all other vectors if there
    are at most `k`. Ties are broken by ascending id. Rows are dropped if their id is null or their vector is null, zero
    or contains a null or non-finite component. Duplicate ids keep only their greatest vector, and shorter vectors are
    zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise SettingError("At least one neighbour must be asked for.")
    vectors, queries = checkpoint(_select_valid_vectors(vectors)), checkpoint(
        _select_valid_vectors(queries)
    )
    (n_vectors, vector_dim), (n_queries, query_dim) = _get_matrix_shape(
        vectors
    ), _get_matrix_shape(queries)
    vectors, queries = (
        _pad_vectors(df, max(vector_dim, query_dim)) for df in (vectors, queries)
    )
    n_shards = max(MIN_SHARDS, math.ceil(n_vectors / settings.shard_rows))

    query_sample = queries.orderBy(F.xxhash64(F.lit(settings.seed), "id"), "id").limit(
        settings.sample_queries
    )
    exact_neighbours = _map_tiles(
        vectors,
        query_sample,
        n_shards,
        1,
        partial(_search_exact, k=k),
        f"{_NEIGHBOURS_SCHEMA}, n_entries bigint",
        settings,
    )
    entry_counts = np.sort(
        column_to_vector(
            _select_top_k(exact_neighbours, k).select("n_entries").toArrow(),
            "n_entries",
        )
    )
    required_entries = (
        entry_counts[math.ceil(settings.recall * len(entry_counts)) - 1]
        if len(entry_counts)
        else 0
    )
    # Reading n entries per tree guarantees at least n distinct rows.
    search = partial(
        _search_approximate,
        k=k,
        n_entries=max(
            int(required_entries),
            settings.n_trees * _compute_shard_quota(vectors, n_shards, k + 1),
        ),
    )

    n_blocks = max(1, math.ceil(n_queries / settings.block_queries))
    candidates = _map_tiles(
        vectors, queries, n_shards, n_blocks, search, _NEIGHBOURS_SCHEMA, settings
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Tile:
    """One shard sorted by ascending id, its forest index, and one block of queries."""

    forest: PrefixForest
    ids: np.ndarray
    vectors: np.ndarray
    query_ids: np.ndarray
    queries: np.ndarray

    def best(
        self, query_index: int, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of the query's top `k` among `rows`, which must be ascending."""
        rows = rows[self.ids[rows] != self.query_ids[query_index]]
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors get identical scores.
        scores = np.einsum("ij,j->i", self.vectors[rows], self.queries[query_index])
        if len(rows) > k:
            top_k_mask = ~(scores < np.partition(scores, -k)[-k])
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        order = np.argsort(-scores, kind="stable")[:k]
        return np.full(len(order), query_index), rows[order], scores[order]


def _search_approximate(
    tile: _Tile, k: int, n_entries: int
) -> Iterator[pa.RecordBatch]:
    for query_slice in chunk_slices(len(tile.queries), _QUERY_BATCH_SIZE):
        candidates = enumerate(
            tile.forest.candidates(tile.queries[query_slice], n_entries),
            query_slice.start,
        )
        query_indices, rows, scores = map(
            np.concatenate,
            zip(
                *(
                    tile.best(query_index, candidate_rows, k)
                    for query_index, candidate_rows in candidates
                )
            ),
        )
        yield to_record_batch(
            query_id=tile.query_ids[query_indices], vec_id=tile.ids[rows], score=scores
        )


def _search_exact(tile: _Tile, k: int) -> Iterator[pa.RecordBatch]:
    neighbours = (
        tile.best(query_index, np.arange(len(tile.ids)), k)
        for query_index in range(len(tile.queries))
    )
    query_indices, rows, scores = map(np.concatenate, zip(*neighbours))
    n_entries = tile.forest.entries_to_reach(
        tile.forest.hash_queries(tile.queries)[:, query_indices], rows
    )
    yield to_record_batch(
        query_id=tile.query_ids[query_indices],
        vec_id=tile.ids[rows],
        score=scores,
        n_entries=n_entries,
    )


def _map_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    n_shards: int,
    n_blocks: int,
    kernel: Callable[[_Tile], Iterator[pa.RecordBatch]],
    schema: str,
    settings: ForestSettings,
) -> DataFrame:
    def process_tile(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        shard = rows.filter(pc.invert(rows["is_query"])).sort_by("id")
        block = rows.filter(rows["is_query"])
        if shard.num_rows and block.num_rows:
            shard_vectors = column_to_matrix(shard)
            forest = PrefixForest(shard_vectors, settings.n_trees, settings.seed)
            yield from kernel(
                _Tile(
                    forest,
                    column_to_vector(shard, "id"),
                    shard_vectors,
                    column_to_vector(block, "id"),
                    column_to_matrix(block),
                )
            )

    replicated_vectors = vectors.select(
        "*",
        _hash_partition_id(n_shards).alias("shard"),
        _explode_partition_ids(n_blocks).alias("block"),
    )
    replicated_queries = queries.select(
        "*",
        _explode_partition_ids(n_shards).alias("shard"),
        _hash_partition_id(n_blocks).alias("block"),
    )
    combined = replicated_vectors.withColumn("is_query", F.lit(False)).union(
        replicated_queries.withColumn("is_query", F.lit(True))
    )
    tiled = combined.select(
        (F.col("shard") * n_blocks + F.col("block")).alias("tile"),
        "is_query",
        "id",
        "x",
    )
    return map_groups(tiled, ["tile"], process_tile, schema, n_shards * n_blocks)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1).cast("bigint")))


def _compute_shard_quota(vectors: DataFrame, n_shards: int, n_rows: int) -> int:
    """Return the smallest per-shard row limit that yields `n_rows` in total, or all rows if there are fewer."""
    largest_shards = (
        vectors.groupBy(_hash_partition_id(n_shards))
        .count()
        .orderBy(F.desc("count"))
        .limit(n_rows)
        .toArrow()
    )
    shard_sizes = column_to_vector(largest_shards, "count")
    return next(
        (
            quota
            for quota in range(1, n_rows)
            if np.minimum(shard_sizes, quota).sum() >= n_rows
        ),
        n_rows,
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("x"),
    )
    # Spark orders NaN above infinity, so one comparison excludes both.
    is_finite = F.forall("x", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("x", lambda value: value != 0)
    )
    return valid_vectors.groupBy("id").agg(F.max("x").alias("x"))


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    return df.agg(F.count("*"), F.zeroifnull(F.max(F.size("x")))).first()


def _pad_vectors(df: DataFrame, dim: int) -> DataFrame:
    return df.withColumn(
        "x", F.concat("x", F.array_repeat(F.lit(0.0), dim - F.size("x")))
    )
