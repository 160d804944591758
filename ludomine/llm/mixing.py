"""Temperature sampling: flatten the token distribution across sources, then sample each source up to its budget.

A source's weight is its token share raised to an exponent between 1 (proportional) and 0 (uniform). Its documents
are hash-partitioned into small blocks, and each epoch visits the blocks in a new seeded order until the budget is
reached. No document repeats until all others in its source have been sampled, and a source that dominates the corpus
is spread over proportionally more blocks, which avoids skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomine.errors import SettingError
from ludomine.functions.draws import SEED
from ludomine.llm.storage import checkpoint, materialise_lookup
from ludomine.llm.texts import WORD_PATTERN, row_key, text_or_empty, row_struct
from ludomine.operators.distributed.batches import column_to_vector
from ludomine.operators.distributed.ordering import with_running_totals

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureSettings:
    """Sampling targets and limits. `max_repeats` takes precedence over `entropy` when they conflict.

    `entropy` is the target entropy of the weights as a fraction of the maximum. `max_repeats` caps the ratio of a
    source's budget to its token count. `budget` is the total number of tokens to sample, by default the corpus size.
    """

    entropy: float = 0.97
    max_repeats: float = 4.0
    budget: int | None = None
    block_tokens: int = 16_384
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or self.block_tokens < 1
            or (self.budget or 0) < 0
        ):
            raise SettingError(
                "The entropy must lie in [0, 1], blocks need tokens, and the budget cannot be negative."
            )


def solve_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, budget: float, mixture: MixtureSettings
) -> float:
    """Return the largest exponent that meets the entropy target, increased if needed to satisfy `max_repeats`.

    There are `n_sources[i]` sources of `sizes[i]` tokens each.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(n_sources @ (weights * np.log(weights))) >= mixture.entropy * math.log(
            n_sources.sum()
        )

    def within_repeat_limit(exponent: float) -> bool:
        return (
            compute_weights(exponent) * budget / sizes
        ).max() <= mixture.max_repeats * (1 + 1e-12)

    if not within_repeat_limit(1.0):
        raise SettingError(
            f"A budget of {budget:.0f} tokens is more than {mixture.max_repeats} times the corpus."
        )
    return max(
        _bisect_nearest_feasible(meets_entropy_target, wanted=1.0, safe=0.0),
        _bisect_nearest_feasible(within_repeat_limit, 0.0, 1.0),
    )


def build_sampling_schedule(
    documents: DataFrame,
    mixture: MixtureSettings = MixtureSettings(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sample: `doc_id`, `source`, its `weight`, `epoch` (zero-based), `n_tokens` and `progress`.

    `progress` is the fraction of the source's budget used at the document's midpoint, so sorting by it interleaves
    the sources by weight. Each budget is met to within half a document. `n_tokens` defaults to the word count.
    Rows without tokens are never sampled, null is treated as its own source, and duplicates (same id, text and
    source) are sampled together. Other columns are ignored, and empty input returns no rows.
    """
    samples = _sample_documents(documents, mixture, n_tokens)
    exploded = samples.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    row_tokens = (F.col("n_tokens") / F.col("n_rows")).cast("bigint").alias("n_tokens")
    return exploded.select(
        "key.doc_id", "origin.source", "weight", "epoch", row_tokens, "progress"
    )


def mix(
    documents: DataFrame,
    mixture: MixtureSettings = MixtureSettings(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return each input row, with all its columns, as many times as `build_sampling_schedule` samples it."""
    sample_counts = (
        _sample_documents(documents, mixture, n_tokens)
        .groupBy("origin", "key")
        .agg(F.count("*").alias("times"))
    )
    joined = documents.select(row_struct(), *_document_join_keys()).join(
        materialise_lookup(sample_counts), ["origin", "key"]
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
        "row.*"
    )


def _bisect_nearest_feasible(
    is_feasible: Callable[[float], bool], wanted: float, safe: float
) -> float:
    """Find the feasible value nearest to `wanted` by bisection, assuming that `safe` is feasible."""
    if is_feasible(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (wanted + safe) / 2
        wanted, safe = (wanted, midpoint) if is_feasible(midpoint) else (midpoint, safe)
    return safe


def _document_join_keys() -> tuple[Column, Column]:
    """Return the source and document join keys. Wrapping the source in a struct makes the join null-safe."""
    return F.struct("source").alias("origin"), row_key().alias("key")


def _sample_documents(
    documents: DataFrame, mixture: MixtureSettings, n_tokens: Column | None
) -> DataFrame:
    n_tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if n_tokens is None
        else n_tokens
    )
    token_counts = documents.select(
        *_document_join_keys(), n_tokens.cast("bigint").alias("n_tokens")
    )
    distinct_docs = token_counts.groupBy("origin", "key").agg(
        F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")
    )
    distinct_docs = checkpoint(distinct_docs.filter("n_tokens > 0"))

    doc_hash = F.xxhash64(F.lit(mixture.seed), "key")
    n_blocks = F.ceil(F.col("source_tokens") / mixture.block_tokens)
    # Checkpoint so the window does not reuse a shuffle join's partitioning, which puts a whole source in one partition.
    bucketed_docs = checkpoint(
        distinct_docs.join(
            _compute_token_budgets(distinct_docs, mixture), "origin"
        ).withColumn("block", F.pmod(doc_hash, n_blocks))
    )
    block_window = Window.partitionBy("origin", "block").orderBy(doc_hash, "key")
    midpoints = bucketed_docs.withColumn(
        "middle", F.sum("n_tokens").over(block_window) - F.col("n_tokens") / 2
    )

    candidates = midpoints.join(
        _compute_block_offsets(bucketed_docs, mixture.seed), ["origin", "block"]
    )
    progress = F.try_divide(F.col("start") + F.col("middle"), F.col("budget"))
    return candidates.withColumn("progress", progress).filter("progress < 1")


def _compute_token_budgets(
    distinct_docs: DataFrame, mixture: MixtureSettings
) -> DataFrame:
    sources = checkpoint(
        distinct_docs.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    # Safe to collect: T tokens allow fewer than sqrt(2 T) distinct sizes, regardless of the number of sources.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes = column_to_vector(histogram, "source_tokens").astype(np.float64)
    n_sources = column_to_vector(histogram, "count")
    budget = float(n_sources @ sizes if mixture.budget is None else mixture.budget)
    exponent = solve_exponent(sizes, n_sources, budget, mixture) if len(sizes) else 1.0
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(float(n_sources @ sizes**exponent))
    )
    return materialise_lookup(
        sources.withColumns({"weight": weight, "budget": F.round(weight * budget)})
    )


def _compute_block_offsets(bucketed_docs: DataFrame, seed: int) -> DataFrame:
    """Compute `start` per epoch and block: the cumulative tokens sampled from the source before that block."""
    blocks = bucketed_docs.groupBy("origin", "block", "source_tokens", "budget").agg(
        F.sum("n_tokens").alias("size")
    )
    last_epoch = F.floor(F.col("budget") / F.col("source_tokens")).cast("int")
    epoch_blocks = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    epoch_blocks = epoch_blocks.withColumn(
        "turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block")
    )
    cumulative = with_running_totals(
        epoch_blocks, ["epoch", "turn", "block"], {"end": F.col("size")}, ["origin"]
    )
    return cumulative.select(
        "origin", "block", "epoch", (F.col("end") - F.col("size")).alias("start")
    )
