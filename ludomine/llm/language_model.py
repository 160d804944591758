"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimate of every order whose
context was seen. Weights are bucketed by the length of the longest seen context and the log2 of its count.
A validation ("deleted") split of the training documents is excluded from the counts, and expectation-maximisation (EM)
fits the weights that maximise its likelihood. The final model uses those weights with all training documents' counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.errors import SettingError
from ludomine.functions.draws import uniform
from ludomine.llm.ngram_counts import (
    DELETED,
    KEPT,
    UNSEEN,
    CountedBlock,
    CountedCorpus,
    count_ngrams,
)
from ludomine.llm.storage import checkpoint
from ludomine.llm.texts import select_id_and_text
from ludomine.operators.distributed.batches import to_record_batch
from ludomine.operators.distributed.passes import reduce_batches

VALIDATION_FRACTION = 0.1
ADDITIVE_SMOOTHING = 0.1
COUNT_BUCKETS = 64
# EM stops when a step improves the natural log-likelihood per validation token by less than this.
TOLERANCE = 1e-4
MAX_STEPS = 100
TOKENS_PER_PASS = 2_000_000

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and fitted `weights[longest seen n - 1, log2 of context count, n]`, where n = 0 is uniform."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _CorpusTotals:
    """Document and token totals for the corpus splits that the n-gram counts came from."""

    n_documents: int
    n_tokens: int
    n_distinct_tokens: int

    @classmethod
    def of(cls, corpus: CountedCorpus, *roles: int) -> _CorpusTotals:
        sizes = (
            sum(by_role[role] for role in roles)
            for by_role in (corpus.n_documents, corpus.n_tokens)
        )
        return cls(*sizes, corpus.n_distinct_tokens)

    @property
    def uniform_probability(self) -> float:
        """The uniform token probability, treating all out-of-vocabulary tokens as a single token."""
        return 1 / (self.n_distinct_tokens + 1)


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    is_deleted: Column | None = None,
) -> ScoredCorpus:
    """Train on the rows where `is_training` is true, and score every row.

    The scores have `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, the log10
    probabilities `base_score` (unigrams with additive smoothing) and `score`, and the model's `perplexity`.
    `is_deleted` selects the validation split of the training rows, by default 10% sampled by a hash of the id.

    Tokens are the words with A-Z lower-cased, plus an end token; null or empty text has only the end token. Duplicate
    rows are all counted. With no validation rows, weights are equal; with no training rows, every score is 0.
    A row whose `is_training` is null is held out. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1:
        raise SettingError("An n-gram model needs an order of at least 1.")
    is_deleted = (
        uniform(F.col("doc_id")) < VALIDATION_FRACTION
        if is_deleted is None
        else is_deleted
    )
    role = (
        F.when(is_training & is_deleted, DELETED)
        .when(is_training, KEPT)
        .otherwise(UNSEEN)
    )
    corpus = count_ngrams(select_id_and_text(documents, role.alias("role")), order)

    weights = _fit_interpolation_weights(corpus)
    scores = corpus.map_blocks(
        partial(
            _scores, totals=_CorpusTotals.of(corpus, KEPT, DELETED), weights=weights
        ),
        _SCORES_SCHEMA,
    )
    return ScoredCorpus(
        scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        ),
        weights,
    )


def _estimate_ngram_probabilities(
    block: CountedBlock, totals: _CorpusTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood probability per order (0 for an unseen context)."""
    buckets = np.zeros(block.lengths.sum(), np.int32)
    estimates = []
    context_counts = np.full(len(buckets), totals.n_tokens)
    for context_length, counts in enumerate(block.counts):
        estimates.append(counts / np.maximum(context_counts, 1))
        if context_length:
            np.copyto(
                buckets,
                context_length * COUNT_BUCKETS + np.frexp(context_counts)[1] - 1,
                where=context_counts > 0,
            )
        # Every token except the end token has a successor, so a context's count equals the preceding n-gram's count.
        context_counts = np.roll(counts, 1)
        context_counts[block.starts] = totals.n_documents
    return buckets, estimates


def _scores(
    block: CountedBlock, totals: _CorpusTotals, weights: np.ndarray
) -> pa.RecordBatch:
    buckets, estimates = _estimate_ngram_probabilities(block, totals)
    components = zip(
        weights.reshape(-1, weights.shape[-1]).T,
        [totals.uniform_probability, *estimates],
        strict=True,
    )
    interpolated = sum(weight[buckets] * estimate for weight, estimate in components)
    smoothed_total = totals.n_tokens + ADDITIVE_SMOOTHING * (
        totals.n_distinct_tokens + 1
    )
    return to_record_batch(
        doc_id=block.doc_ids,
        held_out=np.full(len(block.lengths), block.role == UNSEEN),
        n_tokens=block.lengths,
        n_known=np.add.reduceat(np.sign(block.counts[0]), block.starts),
        train_tokens=np.full(len(block.lengths), totals.n_tokens),
        base_score=np.add.reduceat(
            np.log10((block.counts[0] + ADDITIVE_SMOOTHING) / smoothed_total),
            block.starts,
        ),
        score=np.add.reduceat(np.log10(interpolated), block.starts),
    )


def _event_dtype(order: int) -> np.dtype:
    return np.dtype(
        [("bucket", "<i2"), ("times", "<i4"), ("estimates", "<f4", (order,))]
    )


def _held_out_events(block: CountedBlock, totals: _CorpusTotals) -> pa.RecordBatch:
    """Serialise a validation block's EM inputs: the bucket, frequency and estimates of each distinct n-gram."""
    buckets, estimates = _estimate_ngram_probabilities(block, totals)
    frequencies = np.bincount(block.longest_gram_ids)
    events = np.empty(len(frequencies), _event_dtype(len(estimates)))
    events["times"] = frequencies
    events["bucket"][block.longest_gram_ids] = buckets
    events["estimates"][block.longest_gram_ids] = np.column_stack(estimates)
    return pa.record_batch({"events": [events.tobytes()]})


def _expectation_step(
    batch: pa.RecordBatch, weights: np.ndarray, totals: _CorpusTotals
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the expected counts per bucket and mixture component, and the log-likelihood of the events."""
    component_weights = weights.reshape(-1, weights.shape[-1]).T
    for payload in batch["events"]:
        events = np.frombuffer(payload.as_buffer(), _event_dtype(len(weights)))
        buckets, estimates = events["bucket"].astype(np.intp), [
            totals.uniform_probability,
            *events["estimates"].T,
        ]
        terms = [
            weight[buckets] * estimate
            for weight, estimate in zip(component_weights, estimates, strict=True)
        ]
        interpolated = sum(terms)
        scale = events["times"] / interpolated
        expected_counts = [
            np.bincount(buckets, term * scale, component_weights.shape[1])
            for term in terms
        ]
        yield "explained", np.column_stack(expected_counts).reshape(weights.shape)
        yield "likelihood", (events["times"] * np.log(interpolated)).sum()


def _fit_interpolation_weights(corpus: CountedCorpus) -> np.ndarray:
    order = corpus.order
    totals = _CorpusTotals.of(corpus, KEPT)
    n_validation_tokens = corpus.n_tokens[DELETED]
    # A pseudocount of one per usable component prevents zero weights in sparse buckets.
    usable_mask = (
        np.tri(order, order + 1, 1)
        if corpus.n_distinct_tokens
        else np.eye(1, order + 1).repeat(order, axis=0)
    )
    prior = usable_mask[:, None, :].repeat(COUNT_BUCKETS, axis=1)
    weights = prior / prior.sum(axis=-1, keepdims=True)
    if not n_validation_tokens or not totals.n_tokens:
        return weights

    events = corpus.map_blocks(
        partial(_held_out_events, totals=totals), "events binary", deleted_only=True
    )
    events = checkpoint(events).coalesce(
        math.ceil(n_validation_tokens / TOKENS_PER_PASS)
    )
    log_likelihood = -math.inf
    for _ in range(MAX_STEPS):
        stats = reduce_batches(
            events, partial(_expectation_step, weights=weights, totals=totals)
        )
        expected_counts = _fill_empty_buckets(stats["explained"]) + prior
        weights = expected_counts / expected_counts.sum(axis=-1, keepdims=True)
        if stats["likelihood"] - log_likelihood < TOLERANCE * n_validation_tokens:
            break
        log_likelihood = stats["likelihood"]
    return weights


def _fill_empty_buckets(expected_counts: np.ndarray) -> np.ndarray:
    """Forward-fill buckets with no validation tokens from the nearest lower-count bucket of the same order."""
    bucket_indices = np.where(expected_counts.any(axis=-1), np.arange(COUNT_BUCKETS), 0)
    return np.take_along_axis(
        expected_counts,
        np.maximum.accumulate(bucket_indices, axis=1)[..., None],
        axis=1,
    )
