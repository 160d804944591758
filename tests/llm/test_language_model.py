import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludomine.llm import language_model, ngram_counts, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_lowercase_words

START, END = 0, 1


def chain_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, token_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(120)):
        token_ids.append(
            (3 * token_ids[-1] + token_ids[-2]) % 23
            if rng.random() < 0.6
            else int(rng.paretovariate(0.7))
        )
    return " ".join(f"{rng.choice('wW')}{token_id}" for token_id in token_ids)


def events(text, order):
    tokens = [START] * (order - 1) + split_lowercase_words(text) + [END]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


class ReferenceLanguageModel:
    """In-memory reference implementation of the n-gram language model."""

    def __init__(self, texts, order):
        ngrams = [
            event[start:]
            for text in texts
            for event in events(text, order)
            for start in range(order)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.n_distinct = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(self, event, vocab_size):
        ngrams = [event[start:] for start in reversed(range(len(event)))]
        context_counts = [
            self.contexts[ngram[:-1]] for ngram in ngrams if self.contexts[ngram[:-1]]
        ]
        likelihoods = [
            self.grams[ngram] / max(self.contexts[ngram[:-1]], 1) for ngram in ngrams
        ]
        return (
            len(context_counts) - 1,
            int(math.log2(context_counts[-1])) if len(context_counts) > 1 else 0,
        ), [1 / (vocab_size + 1), *likelihoods]


@pytest.mark.parametrize(
    ("order", "direct_owners"),
    [(1, 1000), (3, 1000), (3, 0)],
    ids=["1", "3", "3 by relays"],
)
def test_weights_and_scores_match_reference_model(
    spark, monkeypatch, order, direct_owners
):
    monkeypatch.setattr(ngram_counts, "MAX_DIRECT_OWNERS", direct_owners)
    monkeypatch.setattr(ngram_counts, "OWNER_TOKENS", 1500)
    monkeypatch.setattr(language_model, "MAX_STEPS", 3)
    monkeypatch.setattr(language_model, "TOLERANCE", 0)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS * 3, *map(chain_text, range(200)), *[chain_text(0)] * 100]
        )
    )
    rows += [rows[-1], (None, "w1 w2 unheard")]
    fold = F.col("doc_id") % 5
    result = language_model.score_documents(
        documents(spark, rows), fold != 0, order, is_deleted=fold == 1
    )

    def get_texts(*folds):
        return [
            text for doc_id, text in rows if doc_id is not None and doc_id % 5 in folds
        ]

    final_model = ReferenceLanguageModel(get_texts(1, 2, 3, 4), order)
    retained_model = ReferenceLanguageModel(get_texts(2, 3, 4), order)
    held_out = defaultdict(list)
    for event in (event for text in get_texts(1) for event in events(text, order)):
        bucket, estimates = retained_model.estimates(event, final_model.n_distinct)
        held_out[bucket].append(estimates)
    for (level, count_bin), estimates in held_out.items():
        weights = prior = (np.arange(order + 1) <= level + 1).astype(float)
        for _ in range(3):
            weighted_probs = weights * estimates
            weights = (weighted_probs / weighted_probs.sum(axis=1, keepdims=True)).sum(
                axis=0
            ) + prior
        np.testing.assert_allclose(
            result.weights[level, count_bin], weights / weights.sum(), rtol=1e-5
        )

    def score_text(text):
        event_estimates = (
            final_model.estimates(event, final_model.n_distinct)
            for event in events(text, order)
        )
        return sum(
            math.log10(result.weights[bucket] @ estimates)
            for bucket, estimates in event_estimates
        )

    scores = result.scores.collect()
    assert len(scores) == len(rows)
    assert {row.doc_id: row.score for row in scores} == pytest.approx(
        {doc_id: score_text(text) for doc_id, text in rows}
    )


def test_baseline_scores_match_reference_and_model_beats_baseline_on_held_out_documents(
    sample,
):
    texts = {
        row["doc_id"]: row["text"] for row in sample.table("documents").to_pylist()
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts
    }
    counts = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if not is_held_out[doc_id]], order=1
    ).grams
    total = counts.total()
    result = sample.run(queries.language_model_scores)
    assert sorted(result.doc_id) == sorted(texts)
    for row in result.itertuples(index=False):
        token_counts = np.array(
            [counts[event] for event in events(texts[row.doc_id], 1)]
        )
        assert row[1:5] == (
            is_held_out[row.doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 0.1) / (total + 0.1 * (len(counts) + 1))).sum()
        )
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_scores_documents_larger_than_block_size(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 1000)
    df = documents(
        spark, [(1, "a b " * 600_000), (2, "a b " * 600_000), (3, "a")], n_partitions=1
    )
    scores = language_model.score_documents(
        df, F.lit(True), order=2, is_deleted=F.lit(False)
    ).scores.collect()
    assert (
        sorted(row.n_known for row in scores) == [2, 1_200_001, 1_200_001]
        and scores[0].train_tokens == 2_400_004
    )


def test_handles_empty_training_set_and_empty_input(spark):
    df = documents(spark, [(1, "some words"), (2, None)])
    scores = language_model.score_documents(df, F.lit(False), order=2).scores.collect()
    assert sorted(row[:7] for row in scores) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
    assert (
        language_model.score_documents(
            df.limit(0), F.lit(True), order=2
        ).scores.collect()
        == []
    )
