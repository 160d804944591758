"""Queries that run each operator with its production settings on a full table from a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine.llm import (
    language_model,
    mixing,
    pieces,
    quality,
    secrets,
    simhash,
    token_shards,
    vector_search,
)
from ludomine.runtime import new_shared_path
from ludomine.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
GENERIC_SECRET_KINDS = ("assign", "access", "hex")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out 10% from training based on the id's checksum."""
    is_training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return language_model.score_documents(
        _read_documents(spark, data_dir), is_training
    ).scores


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule that matches the corpus's token count and roughly balances its sources."""
    return mixing.build_sampling_schedule(_read_documents(spark, data_dir))


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the SentencePiece model and check that the round trip is lossless."""
    return encode_documents(_read_documents(spark, data_dir), tokenizer_dir)


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise each input row and return `doc_id`, `ids`, `lossless` and `n_tokens` (0 for null text)."""
    vocabulary = pieces.load_vocabulary(
        pieces.resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = documents.select(
        "doc_id", pieces.encode(F.col("text"), vocabulary).alias("encoded")
    )
    return encoded.select(
        "doc_id",
        "encoded.*",
        F.zeroifnull(F.array_size("encoded.ids")).alias("n_tokens"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a digest for the generic kinds."""
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        return F.array_join(
            F.transform(
                selected_spans,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return secrets.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in GENERIC_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_spans(*GENERIC_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and quality result; `base_failed` flags overly short or repetitive text."""
    base_failed = F.arrays_overlap("failed", F.lit(["words", "repeated_words"])).alias(
        "base_failed"
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, base_failed, "kept", "failed"
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards, by default to shared storage, and return the shard index."""
    vocabulary = token_shards.BpeVocabulary.load(
        pieces.resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    shard_dir = output_dir or new_shared_path(spark, "token-shards")
    return token_shards.write_shards(
        _read_documents(spark, data_dir), shard_dir, vocabulary
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
