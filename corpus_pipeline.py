"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read back as the next
stage's input. Every stage but the last preserves its input columns, including any extra ones. Empty input produces
empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine.llm import mixing, quality, queries, secrets, simhash
from ludomine.runtime import build_session
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust `n_chars` by the change in text length. All rows are kept and nulls stay null."""
    text_length = F.zeroifnull(F.length("text"))
    redacted = secrets.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source; rows with no words are dropped."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, returning `doc_id` and SentencePiece `ids` (null if the text is null)."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and write each stage's output, by default to shared storage."""
    output = OutputFolder.at(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.store(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for each stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
