from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ludomine.llm import pieces, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def run(spark, rows, data_dir):
    """Run the pipeline and return the output rows of each stage."""
    input_df = documents(spark, rows)
    input_df.write.parquet(str(data_dir / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(data_dir), data_dir / "output")
    stage_dfs = [
        spark.read.parquet(str(data_dir / "output" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    return [df.collect() for df in (*stage_dfs, result_df)]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, prose(doc_id, 400), "big" if doc_id < 40 else None)
        for doc_id in range(45)
    ]
    # This credential is fake.
    secret_row = (50, prose(50) + ' token = "MadeUpMadeUp1234"', None)
    duplicates = [
        (60, clean[0][1], "big"),
        (61, clean[1][1] + " the", "big"),
        clean[2],
        (None, clean[3][1]),
    ]
    low_quality = list(
        enumerate([*EDGE_CASE_TEXTS, prose(70).replace(" ", "### ")], 70)
    )
    filtered, deduped, redacted, mixed, encoded = run(
        spark, [*clean, secret_row, *duplicates, *low_quality], tmp_path
    )

    assert Counter(row.doc_id for row in filtered) == Counter(
        row[0] for row in [*clean, secret_row, *duplicates]
    )
    assert sorted(row.doc_id for row in deduped) == [*range(45), 50]
    texts = {row[0]: row[1] for row in clean} | {
        50: prose(50) + ' token = "[REDACTED]"'
    }
    assert {row.doc_id: row.text for row in redacted} == texts and all(
        row.n_chars == len(row.text) for row in redacted
    )
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["big"] < 32 and source_counts[None] > 15
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    processor = SentencePieceProcessor(
        model_file=pieces.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert all(row.ids == processor.encode(texts[row.doc_id]) for row in encoded)


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert run(spark, [], tmp_path) == [[]] * 5


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 1, 2, 0, 2])),
)
def test_stages_handle_all_null_rows(spark, stage, n_rows):
    schema = documents(spark, []).schema
    assert (
        len(
            stage(
                spark, spark.createDataFrame([[None] * len(schema)] * 2, schema), ""
            ).collect()
        )
        == n_rows
    )
