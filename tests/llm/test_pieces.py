import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ludomine.errors import SettingError
from ludomine.llm import pieces, queries
from ludomine.llm.lockstep import NO_PIECE, VectorisedSegmenter
from ludomine.llm.viterbi import Segmenter
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, prose


@pytest.fixture(scope="module")
def model_path():
    return pieces.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return pieces.load_vocabulary(model_path)


@pytest.fixture(scope="module")
def texts(vocabulary):
    """Return edge-case texts and random concatenations of pieces with ambiguous token boundaries."""
    rng = random.Random(0)
    tokens = list(vocabulary.ids)
    concatenated = [
        "".join(rng.choices([*rng.sample(tokens, 8), " ", "\n"], k=20))
        for _ in range(1000)
    ]
    runs = [char * length for char in " a-=." for length in range(1, 70)]
    return [
        *EDGE_CASE_TEXTS[1:],
        "<s> <0x41>",
        prose(0, 50_000),
        prose(1, 5000).replace(" ", ""),
        *concatenated,
        *runs,
    ]


def enumerate_segmentations(text, scores):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in scores:
            yield from (
                [text[:length], *rest]
                for rest in enumerate_segmentations(text[length:], scores)
            )


def test_viterbi_finds_highest_scoring_segmentation():
    rng = random.Random(0)
    for _ in range(100):
        tokens = [
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 3))) for _ in range(6)),
        ]
        scores, text = {piece: -rng.uniform(1, 3) for piece in tokens}, "".join(
            rng.choices("ab", k=16)
        )
        actual = list(
            itertools.chain(*Segmenter(scores, by_merges=False).commits(text))
        )
        best_score = max(
            sum(map(scores.get, path)) for path in enumerate_segmentations(text, scores)
        )
        assert "".join(actual) == text and sum(
            map(scores.get, actual)
        ) == pytest.approx(best_score)


def merge_greedily(text, scores):
    parts = list(text)
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        i = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_bpe_matches_greedy_merging_with_tied_and_unordered_ranks():
    rng = random.Random(0)
    for _ in range(1000):
        tokens = [
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        ]
        scores = {piece: -rng.randrange(5) for piece in tokens}
        text = "".join(rng.choices("aaabbbc", k=40))
        assert list(
            itertools.chain(*Segmenter(scores, by_merges=True).commits(text))
        ) == merge_greedily(text, scores)


@pytest.mark.parametrize("by_merges", [False, True])
def test_vectorised_segmenter_matches_streaming_segmenter(by_merges):
    rng = random.Random(0)
    for _ in range(30):
        tokens = [
            "a",
            *(
                "".join(rng.choices("aé", k=rng.randint(1, 5)))
                for _ in range(rng.randrange(25))
            ),
        ]
        segmenter = Segmenter({piece: -rng.randrange(5) for piece in tokens}, by_merges)
        chunks = [
            "".join(rng.choices("aaaééé😀", k=rng.randrange(16))) for _ in range(100)
        ]
        actual = VectorisedSegmenter(segmenter).segment(
            "".join(chunks), np.cumsum([0, *map(len, chunks)])
        )
        expected_lengths = [
            len(piece)
            for chunk in chunks
            for run in segmenter.commits(chunk)
            for piece in run
        ]
        assert (
            np.diff(np.flatnonzero(actual != NO_PIECE), append=len(actual)).tolist()
            == expected_lengths
        )


def test_lookahead_is_bounded_on_infinite_stream(vocabulary):
    segmenter = Segmenter(vocabulary.scores, by_merges=True)
    consumed = []
    stream = (
        consumed.append(char) or char
        for char in itertools.cycle(prose(0).replace(" ", ""))
    )
    n_committed = 0
    for run in itertools.islice(segmenter.commits(stream), 500):
        assert len(consumed) - n_committed <= 2 * segmenter.max_length
        n_committed += len("".join(run))


def test_encoding_matches_sentencepiece_and_round_trips(
    spark, model_path, vocabulary, texts, monkeypatch
):
    monkeypatch.setattr(pieces, "REMEMBERED_CHARACTERS", 1000)
    encoded_df = queries.encode_documents(documents(spark, enumerate(texts)))
    assert get_executed_plan(encoded_df).count("ArrowEvalPython") == 1
    actual = sorted(
        encoded_df.withColumn("text", pieces.decode(F.col("ids"), vocabulary)).collect()
    )
    assert [row.ids for row in actual] == SentencePieceProcessor(
        model_file=model_path
    ).encode(texts)
    assert [row.text for row in actual] == texts and all(row.lossless for row in actual)


def test_unigram_encoding_matches_sentencepiece(spark, model_path, texts, tmp_path):
    # Reuse the public model's pieces with synthetic scores that sum exactly in single precision.
    model = ModelProto.FromString(Path(model_path).read_bytes())
    rng = random.Random(0)
    path = tmp_path / "model"
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(64, 640) / 64
    path.write_bytes(model.SerializeToString())
    short_texts = [text for text in texts if len(text) < 1000]
    ids = pieces.encode(F.col("text"), pieces.load_vocabulary(path))["ids"]
    actual = sorted(
        documents(spark, enumerate(short_texts)).select("doc_id", ids).collect()
    )
    assert [row[1] for row in actual] == SentencePieceProcessor(
        model_file=str(path)
    ).encode(short_texts)

    model.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(model.SerializeToString())
    with pytest.raises(SettingError, match="normalises"):
        pieces.load_vocabulary(path)


def test_encoding_handles_nulls_duplicates_and_whitespace_marker(spark):
    df = documents(spark, [(None, None), (1, ""), (2, "a▁b"), (2, "a▁b")])
    actual = queries.encode_documents(df).orderBy("doc_id").collect()
    assert [(row.ids, row.n_tokens) for row in actual[:2]] == [(None, 0), ([], 0)]
    assert actual[2] == actual[3] and all(row.lossless for row in actual)
    assert queries.encode_documents(df.limit(0)).collect() == []


@pytest.mark.parametrize("text", [None, "", "a", "a" * 100])
def test_encodes_single_row_batch(spark, model_path, text):
    (row,) = queries.encode_documents(
        documents(spark, [(1, text)], n_partitions=1)
    ).collect()
    assert row.ids == (
        None
        if text is None
        else SentencePieceProcessor(model_file=model_path).encode(text)
    )


def test_decoding_handles_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.ids[" the"]
    invalid_byte_id = vocabulary.byte_ids[0xFF]
    cases = [
        (None, None),
        ([], ""),
        ([1, word_id, word_id, 2], "the the"),
        ([word_id, invalid_byte_id], "the�"),
    ]
    cases += [([word_id, unknown_id], "the ⁇ ") for unknown_id in (0, -1, 10**6, None)]
    df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert all(
        row[0] == row[1]
        for row in df.select("expected", pieces.decode(df.ids, vocabulary)).collect()
    )
