import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ludomine.errors import SettingError
from ludomine.llm import golay, queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    documents,
    split_lowercase_words,
    get_executed_plan,
    prose,
)
from tests.llm.graphs import reference_connected_components
from tests.support.tables import write_table


def fingerprint(text):
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_pairs_within_distance(fingerprints, max_distance=4):
    bits = np.array(fingerprints).astype(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def test_golay_code_corrects_all_three_bit_errors():
    rng = np.random.default_rng(0)
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in itertools.combinations(range(23), 3)
        ],
        np.int32,
    )
    for message in rng.integers(0, 4096, 20):
        codeword = np.bitwise_xor.reduce(
            [
                (message >> bit & 1) * (golay.GENERATOR_POLYNOMIAL << bit)
                for bit in range(12)
            ]
        )
        assert set(golay.codeword_indices(codeword ^ errors)) == {codeword >> 11}


@pytest.mark.parametrize("original", [0, 0x9E3779B97F4A7C15])
def test_fingerprints_within_hamming_distance_four_share_a_key(original):
    patterns = (
        bits
        for weight in range(5)
        for bits in itertools.combinations([1 << bit for bit in range(64)], weight)
    )
    neighbours = np.array([sum(bits) for bits in patterns], np.uint64) ^ np.uint64(
        original
    )
    _, original_keys = golay.fuzzy_keys(neighbours[:1])
    for batch in np.array_split(neighbours.view(np.int64), 200):
        indices, keys = golay.fuzzy_keys(batch)
        assert (
            len(set(indices[np.isin(keys, original_keys)])) == len(batch)
            and np.bincount(indices).max() <= 33
        )


def test_groups_match_brute_force(spark, tmp_path):
    words = prose(0, 600).split()
    windows = [" ".join(words[start : start + 400]) for start in range(0, 120, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        prose(1, 30_000),
        *windows,
        *[prose(2)] * 50,
        *map(prose, range(3, 40)),
    ]
    write_table(tmp_path, "documents", make_documents_table(enumerate(texts)))
    fingerprints = np.array(list(map(fingerprint, texts)), np.uint64)
    expected = reference_connected_components(find_pairs_within_distance(fingerprints))
    actual = sorted(map(tuple, queries.simhash_groups(spark, str(tmp_path)).collect()))
    assert actual == [
        (doc_id, f"{value:016x}", expected[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert any(
        np.bitwise_count(fingerprints[doc_id] ^ fingerprints[root]) > 4
        for doc_id, root in expected.items()
    )


def test_tiling_skewed_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_ROWS", 16)
    rng = np.random.default_rng(0)
    bit_masks = np.bitwise_or.reduce(
        np.int64(1) << rng.integers(40, 64, (700, 7)), axis=1
    )
    fingerprints = np.unique(np.append(bit_masks, 1 << np.arange(64)))
    for distance in (2, 4):
        edges = simhash.find_near_duplicate_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})), distance
        ).collect()
        self_loops = zip(fingerprints.tolist(), fingerprints.tolist())
        expected = reference_connected_components(
            fingerprints[find_pairs_within_distance(fingerprints, distance)].tolist()
        )
        assert reference_connected_components([*edges, *self_loops]) == expected


def test_deduplication_keeps_one_input_row_per_group(spark):
    original = prose(0, 800)
    rows = [
        (9, original),
        (5, original + " more"),
        (None, original),
        (7, prose(1)),
        (7, prose(1), "other"),
    ]
    df = documents(
        spark,
        [*rows, (7, prose(2)), (None, prose(3)), (None, prose(3)), (3, None), (4, "")],
    )
    deduped_df = simhash.drop_near_duplicates(df)
    assert (
        get_executed_plan(deduped_df)
        .partition("LocalTableScan")[0]
        .count("Exchange hashpartitioning")
        == 1
    )
    assert deduped_df.columns == df.columns and not deduped_df.exceptAll(df).count()
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        5: 1,
        7: 2,
        None: 1,
        3: 1,
    }
    group_sizes = Counter(
        row.component_id for row in simhash.find_duplicate_groups(df).collect()
    )
    assert group_sizes == {5: 3, 7: 3, None: 2, 3: 2}


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert simhash.find_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(SettingError, match="0 to 4 bits"):
        simhash.find_duplicate_groups(documents(spark, []), max_distance=5)
