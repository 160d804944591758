import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ludomine.errors import SettingError
from ludomine.llm import quality, queries
from ludomine.llm.quality import Threshold
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    documents,
    get_executed_plan,
    prose,
    split_words,
)
from tests.support.tables import Tables, assert_same_rows, write_table


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def test_counts_match_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    parts = ["a", "A", "b", "é#", " ", " ", " ", "\n", "\r\n", "\t", "😀"]
    half_repeated = " ".join(f"w{i}" for i in [*range(15), *range(15), *range(15, 45)])
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        half_repeated,
        half_repeated[:-4],
        prose(0, 200_000),
        "x " * 50_000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(200)]
    write_table(tmp_path, "documents", make_documents_table(enumerate(texts)))
    actual = sorted(queries.quality_verdicts(spark, str(tmp_path)).collect())
    assert [row[1:7] for row in actual] == list(map(expected_counts, texts))
    assert not any(row.kept and row.base_failed for row in actual)


def test_verdicts_match_reference_sql(spark, sample, tmp_path):
    write_table(
        tmp_path,
        "documents",
        make_documents_table(enumerate([*EDGE_CASE_TEXTS, "• a...\n- b…\r\n- b…\r"])),
    )
    for tables in (sample, Tables(spark, tmp_path)):
        assert_same_rows(
            queries.quality_verdicts(spark, tables.path).toArrow(),
            tables.sql_table("quality_verdicts"),
        )


def test_each_rule_rejects_text_that_violates_it(spark):
    # Clean prose, deliberately corrupted in one way per rule.
    clean = prose(1, 300)
    lines = clean.split("\n")
    corrupted = {
        "words": prose(1, 49),
        "word_length": " ".join(word * 4 for word in clean.split()),
        "repeated_words": clean + " " + clean,
        "symbols": clean.replace(" ", " | "),
        "stop_words": re.sub(r"\b(the|of|and|to)\b", "", clean),
        "capitals": clean.upper(),
        "non_letters": re.sub("[aeiou]", "7", clean),
        "repeated_lines": clean + "\nMenu" * 40,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}.. " for line in lines),
    }
    actual = sorted(
        quality.assess_quality(
            documents(spark, enumerate([*corrupted.values(), clean]))
        ).collect()
    )
    assert set(corrupted) == {rule.measure for rule in quality.THRESHOLDS}
    assert all(
        measure in row.failed and not row.kept
        for measure, row in zip(corrupted, actual)
    )
    assert (actual[-1].failed, actual[-1].kept) == ([], True)


def test_verdicts_match_sample_labels(sample):
    verdicts = (
        sample.run(queries.quality_verdicts)
        .merge(sample.table("labels").to_pandas())
        .query("not base_failed")
    )
    assert (
        verdicts.kept[verdicts.quality == 1].mean() > 0.99
        and verdicts.kept[verdicts.quality == 0].mean() < 0.05
    )


def test_stop_word_rule_skips_unsupported_languages(spark):
    df = documents(spark, [(1, re.sub(r"\b(the|of|and|to)\b", "", prose(1)))])
    for language, should_pass in [("en", False), ("fi", True), (None, True)]:
        assert (
            quality.assess_quality(df.withColumn("lang", F.lit(language))).first().kept
            == should_pass
        )


def test_filter_preserves_columns_and_accepts_custom_thresholds(spark):
    df = documents(
        spark,
        [(None, prose(1)), (2, prose(2)), (2, prose(2)), (3, None), (4, "too short")],
    )
    filtered_df = quality.filter_by_quality(df)
    assert filtered_df.columns == df.columns and Counter(
        row.doc_id for row in filtered_df.collect()
    ) == {None: 1, 2: 2}
    assert {
        row.doc_id
        for row in quality.filter_by_quality(
            df, [Threshold("words", at_most=2)]
        ).collect()
    } == {3, 4}
    assert (
        quality.filter_by_quality(df, []).count() == 5
        and quality.assess_quality(df.limit(0)).count() == 0
    )
    with pytest.raises(SettingError, match="no quality measure"):
        Threshold("beauty")


def test_plan_is_single_pass_without_shuffles_or_udfs(spark, sample):
    df = spark.read.parquet(f"{sample.path}/documents.parquet")
    for result_df in (
        quality.filter_by_quality(df),
        quality.assess_quality(df).where("kept AND n_words > 60"),
    ):
        plan = get_executed_plan(result_df).split("FileScan")[0]
        assert (
            not re.search("Exchange|Python|Arrow", plan) and plan.count("xxhash64") == 1
        )
