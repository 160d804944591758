"""Document quality filtering, with threshold rules compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling language models" (2021), appendix A. There is no shuffle and no Python on
the executors, and the cost per document is O(n log n) in its length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.errors import SettingError
from ludomine.llm.texts import WHITESPACE_CHARS, WORD_PATTERN, text_or_empty

WINDOW_WORDS = 3
_POSITION_BITS = 31

# The most common function words in each language.
STOP_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is that it for was on with as be by at this are from have",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est pour qui dans par pas sur au avec",
}

# Metric name -> (numerator, denominator). Plain counts have no denominator.
QUALITY_METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "stop_words": ("n_stop_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "bullet_lines": ("n_bullet_lines", "n_lines"),
    "ellipsis_lines": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds for a quality metric. A document passes the check if the metric is undefined for it."""

    measure: str
    at_least: float = -inf
    at_most: float = inf

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS:
            raise SettingError(
                f"There is no quality measure '{self.measure}'; choose from {list(QUALITY_METRICS)}."
            )

    def is_broken(self, counts: Column) -> Column:
        numerator, denominator = QUALITY_METRICS[self.measure]
        value = (
            F.try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        return (value < self.at_least) | (value > self.at_most)


THRESHOLDS = (
    Threshold("words", at_least=50),
    Threshold("word_length", at_least=2.5, at_most=12),
    Threshold("repeated_words", at_most=0.5),
    Threshold("symbols", at_most=0.1),
    Threshold("stop_words", at_least=0.03),
    Threshold("capitals", at_most=0.3),
    Threshold("non_letters", at_most=0.4),
    Threshold("repeated_lines", at_most=0.5),
    Threshold("bullet_lines", at_most=0.9),
    Threshold("ellipsis_lines", at_most=0.3),
)


def assess_quality(
    documents: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return `doc_id`, the counts used by `QUALITY_METRICS`, the `failed` metrics and `kept` for each input row.

    Null text has zero words. Stop words are counted only if `lang` is in `STOP_WORDS` or the column is missing;
    otherwise `n_stop_words` is null. Null ids and duplicate rows get no special handling.
    Other columns are ignored, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", F.inline(F.array(_build_quality_struct(documents, thresholds)))
    )


def filter_by_quality(
    documents: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns."""
    return documents.filter(_build_quality_struct(documents, thresholds)["kept"])


def _build_quality_struct(
    documents: DataFrame, thresholds: Sequence[Threshold]
) -> Column:
    text = text_or_empty()
    has_stop_words = (
        F.col("lang").isin(*STOP_WORDS) if "lang" in documents.columns else F.lit(True)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    count_names = dict.fromkeys(
        name for pair in QUALITY_METRICS.values() for name in pair if name
    )

    def apply_thresholds(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.measure) for rule in thresholds)
        ).cast("array<string>")
        failed = F.filter(violations, lambda metric: metric.isNotNull())
        fields = (counts[name].cast("bigint").alias(name) for name in count_names)
        return F.struct(
            *fields, failed.alias("failed"), (F.size(failed) == 0).alias("kept")
        )

    counts_struct = _let(
        all_words,
        lambda words: _let(
            all_lines,
            lambda lines: _build_counts_struct(text, words, lines, has_stop_words),
        ),
    )
    return _let(counts_struct, apply_thresholds)


def _build_counts_struct(
    text: Column, words: Column, lines: Column, has_stop_words: Column
) -> Column:
    # Combine the stop words of all languages to tolerate mislabelled and mixed-language documents.
    stop_words = sorted(
        {word for word_list in STOP_WORDS.values() for word in word_list.split()}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_repeat_words": F.when(
            F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_stop_words": F.when(
            has_stop_words,
            F.size(F.filter(words, lambda word: F.lower(word).isin(stop_words))),
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(
            text, F.lit(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]")
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(*(count.alias(name) for name, count in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate n-grams. Candidates are found by sorting hashes; only they are compared as text."""

    def pack_hash_and_start(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(start.cast("bigint"))

    def extract_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _items_with_duplicate_keys(
        packed_hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = _items_with_duplicate_keys(
        F.transform(candidates, extract_ngram), lambda ngram: ngram["text"]
    )
    word_positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be a prefix of the items' sort order."""

    def filter_to_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return _let(F.sort_array(items), filter_to_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Computing it in an earlier `select` is not enough: the optimiser may inline the expression into a lambda, which
    would re-tokenise the text for every word.
    """
    return F.transform(F.array(value), body)[0]
