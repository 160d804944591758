"""Synthetic documents for testing the corpus operators."""

import random
import re
import string

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "fingerprint",
    "n_tokens",
    "origin",
    "times",
    "kept",
    "spans",
    "role",
    "draw",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "Straße İ ÉCOLE nbsp\x1cfs\x85 \x00 😀 漢字",
    "a b\x0bc\x0cd\re\n\nf ",
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de ki lo mu na pe ri so tu".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_LOWER_ASCII))


def prose(seed, n_words=120):
    """Generate sentences of synthetic words and English stop words that pass every quality filter."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]).capitalize() + "."
        for start in range(0, n_words, 15)
    )


def make_documents_table(rows):
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from `make_documents_table`, with extra columns to expose column name collisions."""
    table = make_documents_table(rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(n_partitions)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
