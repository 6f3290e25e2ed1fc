"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "score",
    "start",
    "row",
    "digest",
    "stream",
    "variant",
    "kept",
    "component_id",
    "a.b",
    "spans",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  she'll 'S ''s don't\n\n\n  x \u00a0 y\u2003\u2003z \u0085 w\u3000",
    "<|endoftext|> a<|startoftext|>b <|endof text|> <|ENDOFTEXT|>",
    "İstanbul ΟΔΟΣ straße e\u0301 \u0301a 한국어 \u1112\u1161\u11ab 中文。\n日本語 😀👩‍👩‍👧 \x00\x1c 12345",
    "a" + "\u0316" * 300 + "\u0301 end",
    "a" * 3001,
    " " * 700 + "x" + "\n" * 700,
    "!?" * 400 + "'s" + "1234567890" * 60,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").encode().lower().decode())


def generate_words(seed, length, vocabulary=5000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows and add ``CONFLICTING_COLUMNS``."""
    records = [
        (
            row[0],
            row[1],
            None,
            row[2] if len(row) > 2 else "web",
            row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    df = spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def load_sample_rows(spark, data_dir, table, *columns):
    return [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet")
        .select(*columns)
        .collect()
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
