"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row document text_key digest kept keep_id cell bits count size score draw copies bucket node "
    "bands statistics label reading matches threshold target weight n_tokens item_id owner"
).split()

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"typo{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c ", "a"),
    (None, "No id at all", "b"),
    (None, "no ID at ALL", None),
    (None, None, None),
    (4, "Sent twice, word for word", "b"),
    (4, "Sent twice, word for word", "b"),
    (5, "One id", "a"),
    (5, "with two texts", "É"),
    (6, "ÉCOLE İ K ß 漢字 😀 a\u00a0b\u2003c \x00\x1c\x85 end", "É"),
    (7, "école İ K ß 漢字 😀 a\u00a0b\u2003c \x00\x1c\x85 end", ""),
    (8, generate_text(8, 220_000), "a"),
    (9, "z" * 70_000, "b"),
    (-(2**63), "least", "b"),
    (2**63 - 1, "greatest", "b"),
]


def as_table(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )


def documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(as_table(rows)).repartition(partitions)
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_documents(data_dir: Path, rows) -> str:
    pq.write_table(as_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def row_frequencies(df, *columns: str) -> Counter:
    """Count occurrences of each distinct row, optionally selecting `columns` first."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
