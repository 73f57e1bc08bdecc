"""Helpers for building small test corpora. All texts, ids and sources are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "carried",
    "size",
    "score",
    "line",
    "removed",
    "spans",
    "row_id",
    "item",
    "weight",
    "shard",
    "a.b",
)


def make_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, num_words: int, alphabet: str = "abcdefgé") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, items, num_edits: int, alphabet) -> list:
    """Return a copy of `items` with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randint(0, len(items)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[pos : pos + num_removed] = rng.choices(alphabet, k=num_added)
    return items


def unordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
