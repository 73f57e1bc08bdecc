"""Corpus table schemas and readers, plus helpers for join keys and pass-through columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.schemas import parse_column_names
from rosterline.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
DOCUMENT_COLUMNS = parse_column_names(DOCUMENTS_SCHEMA)

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_STRUCT_COLUMN = "carried"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(
        table_path(data_dir, "embeddings")
    )


def document_key() -> Column:
    """Build `key`, a join key that matches a document to its results even if its id is null or duplicated."""
    # Use nullable fields to match the schema read back from Parquet. Otherwise joins add a cast and another shuffle.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("STRUCT<doc_id: BIGINT, text_hash: BIGINT>")
        .alias("key")
    )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def digest(text: Column | str) -> Column:
    """Hash the text to a 16-byte join key. An 8-byte hash would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def nest_input_columns() -> Column:
    """Nest all input columns in one struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct("*").alias(_INPUT_STRUCT_COLUMN)


def unnest_input_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Flatten the `nest_input_columns` struct and append `added_columns`, which replace inputs of the same name."""
    input_columns = [
        name
        for name in df.schema[_INPUT_STRUCT_COLUMN].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(F.col(_INPUT_STRUCT_COLUMN)[name].alias(name) for name in input_columns),
        *added_columns,
    )
