"""Collection backups in JSON Lines format: one document per line, with its id under `_id.$oid`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterline.functions.json import parse_object, replace_line_feeds
from rosterline.schemas import DOCUMENT_FIELD_SCHEMA, DOCUMENT_FIELDS


def encode_backup(documents_df: DataFrame) -> DataFrame:
    """Serialise each collection document to one JSON line in the `doc` column, omitting null fields."""
    object_id = F.struct(F.col("doc_id").alias("$oid")).alias("_id")
    return documents_df.select(
        F.to_json(F.struct(object_id, *DOCUMENT_FIELDS)).alias("doc")
    )


def parse_backup(lines_df: DataFrame, schema: str = DOCUMENT_FIELD_SCHEMA) -> DataFrame:
    """Parse the JSON in `doc`, adding `doc_id` and the top-level fields of the DDL `schema` as columns.

    `doc_id` is null unless the line is a well-formed object with a string at `_id.$oid`.
    """
    parsed = parse_object(F.col("doc"), f"_id STRUCT<`$oid` VARIANT>, {schema}")
    object_id = "parsed._id.`$oid`"
    # The explode blocks predicate pushdown; otherwise each downstream filter would parse the line again.
    return lines_df.select("*", F.explode(F.array(parsed)).alias("parsed")).selectExpr(
        *lines_df.columns,
        f"if(schema_of_variant({object_id}) = 'STRING', CAST({object_id} AS STRING), NULL) AS doc_id",
        *(f"parsed.`{name}`" for name in StructType.fromDDL(schema).names),
    )


def project_backup(
    lines_df: DataFrame, schema: str = DOCUMENT_FIELD_SCHEMA
) -> DataFrame:
    """Select only the fields in the DDL `schema`, dropping lines that are not well-formed JSON objects."""
    return lines_df.select(
        F.inline(F.array_compact(F.array(parse_object(F.col("doc"), schema))))
    ).drop("_seal")


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the non-null values of `doc` to a new folder of text files."""
    lines_df.filter("doc IS NOT NULL").select(
        replace_line_feeds(F.col("doc"))
    ).write.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files into the `doc` column, one row per line."""
    return spark.read.text(path, lineSep="\n").toDF("doc")
