"""Schema drift detection: discover the fields and JSON types in profiles, regardless of the declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.json import parse_variant_array
from rosterline.operators.messages import RESULTS_FIELD, split_documents
from rosterline.schemas import PROFILE_LEAVES
from rosterline.session import configured
from rosterline.workspace import checkpoint_reliably

# Matches the nesting depth of the declared profile schema, so one pass usually reaches every field.
_LEVELS_PER_PASS = max(path.count(".") + 1 for path in PROFILE_LEAVES.values())

# Paths of the declared leaf fields and their ancestors.
_DECLARED_PATHS = sorted(
    {
        path.rsplit(".", levels_up)[0]
        for path in PROFILE_LEAVES.values()
        for levels_up in range(_LEVELS_PER_PASS)
    }
)

_CHILD_FIELDS_SQL = """transform(
    coalesce(map_entries(try_variant_get(value, '$', 'MAP<STRING, VARIANT>')), array()),
    field -> struct(
        concat_ws('.', field_path, field.key) AS field_path,
        CASE regexp_extract(schema_of_variant(field.value), '^[A-Z]+', 0)
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number'
        END AS json_type,
        field.value AS value))"""


def discover_fields(messages: DataFrame) -> DataFrame:
    """Return every field path and JSON type found in profiles, at any depth, and whether the path is declared."""
    pass_results = []
    # Duplicate keys are valid JSON. The last value is used, as it is during ingestion.
    with configured(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        objects = _parse_variant_profiles(messages)
        while not pass_results or not objects.isEmpty():
            fields = checkpoint_reliably(
                _expand_fields(_deduplicate_by_schema(objects))
            )
            pass_results.append(fields.drop("value"))
            objects = fields.filter("value IS NOT NULL")
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("field_path", "json_type")
        .agg(*_occurrence_aggregates())
        .withColumn("is_declared", F.col("field_path").isin(_DECLARED_PATHS))
    )


def _parse_variant_profiles(messages: DataFrame) -> DataFrame:
    """Parse each profile into a root-level variant `value` with an occurrence count of 1."""
    return split_documents(messages).select(
        F.lit(None).cast("string").alias("field_path"),
        F.explode(parse_variant_array(F.col("document"), RESULTS_FIELD)).alias("value"),
        F.lit(1).alias("occurrences"),
        F.col("msg_time").alias("first_seen"),
        F.col("msg_time").alias("last_seen"),
    )


def _occurrence_aggregates() -> list[Column]:
    return [
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _deduplicate_by_schema(objects: DataFrame) -> DataFrame:
    """Keep one representative object per field path and schema, so that few objects need to be traversed."""
    return objects.groupBy("field_path", F.schema_of_variant("value")).agg(
        F.any_value("value").alias("value"), *_occurrence_aggregates()
    )


def _expand_fields(objects: DataFrame) -> DataFrame:
    """Flatten the next `_LEVELS_PER_PASS` levels of each object. `value` is set only for unexpanded objects."""
    parent_sql = "array(struct(field_path, json_type, CAST(NULL AS VARIANT) AS value))"
    fields = objects.withColumn("json_type", F.lit(None).cast("string"))
    for _ in range(_LEVELS_PER_PASS):
        fields = fields.selectExpr(
            "occurrences",
            "first_seen",
            "last_seen",
            f"inline({parent_sql} || {_CHILD_FIELDS_SQL})",
        )
    return fields.filter("json_type IS NOT NULL").withColumn(
        "value", F.expr("if(json_type = 'object', value, NULL)")
    )
