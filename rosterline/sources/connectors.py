"""Non-Parquet sinks: databases accessed through Spark connectors, and the console."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rosterline.schemas import ACCOUNT_SCHEMA, DOCUMENT_SCHEMA


@dataclass(frozen=True)
class ConnectorTable:
    """A table backed by any Spark data source.

    Batch labels are not recorded, so replays are idempotent only if the target upserts by key.
    `stored_names` maps columns to their names in the target, and `setup` holds the SQL that creates the target.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str]
    schema: str
    stored_names: Mapping[str, str] = field(default_factory=dict)
    setup: Sequence[str] = ()

    def create(self) -> None:
        for statement in self.setup:
            self.spark.sql(statement)

    def write(self, df: DataFrame, batch: str | None = None) -> bool:
        output_df = df.to(StructType.fromDDL(self.schema)).withColumnsRenamed(
            dict(self.stored_names)
        )
        output_df.write.save(format=self.format, mode="append", **self.options)
        return True

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        stored_fields = [
            StructField(
                self.stored_names.get(column.name, column.name), column.dataType
            )
            for column in schema
        ]
        return self.spark.read.load(
            format=self.format, schema=StructType(stored_fields), **self.options
        ).toDF(*schema.names)


def cassandra_accounts(
    spark: SparkSession,
    keyspace: str,
    table: str,
    catalog: str | None = None,
    **options: str,
) -> ConnectorTable:
    """Return a Cassandra table of account records keyed by `id`. Across batches, the last write wins.

    Pass a configured Cassandra `catalog` to have the table created if it does not exist.
    """
    create_sql = (
        f"CREATE TABLE IF NOT EXISTS `{catalog}`.`{keyspace}`.`{table}` ({ACCOUNT_SCHEMA}) "
        "USING cassandra PARTITIONED BY (id)"
    )
    options = {"keyspace": keyspace, "table": table, **options}
    setup = [create_sql] if catalog else []
    return ConnectorTable(
        spark, "org.apache.spark.sql.cassandra", options, ACCOUNT_SCHEMA, setup=setup
    )


def mongodb_collection(
    spark: SparkSession, uri: str, database: str, collection: str, **options: str
) -> ConnectorTable:
    """Return the MongoDB analytics collection. `doc_id` is stored as `_id`, so replays upsert the same documents."""
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        **options,
    }
    return ConnectorTable(
        spark, "mongodb", options, DOCUMENT_SCHEMA, stored_names={"doc_id": "_id"}
    )


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints the first rows of each batch, for inspecting a stream."""

    rows: int = 20

    def create(self) -> None:
        """Do nothing; the console needs no setup."""

    def write(self, df: DataFrame, batch: str) -> bool:
        print(f"Batch {batch}: {df.count()} rows")
        df.show(self.rows)
        return True
