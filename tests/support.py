"""Test helpers for reading results and comparing them against DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterline.plans import AREAS, get_area_jobs


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for area in AREAS:
        if importlib.util.find_spec(f"rosterline.plans.{area}_sql"):
            constants = vars(importlib.import_module(f"rosterline.plans.{area}_sql"))
            statements |= {
                job: constants[job.upper()]
                for job in get_area_jobs(area)
                if job.upper() in constants
            }
    return statements


SQL = _collect_sql_statements()


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def parse_strict_json(text: str | None) -> tuple[bool, object]:
    """Return (True, parsed value) for well-formed JSON, otherwise (False, None)."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return True, json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False, None


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_row_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with timestamps normalised to naive UTC."""

    def normalise_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return Counter(
        tuple(map(normalise_timestamp, row.values()))
        for row in _to_arrow_table(data).to_pylist()
    )


def read_table_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def leaf(node: object, path: str) -> object:
    """Return the value at a dotted path in parsed JSON, or None if the path is missing."""
    for key in path.split("."):
        node = node.get(key) if isinstance(node, dict) else None
    return node


def parse_envelopes(message: dict) -> list[tuple[int, dict | None]]:
    """Return (line number, envelope) for each non-blank message line, with None if it is not a valid JSON object."""
    lines = (message["msg_value"] or b"").decode(errors="replace").split("\n")
    parsed_lines = [
        (line_no, parse_strict_json(line)[1])
        for line_no, line in enumerate(lines)
        if line.strip(" \t\r")
    ]
    return [
        (line_no, value if isinstance(value, dict) else None)
        for line_no, value in parsed_lines
    ]


def results_of(envelope: dict | None) -> list:
    results = leaf(envelope, "results")
    return results if isinstance(results, list) else []


def extract_profiles(message: dict) -> list:
    return [
        profile
        for _, envelope in parse_envelopes(message)
        for profile in results_of(envelope)
    ]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same column names, types and multiset of rows as the DuckDB query."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = _to_arrow_table(result)
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} instead of {get_column_types(expected)}"
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not unexpected and not missing
    ), f"unexpected {list(unexpected)[:3]}, missing {list(missing)[:3]}"


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def read_all_parquet_as_text(directory: str | Path) -> str:
    """Return the contents of all Parquet files under a directory as text, including hidden and superseded files."""
    files = [path for path in Path(directory).rglob("*.parquet") if path.is_file()]
    return "\n".join(str(pq.ParquetFile(path).read().to_pylist()) for path in files)
