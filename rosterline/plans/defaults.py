"""Default job settings."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from rosterline.workspace import new_temp_path

# Reference date for age and retention calculations. It is fixed so that reruns are deterministic;
# scheduled runs pass their own date as `as_of`.
AS_OF = date(2024, 2, 1)

# Split point for jobs that process the message log in two increments.
CUTOFF_TIME = datetime(2024, 1, 16, tzinfo=UTC)

# Account retention period, measured from the registration date.
RETENTION_DAYS = 3650


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if set, otherwise a new temporary path in the shared folder."""
    return str(output) if output else new_temp_path(spark, job_name)
