"""Spark session setup and library-specific tuning settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Minimum row count at which a skewed key is worth splitting across tasks.
MIN_SKEWED_ROWS = "spark.rosterline.minCrowdedRows"
# Maximum number of graph edges that one task may hold in memory.
EDGES_PER_TASK = "spark.rosterline.edgesPerTask"
# Input bytes per shuffle partition in one micro-batch, so that a large backlog is committed incrementally.
BATCH_BYTES = "spark.rosterline.batchBytesPerPartition"
# Target bucket size of a keyed table in bytes. Looking up or deleting a key has to read this much data.
BUCKET_BYTES = "spark.rosterline.bucketBytes"
# Maximum words (rows) in a broadcast Bloom filter. False positives stay rare up to about ten keys per word.
BLOOM_FILTER_WORDS = "spark.rosterline.sieveWords"

_TUNING_DEFAULTS = {
    MIN_SKEWED_ROWS: 10_000,
    EDGES_PER_TASK: 200_000,
    BATCH_BYTES: 512 << 20,
    BUCKET_BYTES: 64 << 20,
    BLOOM_FILTER_WORDS: 1 << 20,
}

# These settings do not affect results; jobs also run in externally created sessions.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Checkpoint files contain personal data and should not outlive the DataFrames that read them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One sketch per country fits in memory; Spark's default of 128 groups would force sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Capturing the Python call site costs milliseconds per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("rosterline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_tuning_setting(spark: SparkSession, key: str) -> int:
    """Return a library tuning setting from the session config, or its default if unset."""
    return int(spark.conf.get(key, str(_TUNING_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
