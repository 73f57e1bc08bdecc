"""Materialise intermediate results so that they survive executor loss.

All files are stored in the shared folder configured by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from rosterline.session import configured
from rosterline.sources.files import Folder

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_CACHE_SETTINGS = {
    # Compressing the cache costs more than it saves over one or two further reads.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce partitions. Otherwise even a tiny batch is cached and written with the full shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Once a result is staged in the shared folder, its upstream shuffle files only waste executor disk space.
_STAGE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Staged paths to delete when the innermost `short_lived_stages` block ends, or at process exit if there is none.
_staged_by_process: list[tuple[Folder, str]] = []
_staged = ContextVar("staged", default=_staged_by_process)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_CONF} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rosterline-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/rosterline-{spark.sparkContext.applicationId}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialise `rows` to a reliable checkpoint so that a plan can reuse them without recomputation."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    checkpointed = rows.checkpoint()
    # Track the files for cleanup: Spark removes them only if garbage collection happens to run before process exit.
    parent, _, name = (
        checkpointed._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
        .rpartition("/")
    )
    checkpoint_folder = Folder(rows.sparkSession, parent)
    checkpoint_folder.claim(name)
    _staged.get().append((checkpoint_folder, name))
    return checkpointed


def stage(rows: DataFrame) -> DataFrame:
    """Like `checkpoint_reliably`, but write Parquet to get column pruning and accurate size statistics."""
    return _stage_to_parquet(rows, _staged.get())


def _stage_to_parquet(
    rows: DataFrame, cleanup_list: list[tuple[Folder, str]]
) -> DataFrame:
    spark = rows.sparkSession
    folder = Folder(spark, _get_application_folder(spark))
    name = f"staged-{uuid.uuid4().hex}"
    with configured(spark, _STAGE_SETTINGS), folder.building(name) as temp_name:
        rows.write.mode("append").parquet(folder.child(temp_name))
    cleanup_list.append((folder, name))
    return spark.read.schema(rows.schema).parquet(folder.child(name))


@contextmanager
def short_lived_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's staged and checkpointed data on exit. Yields a `stage` for results that must outlive it.

    Outside such a block, staged tables, which contain personal data, are deleted at process exit.
    """
    outer_staged = _staged.get()
    token = _staged.set([])
    try:
        yield lambda rows: _stage_to_parquet(rows, outer_staged)
    finally:
        _delete_staged(_staged.get())
        _staged.reset(token)


def _delete_staged(staged: list[tuple[Folder, str]]) -> None:
    # The JVM may already have shut down at process exit.
    with suppress(Py4JError, ConnectionError):
        for folder, name in staged:
            folder.discard(name)


atexit.register(_delete_staged, _staged_by_process)


@contextmanager
def cached(rows: DataFrame, *, measured: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the context. Lost cache blocks are recomputed.

    Set `measured` to populate the cache eagerly, so that joins are planned with accurate size statistics.
    """
    with configured(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
        try:
            if measured:
                rows.count()
            yield rows
        finally:
            rows.unpersist()
