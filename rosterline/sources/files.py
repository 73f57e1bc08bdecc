"""Folder operations and file streams for any file system that Spark is configured to access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.session import BATCH_BYTES, get_shuffle_partitions, get_tuning_setting

# Folders created by this process. No other paths are ever deleted.
_created_paths: set[str] = set()

# Spark may report the same path as either file:/a or file:///a.
_SCHEME_SEPARATOR_PATTERN = ":/+"


class Folder:
    """A folder on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def is_file(self) -> bool:
        return self._fs.isFile(self._at(""))

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths that match a glob."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._at(pattern)) or ()
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the files under `name`."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        return self._read(self._at(name))

    def read_matching(self, pattern: str) -> list[str]:
        """Read the small text files that match a glob."""
        return [
            self._read(status.getPath())
            for status in self._fs.globStatus(self._at(pattern)) or ()
        ]

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._fs.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def building(self, name: str) -> Iterator[str]:
        """Yield the name of a hidden staging folder, and rename it to `name` if the block succeeds.

        The commit is atomic for readers and never overwrites an existing path.
        """
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        try:
            self._fs.mkdirs(self._at(staging_dir))
            yield staging_dir
            if self._fs.exists(self._at(name)) or not self._fs.rename(
                self._at(staging_dir), self._at(name)
            ):
                raise FileExistsError(
                    f"cannot publish {self.child(name)}: is another writer at work?"
                )
        except BaseException:
            self._fs.delete(self._at(staging_dir), True)
            raise
        self.claim(name)

    def claim(self, name: str) -> None:
        """Register a folder and its `<key>=<value>` partitions as created by this process."""
        _created_paths.add(self.child(name))
        for partition in self.names(f"{name}/*=*"):
            self.claim(f"{name}/{partition}")

    def discard(self, name: str) -> bool:
        """Delete only the parts of a folder that this process created. Return whether it was fully deleted."""
        partitions_deleted = [
            self.discard(f"{name}/{partition}")
            for partition in self.names(f"{name}/*=*")
        ]
        if self.child(name) not in _created_paths or not all(partitions_deleted):
            return False
        _created_paths.remove(self.child(name))
        return self._fs.delete(self._at(name), True)

    def _read(self, path) -> str:
        with closing(self._fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))


def list_source_files(df: DataFrame) -> list[str]:
    """Return the normalised paths of a DataFrame's input files."""
    return [re.sub(_SCHEME_SEPARATOR_PATTERN, ":/", path) for path in df.inputFiles()]


def source_file_column() -> Column:
    """Return each row's file path as given by `list_source_files`. Filters on this column prune files from the scan."""
    return F.regexp_replace("_metadata.file_path", _SCHEME_SEPARATOR_PATTERN, ":/")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file or folder, processing each file once in micro-batches of bounded size."""
    # By default, Spark ignores newly arrived files whose modification time is more than a week old.
    options = {"maxFileAge": "36500d", **(options or {})}
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            str(get_tuning_setting(spark, BATCH_BYTES) * get_shuffle_partitions(spark)),
        )
    if Folder(spark, path).is_file():
        # The file source accepts only folders and globs, so wrap the file name in braces to make it a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)
