"""File system helpers built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

SUCCESS_MARKER = "_SUCCESS"
PENDING = "_pending"

# Entries that Spark writes to an output folder or its partition folders: part files and hidden entries.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-[0-9]+-|[_.]")
_PARTITION_PATTERN = re.compile(r"\w+=")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a `_SUCCESS` marker regardless of the session config."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def _validate_spark_output(
    spark: SparkSession, folder: str, subfolders: Collection[str] = ()
) -> None:
    """Raise `FileExistsError` unless `folder`, its partitions and its `subfolders` hold only Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for entry in fs.listStatus(hadoop_path):
        if _SPARK_OUTPUT_PATTERN.match(name := entry.getPath().getName()):
            continue
        if not (
            entry.isDirectory()
            and (name in subfolders or _PARTITION_PATTERN.match(name))
        ):
            raise FileExistsError(
                f"{folder} holds {name}, so it is not an earlier output and is left alone"
            )
        _validate_spark_output(spark, f"{folder}/{name}")


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, destination = _get_fs_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def list_entry_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in `folder`, or an empty set if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else ()
    return {entry.getPath().getName() for entry in entries}


def _unique_timestamp() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def write_and_swap(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], None],
    subfolders: Collection[str] = (),
) -> None:
    """Call `write` on a staging path, then replace `folder` with the result.

    A failed write leaves `folder` unchanged. Previous output is moved to a sibling `_replaced`
    folder, never deleted. Raises `FileExistsError` if `folder` holds anything other than Spark output.
    """
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    if folder_exists := exists(spark, folder):
        _validate_spark_output(spark, folder, subfolders)
    timestamp = _unique_timestamp()
    staging_path = f"{parent}/_staging-{timestamp}"
    remove_staging = make_temporary_folder(spark, staging_path)
    try:
        write(f"{staging_path}/{name}")
        if folder_exists:
            _move(spark, folder, f"{parent}/_replaced/{name}-{timestamp}")
        _move(spark, f"{staging_path}/{name}", folder)
    finally:
        remove_staging()


def replace_folder(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Run a single Spark `write` to `folder`, using `write_and_swap` if the folder already exists."""
    if exists(spark, folder):
        write_and_swap(spark, folder, write)
    else:
        write(folder)


class PartitionOverwrite:
    """Crash-safe dynamic partition overwrite that can also drop partitions.

    Spark deletes a partition before moving its replacement in, and loses the replacement if interrupted
    in between. This class stages new partitions in `_pending` until all are committed, so `finish` can
    resume an interrupted commit. A replaced partition is deleted only if this instance wrote it.
    Otherwise it is moved to a sibling `_replaced` folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._written: dict[str, set[str]] = {}

    def __call__(
        self, write: Callable[[str], None], target_partitions: Collection[str] | None
    ) -> list[str]:
        """Overwrite the partitions that `write` produces and return their names.

        If `target_partitions` is given, only those may be written, and any left unwritten are dropped.
        """
        self.finish()
        spark = self._spark
        staging_path = f"{self._folder}/_staging-{_unique_timestamp()}"
        remove_staging = make_temporary_folder(spark, staging_path)
        try:
            write(data_path := f"{staging_path}/rows")
            written_partitions = set(
                filter(_PARTITION_PATTERN.match, list_entry_names(spark, data_path))
            )
            if target_partitions is not None and (
                unexpected := written_partitions.difference(target_partitions)
            ):
                raise ValueError(
                    f"rows for {self._folder} lie in the untouched partition {min(unexpected)}"
                )
            for name in set(target_partitions or ()) - written_partitions:
                fs, hadoop_path = _get_fs_and_path(spark, f"{data_path}/{name}")
                fs.mkdirs(hadoop_path)
            self._written[PENDING] = list_entry_names(spark, data_path)
            _move(spark, data_path, f"{self._folder}/{PENDING}")
        finally:
            remove_staging()
        return self.finish()

    def finish(self) -> list[str]:
        """Commit any pending partitions and return the names of those moved into place."""
        spark = self._spark
        pending_path = f"{self._folder}/{PENDING}"
        if not exists(spark, pending_path):
            return []
        parent, _, name = qualify_path(spark, self._folder).rpartition("/")
        backup_path = f"{parent}/_replaced/{name}-{_unique_timestamp()}"
        committed = []
        pending_partitions = list(
            filter(_PARTITION_PATTERN.match, list_entry_names(spark, pending_path))
        )
        while pending_partitions:
            partition = pending_partitions.pop()
            entries = list_entry_names(spark, f"{pending_path}/{partition}")
            if subpartitions := [
                f"{partition}/{name}"
                for name in entries
                if _PARTITION_PATTERN.match(name)
            ]:
                pending_partitions += subpartitions
                continue
            self._vacate(partition, backup_path)
            if entries:
                _move(
                    spark, f"{pending_path}/{partition}", f"{self._folder}/{partition}"
                )
                self._written[partition] = entries
                committed.append(partition)
        touch(spark, f"{self._folder}/{SUCCESS_MARKER}")
        self._vacate(PENDING, backup_path)
        return committed

    def _vacate(self, name: str, backup_path: str) -> None:
        spark = self._spark
        folder = f"{self._folder}/{name}"
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        written_entries = self._written.pop(name, None)
        if (
            written_entries is not None
            and list_entry_names(spark, folder) <= written_entries
        ):
            fs.delete(hadoop_path, True)
        elif fs.exists(hadoop_path):
            _move(spark, folder, f"{backup_path}/{name}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new folder that is deleted on application exit, and return a function to delete it sooner."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def remove() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return remove


def fingerprint(spark: SparkSession, path: str) -> int:
    """Hash file metadata under `path` to detect added, removed or rewritten files without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )
