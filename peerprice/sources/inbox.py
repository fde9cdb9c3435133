"""Read folders of delivered files as one row per file: id, name, arrival time and content.

A file name like `7000@2025-08-20T20_43_45@monday.xlsx` encodes the id and arrival time. Any other
file is assigned an id based on its relative path, so ids stay stable if the inbox is moved.

Spark's file sources skip empty files and names that begin with an underscore, so executors list the
inbox and read its files directly, in both batch and streaming jobs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    now,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from peerprice import files
from peerprice.operators.relational import single_row_df, spread
from peerprice.operators.sequences import add_running_totals
from peerprice.schemas import require_columns, schema
from peerprice.session import run_concurrently
from peerprice.sources.tables import write_table
from peerprice.workspace import materialize

ENTRY_SCHEMA = "name string, length bigint, modified timestamp"

_TIMESTAMPED_NAME_PATTERN = r"^(?:.*/)?(-?[0-9]+)@([0-9T_.-]+)@"
# Checksum files, in-progress uploads and success markers.
_IGNORED_FILE_PATTERN = re.compile(r"\..*|.*\._COPYING_|_SUCCESS", re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"[*?\[{]")
# Restored file names are truncated to fit any file system. Full names are stored in `_names`.
_MAX_DISPLAY_CHARS = 150
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 32 << 20


class BatchDecoder(NamedTuple):
    """A `function` that decodes Arrow batches of deliveries, and its output `schema`."""

    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType


def _address(path: str) -> str:
    """Convert a qualified Hadoop path to a URI that Arrow file systems accept."""
    return quote(path.replace("s3a://", "s3://", 1), safe=":/@")


def _expand_braces(pattern: str) -> list[str]:
    """Expand the braces in a glob such as '*.{csv,txt}' into a list of fnmatch patterns."""
    if not (match := re.fullmatch(r"(.*)\{([^{}]*)\}(.*)", pattern)):
        return [pattern.replace("[^", "[!")]
    variants = (match[1] + option + match[3] for option in match[2].split(","))
    return [expanded for variant in variants for expanded in _expand_braces(variant)]


def extract_file_metadata(entries: DataFrame) -> DataFrame:
    """Return `name`, `length`, `file_id` (null if not in the name), `file_name` and `received_at`."""
    raw_id, raw_timestamp = (
        nullif(regexp_extract("name", _TIMESTAMPED_NAME_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    received_at = translate(raw_timestamp, "_", ":").try_cast("timestamp_ntz")
    return entries.select(
        "name",
        "length",
        raw_id.try_cast("bigint").alias("file_id"),
        regexp_replace("name", _TIMESTAMPED_NAME_PATTERN, "").alias("file_name"),
        coalesce(received_at, col("modified").cast("timestamp_ntz")).alias(
            "received_at"
        ),
    )


class Inbox:
    """An input folder or glob, split into a base folder and one pattern per directory level below it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        parts = files.qualify_path(spark, location).split("/")
        self.is_folder = files.is_folder(spark, location)
        wildcard_indices = (
            i for i, part in enumerate(parts) if _WILDCARD_PATTERN.search(part)
        )
        base_depth = (
            len(parts) if self.is_folder else next(wildcard_indices, len(parts) - 1)
        )
        self._spark = spark
        self._address = _address("/".join(parts[:base_depth]))
        self._patterns = [*parts[base_depth:], "*"]

    def entries(self) -> DataFrame:
        """List the delivered files with their relative path (`name`), `length` and `modified` time.

        Success markers, in-progress Hadoop copies and dotfiles are ignored. Subfolders not matched by
        the glob are traversed only if they are partition directories such as `day=3`.
        """
        entries_df = single_row_df(self._spark).select(
            lit(""), lit(None).cast("bigint"), now()
        )
        entries_df = entries_df.toDF("name", "length", "modified")
        for depth, pattern in enumerate(self._patterns, 1):
            repartitioned_df = spread(entries_df, "name") if depth > 1 else entries_df
            entries_df = self._descend(
                repartitioned_df, pattern, is_last=depth == len(self._patterns)
            )
        return entries_df

    def _descend(self, entries_df: DataFrame, pattern: str, is_last: bool) -> DataFrame:
        """Replace each folder (an entry with a null length) with its children that match `pattern`."""
        uri = self._address
        patterns = _expand_braces(pattern)
        ignore_regex = _IGNORED_FILE_PATTERN

        def list_children(fs, root, folder):
            for child in fs.get_file_info(FileSelector(f"{root}/{folder}")):
                base_name = child.base_name
                name = f"{folder}/{base_name}".lstrip("/")
                if ignore_regex.fullmatch(base_name) or not any(
                    fnmatchcase(base_name, p) for p in patterns
                ):
                    continue
                if child.is_file:
                    yield {"name": name, "length": child.size, "modified": child.mtime}
                elif is_last and "=" in base_name:
                    yield from list_children(fs, root, name)
                elif not is_last and base_name[0] != "_":
                    yield {"name": name}

        def expand_folders(batches):
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                is_folder = batch["length"].is_null()
                yield batch.filter(batch["length"].is_valid()).cast(arrow_schema)
                folders = batch["name"].filter(is_folder).to_pylist()
                children = (
                    entry
                    for folder in folders
                    for entry in list_children(fs, root, folder)
                )
                while chunk := list(islice(children, batch_size)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        arrow_schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))
        batch_size = _ENTRIES_PER_BATCH
        return entries_df.mapInArrow(expand_folders, ENTRY_SCHEMA)

    def fetch(
        self, metadata_df: DataFrame, decoder: BatchDecoder | None = None
    ) -> DataFrame:
        """Read each file, replacing `name` and `length` with its `content` (null for an empty file).

        `metadata_df` is evaluated twice because the total file size determines the number of tasks.

        With a `decoder`, the task that reads a file also decodes it and returns only the result to Spark.
        """
        file_count, total_bytes = metadata_df.agg(count("*"), F.sum("length")).first()
        parallelism = self._spark.sparkContext.defaultParallelism
        num_partitions = min(
            max(parallelism, (total_bytes or 0) // _BYTES_PER_TASK), file_count or 1
        )
        files_df = metadata_df.drop("length").repartition(num_partitions)
        uri = self._address
        raw_schema = schema(files_df.drop("name").schema, content=BinaryType())
        decode, output_schema = decoder or BatchDecoder(iter, raw_schema)

        def read_files(batches):
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for index, name in enumerate(batch["name"].to_pylist()):
                    with fs.open_input_file(f"{root}/{name}") as file:
                        content = pa.array([file.read() or None], pa.binary())
                    yield batch.slice(index, 1).drop_columns("name").append_column(
                        "content", content
                    )

        return files_df.mapInArrow(
            lambda batches: decode(read_files(batches)), output_schema
        )


def read_inbox(
    spark: SparkSession, location: str, decoder: BatchDecoder | None = None
) -> DataFrame:
    """Read every file in a folder or matching a glob. Empty files have null content.

    Files with no id in their name are numbered in name order, after the highest explicit id.
    """
    inbox = Inbox(spark, location)
    observation = Observation()
    is_missing_id = col("file_id").isNull()
    metrics = F.max("file_id").alias("last_id"), count_if(is_missing_id).alias("plain")
    metadata_df = materialize(
        extract_file_metadata(inbox.entries()).observe(observation, *metrics), "inbox"
    )
    last_id = observation.get["last_id"]
    if observation.get["plain"]:
        numbered_df = add_running_totals(
            metadata_df.where(is_missing_id), ["name"], {"number": lit(1)}
        )
        with_ids_df = numbered_df.withColumn(
            "file_id", col("number") + (last_id or 0)
        ).drop("number")
        metadata_df = metadata_df.where(~is_missing_id).unionByName(with_ids_df)
    elif last_id is None and not inbox.is_folder:
        raise FileNotFoundError(f"no file matches {location}")
    return inbox.fetch(metadata_df, decoder)


def with_original_file_names(df: DataFrame, inbox_path: str) -> DataFrame:
    """Replace `file_name` with the original name for each `file_id`, if the inbox was restored."""
    spark = df.sparkSession
    names_path = f"{inbox_path}/_names"
    if not (
        files.is_folder(spark, inbox_path) and files.is_complete(spark, names_path)
    ):
        return df
    joined_df = df.join(
        spark.read.parquet(names_path).toDF("file_id", "sent_as"), "file_id", "left"
    )
    return joined_df.withColumn("file_name", coalesce("sent_as", "file_name")).select(
        *df.columns
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived deliveries from a Parquet table with one row per file."""
    archive = spark.read.parquet(path)
    require_columns(archive, ("file_id", "file_name", "received_at", "content"), path)
    return archive


def restore_inbox(deliveries: DataFrame, inbox_path: str) -> str:
    """Write each archived delivery back to a file under `inbox_path`, and return that path.

    Executors write each file to a temporary path and then rename it, so partial files are never
    visible. Task retries are idempotent.
    """
    uri = _address(files.qualify_path(deliveries.sparkSession, inbox_path))
    restored_name = concat_ws(
        "@",
        col("file_id").cast("string"),
        translate(col("received_at").cast("string"), " :", "T_"),
        right(
            regexp_replace("file_name", "[^A-Za-z0-9 .-]", "-"), lit(_MAX_DISPLAY_CHARS)
        ),
    )

    def write_files(batches):
        fs, folder = FileSystem.from_uri(uri)
        fs.create_dir(folder)
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["content"]):
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_py() or b"")
                fs.move(temp_path, f"{folder}/{file_name}")
            yield batch.select(["name"])

    files_df = spread(deliveries, "file_id").select(
        restored_name.alias("name"), col("content").cast("binary")
    )
    run_concurrently(
        deliveries.sparkSession,
        files_df.mapInArrow(write_files, "name string")
        .write.format("noop")
        .mode("append")
        .save,
        lambda: write_table(
            deliveries.select("file_id", "file_name"), f"{inbox_path}/_names"
        ),
    )
    return inbox_path
