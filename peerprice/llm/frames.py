"""Shared Spark helpers for the corpus operators: Arrow batch functions, materialization and id ranges.

The batch functions cap Arrow batches at 4 MB unless the session already sets a size. Spark only reads
that setting at execution time, so it is left set after they return.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    make_valid_utf8,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerprice.llm.arrays import offsets_from_lengths
from peerprice.session import apply_defaults
from peerprice.workspace import materialize, outcome

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 12
MAX_BROADCAST_ROWS = 2_000_000

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_of(column: str) -> Column:
    """Normalize a text column for all operators: null becomes '' and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `size` bytes or list elements. Oversized values are not split.

    A struct is measured by its first field.
    """
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(payload.type) else pc.binary_length
    )
    offsets = offsets_from_lengths(np.asarray(length_fn(payload).fill_null(0)))
    start = 0
    while start < len(values):
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), start + CHUNK_ROWS)
        yield values[start:end]
        start = end


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def annotate(
    rows: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    fields: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in the DDL schema `fields` by applying `batch_fn` to each chunk of `source`.

    Input columns with the same names are replaced. Only `source` is sent to Python.
    """
    apply_defaults(rows.sparkSession, _SMALL_BATCH_CONF)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def annotate_udf(values: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(batch_fn(chunk), arrow_schema)
            for chunk in iter_chunks(values, chunk_size)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    # `explode` blocks predicate pushdown, so a downstream filter cannot evaluate the UDF a second time.
    result_col = f"result_{uuid.uuid4().hex}"
    annotated_df = rows.select(
        "*", explode(array(annotate_udf(source))).alias(result_col)
    )
    return (
        annotated_df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)
    )


def filter_by_annotation(
    docs: DataFrame,
    annotate_fn: Callable[[DataFrame], DataFrame],
    condition: Column,
    text: str = "text",
) -> DataFrame:
    """Filter rows by `condition` on the output of `annotate_fn`, returning the input columns unchanged."""
    wrapped_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return annotate_fn(wrapped_df).where(condition).select("row.*")


def map_batches(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    fields: str,
) -> DataFrame:
    """Apply `partition_fn` to each partition's Arrow batches. It must yield columns matching `fields`."""
    apply_defaults(rows.sparkSession, _SMALL_BATCH_CONF)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            yield _to_record_batch(columns, schema)
        # Python workers are reused, and memory retained by Arrow's allocator is unavailable to NumPy.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_partition, fields)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when their query ends, rather than at a later garbage collection."""
    changed_keys = apply_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame by writing it to the cluster's shared directory and reading it back."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label)


def materialize_with_cleanup(
    spark: SparkSession, label: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `steps` and delete its intermediate tables and shuffle files."""
    with _eager_shuffle_cleanup(spark):
        return outcome(spark, label, steps)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a materialized table of a few numeric columns is within the broadcast row limit."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few numeric columns if it is small enough.

    Larger tables fall back to a shuffle join, with the same result.
    """
    return broadcast(rows) if is_broadcastable(rows) else rows


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the interval [0, 1], preserving order."""
    return hash_col / 2.0**64 + 0.5


def range_index(value: Column, starts: Sequence[int]) -> Column:
    """Count the ascending `starts` that are at most `value`, using binary search. Return 0 for null."""
    if not starts:
        return lit(0)
    boundaries = split(lit(",".join(map(str, starts))), ",").cast("array<long>")
    steps = [1 << power for power in reversed(range(len(starts).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(lit(steps), lit(0), advance)
