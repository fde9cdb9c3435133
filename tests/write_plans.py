"""Helpers for inspecting the physical plans of the DataFrames a job writes."""

import re
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def extract_shuffle_keys(plan):
    """Return the keys of each hash-partitioned shuffle in the plan, as strings."""
    return re.findall(r"Exchange hashpartitioning\((.*)\)", plan)


@contextmanager
def watched_writes(look=plan_of):
    """Yield a list that collects `look(df)` for each DataFrame written to Parquet."""
    captured = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        captured.append(look(writer._df))
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", spy_write):
        yield captured
