"""Export results in human-readable formats: CSV folders and plain text."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from peerprice.files import writer_with_success_marker, replace_folder
from peerprice.sources.stages import STAGE_SCHEMAS

# An explicit line separator preserves line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, root: str, name: str) -> None:
    """Overwrite the folder `name`.csv. Nulls become empty fields, and empty strings are quoted."""
    writer = writer_with_success_marker(df).options(**_CSV_OPTIONS)
    replace_folder(df.sparkSession, f"{root}/{name}.csv", writer.csv)


def read_csv(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read back the CSV export of a result table, preserving every value."""
    # Spark reads a quoted empty string as null unless `nullValue` is a sentinel that never occurs.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(STAGE_SCHEMAS[name]).csv(f"{root}/{name}.csv")


def write_brief(briefs: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Overwrite `path` with the briefs as UTF-8 text, partitioned by run date and `keys`."""
    writer = writer_with_success_marker(
        briefs.select("as_of", *keys, "brief")
    ).partitionBy("as_of", *keys)
    replace_folder(briefs.sparkSession, path, writer.text)
