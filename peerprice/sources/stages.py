"""Named result tables that pass data between pipeline stages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerprice import schemas
from peerprice.keys import MARKET_KEYS
from peerprice.session import run_concurrently
from peerprice.sources.tables import DATE_PARTITION_COLUMNS, Table

STAGE_SCHEMAS = {
    "comparables": schemas.COMPARABLES,
    "summary": schemas.SUMMARY,
    "flags": schemas.FLAGS,
    "stats": schemas.STATS,
    "breakdown": schemas.BREAKDOWN,
    "brief": schemas.BRIEF,
}

# These tables are partitioned by date and can be updated incrementally per market.
PER_MARKET_STAGES = ("comparables", "summary", "flags")


def stage_table(spark: SparkSession, root: str, name: str) -> Table:
    """Return the result table `name` in the output folder `root`."""
    options = (
        {"keys": MARKET_KEYS, "partition_by": DATE_PARTITION_COLUMNS}
        if name in PER_MARKET_STAGES
        else {}
    )
    return Table(spark, f"{root}/{name}", STAGE_SCHEMAS[name], **options)


def write_stage(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write the named result tables under `root` concurrently, overwriting the previous run's output."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = [
        partial(stage_table(spark, root, name).overwrite, df)
        for name, df in tables.items()
    ]
    run_concurrently(spark, *write_jobs)


def read_stage(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a result table by name. Raises `MissingTableError` if it is missing or partially written."""
    return stage_table(spark, root, name).read()
