"""Entry point for the daily pipeline, with support for resuming an interrupted run."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from peerprice import files
from peerprice.config import Settings
from peerprice.operators.briefs import TextFunction
from peerprice.operators.relational import block_join, union_by_name
from peerprice.plans.ingest import ingest_workbooks
from peerprice.plans.stages import (
    run_brief_stage,
    run_flagging_stage,
    run_similarity_stage,
    clear_brief,
)
from peerprice.sources.stages import STAGE_SCHEMAS, read_stage, stage_table
from peerprice.sources.tables import INCREMENTAL

log = logging.getLogger(__name__)

# Output tables of each stage, in execution order.
STAGE_OUTPUTS = {
    "matching": ("comparables", "summary"),
    "flagging": ("flags", "stats", "breakdown"),
    "brief": ("brief",),
}


def _run_marker_name(*identity: object) -> str:
    return f"RUN_{hashlib.sha256(repr(identity).encode()).hexdigest()}"


def run_daily(
    spark: SparkSession,
    listings_path: str,
    output: str,
    as_of: dt.date,
    settings: Settings = Settings(),
    write: TextFunction | None = None,
    until: str = "brief",
    resume: bool = True,
) -> list[str]:
    """Run the stages up to and including `until`, and return the names of those executed.

    A run is identified by its input files, settings and date, and writes a marker to each completed
    table. With `resume`, a stage is skipped if all its tables have this run's marker. Tables from other
    runs, and partially written or incrementally refreshed ones, are overwritten. A `write` function
    may be non-deterministic, so the brief is always regenerated when one is given.
    """
    if until not in STAGE_OUTPUTS:
        raise ValueError(
            f"unknown stage {until!r}; choose from {', '.join(STAGE_OUTPUTS)}"
        )
    run_marker = _run_marker_name(
        files.fingerprint(spark, listings_path), settings, as_of
    )

    def run_brief() -> None:
        if run_brief_stage(spark, output, output, as_of, write, settings).isEmpty():
            clear_brief(spark, output)

    stages = {
        "matching": lambda: run_similarity_stage(
            spark, listings_path, output, settings
        ),
        "flagging": lambda: run_flagging_stage(
            spark, listings_path, output, output, settings
        ),
        "brief": run_brief,
    }
    executed_stages = []
    for stage, run_stage in stages.items():
        tables = [stage_table(spark, output, name) for name in STAGE_OUTPUTS[stage]]
        is_deterministic = stage != "brief" or write is None
        is_finished = all(
            t.is_marked(run_marker) and not t.is_marked(INCREMENTAL) for t in tables
        )
        if resume and not executed_stages and is_deterministic and is_finished:
            log.info("%s is already finished", stage)
        else:
            log.info("running %s", stage)
            run_stage()
            executed_stages.append(stage)
            for table in tables:
                if is_deterministic and table.exists():
                    table.mark(run_marker)
        if stage == until:
            break
    return executed_stages


def count_output_rows(spark: SparkSession, output: str) -> DataFrame:
    """Return the row count of each result table under `output`, or 0 if the table was not written."""
    row_count = count("*").alias("row_count")
    tables = {
        name: stage_table(spark, output, name).read_or_empty() for name in STAGE_SCHEMAS
    }
    return union_by_name(
        df.agg(lit(name).alias("output_name"), row_count) for name, df in tables.items()
    )


def run_from_workbooks(
    spark: SparkSession,
    inbox: str,
    output: str,
    as_of: dt.date,
    settings: Settings = Settings(),
    write: TextFunction | None = None,
) -> DataFrame:
    """Ingest a folder of workbooks and run the daily pipeline on the combined listings.

    Returns the stored flags with lineage: the source file and sheet row of each listing and its context.
    """
    lineage = ingest_workbooks(spark, inbox, output).select(
        "listing_id", "file_id", "row_no"
    )
    run_daily(spark, f"{output}/listings", output, as_of, settings, write)
    flags_with_lineage = read_stage(spark, output, "flags").join(lineage, "listing_id")
    return block_join(
        flags_with_lineage,
        lineage.toDF("context_id", "context_file_id", "context_row_no"),
        ["context_id"],
    )
