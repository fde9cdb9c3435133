"""The three pipeline stages: matching, flagging and the brief. Each reads the previous stage's output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from peerprice import files
from peerprice.config import Settings
from peerprice.operators.advice import add_advice
from peerprice.operators.briefs import (
    TextFunction,
    add_advice_notes,
    build_brief_requests,
    build_flag_digest,
    generate_briefs,
    top_critical,
)
from peerprice.operators.flags import flag_prices
from peerprice.operators.matching import comparable_pairs
from peerprice.operators.normalize import normalize_listings
from peerprice.operators.offers import split_focal, materialize_focal_and_offers
from peerprice.operators.peers import peer_stats, summarize
from peerprice.operators.relational import spread
from peerprice.operators.reports import flag_breakdown, flag_stats
from peerprice.schemas import ADVICE, BRIEF
from peerprice.sources.handoff import write_brief, write_csv
from peerprice.sources.listings import read_listings
from peerprice.sources.stages import read_stage, stage_table, write_stage
from peerprice.sources.tables import Table, create_empty_df, write_table
from peerprice.workspace import materialize


def run_similarity_stage(
    spark: SparkSession,
    listings_path: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the `comparables` and `summary` tables under `output`, and return the stored summary.

    The salted band join runs only once: benchmarks are aggregated from the stored pairs.
    """
    listings_df = normalize_listings(
        read_listings(spark, listings_path), settings.focal
    )
    focal_df, offers_df = materialize_focal_and_offers(
        listings_df, settings.match, carry=("bus_type",)
    )
    comparables_table, summary_table = (
        stage_table(spark, output, name) for name in ("comparables", "summary")
    )
    pairs_df = comparables_table.overwrite(
        comparable_pairs(focal_df, offers_df, settings.match)
    )
    return summary_table.overwrite(summarize(focal_df, peer_stats(pairs_df)))


def flag_totals(flags_df: DataFrame) -> dict[str, DataFrame]:
    """Return the `stats` and `breakdown` aggregates of the flags, keyed by table name."""
    return {"stats": flag_stats(flags_df), "breakdown": flag_breakdown(flags_df)}


def run_flagging_stage(
    spark: SparkSession,
    listings_path: str,
    summary_root: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Flag prices in the stored summary, write `flags`, `stats` and `breakdown`, and return the flags."""
    focal_df, _ = split_focal(
        normalize_listings(read_listings(spark, listings_path), settings.focal)
    )
    flags_df = flag_prices(
        read_stage(spark, summary_root, "summary"), focal_df, settings.flag
    )
    stored_flags_df = stage_table(spark, output, "flags").overwrite(flags_df)
    write_stage(flag_totals(stored_flags_df), output)
    return stored_flags_df


def _load_advised_flags(
    spark: SparkSession, flags_root: str, settings: Settings
) -> DataFrame:
    """Load the flags and add advice. Operators are counted if `flags_root` also contains `comparables`."""
    comparables_df = stage_table(spark, flags_root, "comparables").read_or_empty()
    advice_df = add_advice(
        read_stage(spark, flags_root, "flags"), comparables_df, settings.flag
    )
    return materialize(advice_df, "advice")


def _store_brief(
    advice_df: DataFrame,
    output: str,
    as_of: dt.date,
    write: TextFunction,
    settings: Settings,
) -> DataFrame:
    spark = advice_df.sparkSession
    if advice_df.isEmpty():
        return create_empty_df(spark, BRIEF)
    request_df = build_brief_requests(
        build_flag_digest(advice_df, settings), as_of, settings.focal
    )
    brief_df = stage_table(spark, output, "brief").overwrite(
        generate_briefs(request_df, write)
    )
    write_brief(brief_df, f"{output}/brief_text")
    return brief_df


def run_brief_stage(
    spark: SparkSession,
    flags_root: str,
    output: str,
    as_of: dt.date,
    write: TextFunction | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Summarise the top critical flags using `write`; store the `brief` table and its text in `brief_text`.

    If there are no critical flags, `write` is not called and any existing brief is left unchanged.
    """
    return _store_brief(
        _load_advised_flags(spark, flags_root, settings), output, as_of, write, settings
    )


def clear_brief(spark: SparkSession, output: str) -> None:
    """Truncate any brief in `output` so that a stale one is not mistaken for a later run's output."""
    table = stage_table(spark, output, "brief")
    text_dir = f"{output}/brief_text"
    if table.exists() or files.exists(spark, text_dir):
        write_brief(table.overwrite(create_empty_df(spark, BRIEF)), text_dir)


def run_advice_stage(
    spark: SparkSession,
    flags_root: str,
    output: str,
    as_of: dt.date,
    write: TextFunction | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the brief and the `advice` table, with a pool warning and target price per critical flag.

    Flags included in the brief get their `position` in it; only the first also gets the `request`.
    """
    stage_table(spark, flags_root, "comparables").require()
    advice_df = _load_advised_flags(spark, flags_root, settings)
    join_keys = ["listing_id", "context_id"]
    brief_df = _store_brief(advice_df, output, as_of, write, settings)
    top_flags_df = top_critical(advice_df, settings.brief_size).select(
        *join_keys, "position"
    )
    top_flags_df = top_flags_df.join(
        brief_df.select(lit(1).alias("position"), "request"), "position", "left"
    )
    result_df = add_advice_notes(advice_df).join(top_flags_df, join_keys, "left")
    return Table(spark, f"{output}/advice", ADVICE).overwrite(result_df)


def run_route_briefs(
    spark: SparkSession,
    flags_root: str,
    output: str,
    as_of: dt.date,
    write: TextFunction | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write one brief per route with a critical flag to `route_briefs`, and its text to `route_brief_texts`."""
    group_cols = ("route_number",)
    digests_df = build_flag_digest(
        _load_advised_flags(spark, flags_root, settings), settings, group_cols
    )
    requests_df = spread(
        build_brief_requests(digests_df, as_of, settings.focal), *group_cols
    )
    briefs_df = write_table(
        generate_briefs(requests_df, write), f"{output}/route_briefs"
    )
    write_brief(
        spread(briefs_df, *group_cols), f"{output}/route_brief_texts", group_cols
    )
    return briefs_df


def export_flag_tables(spark: SparkSession, flags_root: str, output: str) -> None:
    """Export the stored flags, their stats and their breakdown as CSV directories that round-trip losslessly."""
    flags_df = read_stage(spark, flags_root, "flags")
    for name, df in {"flags": flags_df, **flag_totals(flags_df)}.items():
        write_csv(df, output, name)
