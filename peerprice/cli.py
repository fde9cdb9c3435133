"""Command-line interface. Each job's options come from its signature and its help from its docstring."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerprice.config import FlagRules, MatchRules, Settings
from peerprice.plans import (
    corrections,
    daily,
    history,
    ingest,
    releases,
    reports,
    stages,
)
from peerprice.prose import text_function
from peerprice.queries.catalog import QUERIES
from peerprice.session import build_session
from peerprice.sources.tables import write_table
from peerprice.streaming import alerts, benchmark, intake
from peerprice.streaming.feeds import Feed


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query and write the result to `output`/`name`, or show its first rows."""
    result = QUERIES[name](spark, data_dir)
    if output:
        write_table(result, f"{output}/{name}")
    else:
        result.show(truncate=60)


JOBS: dict[str, Callable] = {
    "daily": daily.run_daily,
    "workbook-run": daily.run_from_workbooks,
    "match": stages.run_similarity_stage,
    "flag": stages.run_flagging_stage,
    "brief": stages.run_brief_stage,
    "advise": stages.run_advice_stage,
    "route-briefs": stages.run_route_briefs,
    "export": stages.export_flag_tables,
    "ingest-workbooks": ingest.ingest_workbooks,
    "ingest-exports": ingest.ingest_csv_exports,
    "validate": ingest.validate_listings,
    "load-store": corrections.load_store,
    "merge-changes": corrections.merge_changes,
    "refresh": corrections.refresh_flags,
    "publish": releases.publish_tables,
    "backfill": history.backfill_daily_runs,
    "price-history": history.build_price_history,
    "diagnose-join-keys": reports.diagnose_join_keys,
    "diagnose-key-overlap": reports.diagnose_key_overlap,
    "diagnose-workbooks": reports.diagnose_workbooks,
    "diagnose-funnel": reports.diagnose_match_funnel,
    "stream-exports": intake.stream_ingest_exports,
    "stream-changes": intake.stream_listing_changes,
    "stream-offers": benchmark.stream_competitor_offers,
    "stream-flags": benchmark.stream_flags,
    "stream-route-prices": benchmark.stream_route_prices,
    "stream-price-jumps": alerts.stream_price_jumps,
    "stream-undercuts": alerts.stream_undercut_alerts,
    "query": run_query,
}

# Maps each job parameter to its CLI option and `add_argument` keyword arguments.
OPTIONS = {
    "listings_path": ("--listings", {"help": "Parquet files of raw listings"}),
    "changes_path": ("--changes", {"help": "Parquet files of the change feed"}),
    "inbox": ("--inbox", {"help": "folder or glob of delivered files"}),
    "summary_root": ("--summary", {"help": "output folder of the matching job"}),
    "flags_root": ("--flags", {"help": "output folder of the flagging job"}),
    "store_root": ("--store", {"help": "folder of the listing store"}),
    "release": (
        "--release",
        {"help": "folder that holds the published tables and nothing else"},
    ),
    "data_dir": (
        "--data",
        {"help": "folder that holds listings.parquet and the other tables"},
    ),
    "output": ("--output", {"help": "folder that the result tables go into"}),
    "name": (
        "--name",
        {"choices": sorted(QUERIES), "metavar": "QUERY", "help": "one of: %(choices)s"},
    ),
    "as_of": (
        "--as-of",
        {"type": dt.date.fromisoformat, "help": "run date, like 2025-09-29"},
    ),
    "write": (
        "--writer",
        {"type": text_function, "help": "text function, as package.module:function"},
    ),
    "until": (
        "--until",
        {"choices": list(daily.STAGE_OUTPUTS), "help": "last stage to run"},
    ),
    "resume": (
        "--resume",
        {
            "action": argparse.BooleanOptionalAction,
            "help": "skip stages this run has finished",
        },
    ),
    "focal": ("--focal", {"help": "the operator being priced"}),
    "window": (
        "--window",
        {"help": "length of a window of extraction time, like '6 hours'"},
    ),
    "sheet": ("--sheet", {"help": "sheet to read where a workbook has it"}),
    "redo": (
        "--redo",
        {
            "type": dt.date.fromisoformat,
            "nargs": "+",
            "help": "extraction days to judge again",
        },
    ),
    "days_per_step": (
        "--days-per-step",
        {"type": int, "help": "days that are judged and stored together"},
    ),
}
_RULES = {"match": MatchRules, "flag": FlagRules}


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    for field in (*fields(Settings), *fields(MatchRules), *fields(FlagRules)):
        if field.name not in _RULES:
            arg_type = float if field.type == "float" else type(field.default)
            option = "--" + field.name.replace("_", "-")
            group.add_argument(
                option,
                type=arg_type,
                default=field.default,
                help="default: %(default)s",
            )


def _build_settings(args: dict) -> Settings:
    rules = {
        name: rules_cls(**{field.name: args[field.name] for field in fields(rules_cls)})
        for name, rules_cls in _RULES.items()
    }
    return Settings(focal=args["focal"], brief_size=args["brief_size"], **rules)


def _add_streaming_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--feed", required=True, help="folder into which files arrive")
    parser.add_argument("--files-per-batch", type=int, help="most files in one batch")
    parser.add_argument(
        "--every", help="keep running and look for files this often, like '1 minute'"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `JOBS`."""
    parser = argparse.ArgumentParser(
        prog="peerprice", description="Benchmark listings against their peers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if name == "settings":
                _add_settings_arguments(subparser)
            elif name == "feed":
                _add_streaming_arguments(subparser)
            else:
                option, kwargs = OPTIONS[name]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    option,
                    dest=name,
                    required=required,
                    default=parameter.default,
                    **kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job to completion."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args["job"]]
    parameters = list(inspect.signature(job).parameters)[1:]
    if "settings" in parameters:
        args["settings"] = _build_settings(args)
    if "feed" in parameters:
        args["feed"] = Feed(args["feed"], args["files_per_batch"], args["every"])
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("peerprice").setLevel(logging.INFO)
    result = job(
        SparkSession.getActiveSession() or build_session(),
        **{name: args[name] for name in parameters},
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
