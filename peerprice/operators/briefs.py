"""Generate pricing briefs from the top critical flags, overall or per group."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from peerprice.config import Settings
from peerprice.functions.dates import format_display_date
from peerprice.functions.rules import CRITICAL
from peerprice.functions.text import format_template, format_decimal
from peerprice.operators.flags import filter_flags
from peerprice.operators.relational import union_by_name, top_n_rows
from peerprice.prose import draft_brief, build_draft_entry

TextFunction = Callable[[str], str]

# Template for a single flag in a brief. WAP is the weighted average price.
LINE_TEMPLATE = (
    "- Route: {route} | Date: {date} | Dep: {time} | Product: {product} | {focal} WAP: ₹{price}"
    " | Peer Median: ₹{median} | Diff: {pct}% | Direction: {direction} | Load Factor: {load}"
    " | Top {top_share}% Rank: {is_top_rank} | Confidence: {confidence}"
)
NOTE_TEMPLATE = (
    "* Route {route}: {advice}{warning}; target ₹{target}; peers ₹{low} to ₹{high}"
)
TITLE_TEMPLATE = "{focal} DAILY PRICING BRIEF — {date}"
BRIEF_TEMPLATE = (
    "{title}\nPrepared by peerprice, written by {writer}\n" + "=" * 60 + "\n\n{answer}"
)

REQUEST_TEMPLATE = """\
The fare check of {date} found {critical_count} critical gaps between {focal} and comparable buses.
These are the {shown_count} widest:

{digest}

In the same order, our advice, the nearest price that would not be flagged, and the peers' prices:

{notes}

Turn them into a note that the revenue team can act on today, in three parts.
1. A summary of two lines.
2. For each flag, a diagnosis that weighs its load, rank and confidence, and a price action in rupees.
3. A priority order, with the reason for it.
Where a pool has a warning, ask that it be validated before any price action.
Use only the figures above."""


def top_critical(
    flags: DataFrame, k: int = Settings.brief_size, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` critical flags with the largest absolute percentage deviation from their benchmark."""
    order_by = [F.abs("price_diff_pct").desc(), "listing_id", "context_id"]
    return top_n_rows(filter_flags(flags, severity=CRITICAL), order_by, k, by)


def add_flag_lines(flags: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add a `line` column with a one-line summary of each flag."""
    line = format_template(
        LINE_TEMPLATE,
        route=col("route_number"),
        date=format_display_date(col("departure_date")),
        time=col("focal_departure_time"),
        product=col("focal_product"),
        focal=settings.focal,
        price=format_decimal(col("focal_price")),
        median=format_decimal(col("peer_median")),
        pct=format_decimal(col("price_diff_pct"), 1),
        direction=col("direction"),
        load=concat(format_decimal(col("load_factor") * 100), lit("%")),
        top_share=f"{settings.flag.top_rank_fraction * 100:g}",
        is_top_rank=when(col("is_top_rank"), "True").otherwise("False"),
        confidence=col("confidence"),
    )
    return flags.withColumn("line", line)


def add_advice_notes(flags_with_advice: DataFrame) -> DataFrame:
    """Add a `note` column with a one-line summary of each flag's advice."""
    note = format_template(
        NOTE_TEMPLATE,
        route=col("route_number"),
        advice=col("advice"),
        warning=coalesce(concat(lit(" (warning: "), "warning", lit(")")), lit("")),
        target=format_decimal(col("target_price")),
        low=format_decimal(col("peer_min")),
        high=format_decimal(col("peer_max")),
    )
    return flags_with_advice.withColumn("note", note)


def build_flag_digest(
    flags: DataFrame, settings: Settings = Settings(), by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate critical flags and their advice per group into total and shown counts, lines and notes.

    The `draft` column holds a rule-based brief of the flags shown.
    """
    top_flags = add_advice_notes(
        add_flag_lines(top_critical(flags, settings.brief_size, by), settings)
    )
    entry = struct("position", "line", "note", build_draft_entry().alias("draft"))
    entries = top_flags.select(*by, entry.alias("entry"))
    sorted_entries = sort_array(collect_list("entry"))
    counts = filter_flags(flags, severity=CRITICAL).groupBy(*by).count()
    digests = (
        union_by_name([entries, counts])
        .groupBy(*by)
        .agg(
            F.sum("count").alias("critical_count"),
            count("entry").alias("shown_count"),
            array_join(sorted_entries["line"], "\n").alias("digest"),
            array_join(sorted_entries["note"], "\n").alias("notes"),
            draft_brief(sorted_entries["draft"]).alias("draft"),
        )
    )
    return digests.where(col("critical_count") > 0)


def build_brief_requests(
    digests: DataFrame,
    as_of: dt.date,
    focal: str = Settings.focal,
    template: str = REQUEST_TEMPLATE,
) -> DataFrame:
    """Add the run date, the `request` prompt for a text function and the brief's `title`."""
    date = format_display_date(lit(as_of))
    template_args = {
        name: col(name) for name in ("critical_count", "shown_count", "digest", "notes")
    }
    return digests.select(
        lit(as_of).alias("as_of"),
        "*",
        format_template(template, date=date, focal=focal, **template_args).alias(
            "request"
        ),
        format_template(TITLE_TEMPLATE, date=date, focal=focal.upper()).alias("title"),
    ).drop("notes")


def writer_name(text_fn: TextFunction | None) -> str:
    """Return the 'package.module:function' name of `text_fn`, or of `draft_brief` if it is None."""
    text_fn = draft_brief if text_fn is None else getattr(text_fn, "func", text_fn)
    target = text_fn if hasattr(text_fn, "__qualname__") else type(text_fn)
    return f"{getattr(target, '__module__', None) or 'builtins'}:{target.__qualname__}"


def generate_briefs(
    requests: DataFrame, text_fn: TextFunction | None = None
) -> DataFrame:
    """Apply `text_fn` to each request, adding its `answer` and the full `brief` with a heading.

    `text_fn` runs on the executors every time the result is evaluated, so materialize the result if
    calls are expensive. If `text_fn` is None, each request's `draft` is used as the answer.
    """

    def generate_answers(batches):
        for batch in batches:
            yield batch.assign(answer=batch["request"].map(text_fn))

    if text_fn is None:
        answered = requests.withColumn("answer", col("draft")).drop("draft")
    else:
        requests = requests.drop("draft")
        answered = requests.mapInPandas(
            generate_answers,
            StructType([*requests.schema, StructField("answer", StringType())]),
        )
    template_args = {
        "title": col("title"),
        "writer": writer_name(text_fn),
        "answer": col("answer"),
    }
    return answered.withColumn(
        "brief", format_template(BRIEF_TEMPLATE, **template_args)
    )
