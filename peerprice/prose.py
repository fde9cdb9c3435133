"""Text generation for briefs.

Any picklable `str -> str` function can handle a request, such as one that calls a language
model. When none is given, `draft_brief` renders rule-based templates from the flag columns.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from peerprice.functions.dates import format_display_date
from peerprice.functions.numeric import round_scaled
from peerprice.functions.rules import TOO_HIGH
from peerprice.functions.text import format_template, format_decimal

_ADVICE_TEMPLATE = (
    "{position}. Route {route}, {date} at {time}, {product}\n"
    "   Diagnosis: ₹{price} is ₹{gap} {where} the peer median of ₹{median},"
    " with {confidence} confidence. The load is {load} and the bus ranks {rank} the results.\n"
    "   Action: {action}."
)
_DRAFT_TEMPLATE = (
    "Of the {shown} widest gaps, {high} are overpriced and {low} underpriced.\n"
    "They lie on {routes} route(s), and {doubtful} of them have a doubtful benchmark.\n\n"
    "{advice}Priority order: {priority} (soundest benchmarks first, then widest gaps)."
)

# Benchmark reliability, best to worst: three confidence levels, a pool warning, a non-positive median.
_SOUND, _FAIR, _THIN, _WARNED, _IMPLAUSIBLE = range(5)


def _classify_reliability() -> Column:
    return (
        when(round_scaled(col("peer_median"), 0) <= 0, _IMPLAUSIBLE)
        .when(col("warning").isNotNull(), _WARNED)
        .when(col("confidence") == "HIGH", _SOUND)
        .when(col("confidence") == "MEDIUM", _FAIR)
        .otherwise(_THIN)
    )


def _format_action(is_overpriced: Column, reliability_tier: Column) -> Column:
    price_action = format_template(
        "{verb} the price to ₹{target}",
        verb=when(is_overpriced, "lower").otherwise("raise"),
        target=format_decimal(col("target_price")),
    )
    warning_template = "validate the pool ({warning}), and only if it holds {move}"
    return (
        when(
            reliability_tier == _IMPLAUSIBLE,
            "leave the price as it is and have the peers' prices corrected",
        )
        .when(
            reliability_tier == _WARNED,
            format_template(
                warning_template, warning=col("warning"), move=price_action
            ),
        )
        .when(
            reliability_tier == _THIN,
            format_template(
                "check the few peers first, then {move}", move=price_action
            ),
        )
        .otherwise(price_action)
    )


def build_draft_entry() -> Column:
    """Build a struct of sort keys, summary fields and advice text for an advised flag with a `position`."""
    price, median = (
        round_scaled(col(name), 0) for name in ("focal_price", "peer_median")
    )
    is_overpriced = col("direction") == TOO_HIGH
    reliability_tier = _classify_reliability()
    text = format_template(
        _ADVICE_TEMPLATE,
        position=col("position"),
        route=col("route_number"),
        date=format_display_date(col("departure_date")),
        time=col("focal_departure_time"),
        product=col("focal_product"),
        price=format_decimal(price),
        gap=format_decimal(F.abs(price - median)),
        where=when(is_overpriced, "above").otherwise("below"),
        median=format_decimal(median),
        confidence=lower("confidence"),
        load=coalesce(
            concat(format_decimal(col("load_factor") * 100), lit("%")), lit("unknown")
        ),
        rank=when(col("is_top_rank"), "near the top of").otherwise("further down"),
        action=_format_action(is_overpriced, reliability_tier),
    )
    fields = (
        reliability_tier.alias("doubt"),
        "position",
        "route_number",
        is_overpriced.alias("is_high"),
    )
    return struct(*fields, text.alias("text"))


def draft_brief(entries: Column) -> Column:
    """Render the summary, per-flag advice and priority order from ordered `build_draft_entry` structs."""
    overpriced_count = size(F.filter(entries, lambda entry: entry["is_high"]))
    return format_template(
        _DRAFT_TEMPLATE,
        shown=size(entries),
        high=overpriced_count,
        low=size(entries) - overpriced_count,
        routes=size(array_distinct(entries["route_number"])),
        doubtful=size(F.filter(entries, lambda entry: entry["doubt"] >= _THIN)),
        advice=array_join(array_append(entries["text"], ""), "\n\n"),
        priority=array_join(
            sort_array(entries)["position"].cast("array<string>"), ", "
        ),
    )


def text_function(name: str | None) -> Callable[[str], str] | None:
    """Resolve a 'package.module:function' reference, or return None if no name is given."""
    return pkgutil.resolve_name(name) if name else None
