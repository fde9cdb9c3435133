"""Least-squares estimates of the effects of operator and load factor on price."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    lit,
    try_divide,
    var_pop,
)

from peerprice.keys import BLOCK_KEYS, DEPARTURE_KEYS, MARKET_KEYS
from peerprice.operators.normalize import has_plausible_load
from peerprice.operators.offers import split_focal
from peerprice.operators.relational import block_join, all_not_null, where_parsed
from peerprice.workspace import materialize, make_rolling_materializer

log = logging.getLogger(__name__)


def load_price_slopes(listings: DataFrame) -> DataFrame:
    """Estimate each route's ratio of competitor price at full load to price at zero load.

    Each departure has a fixed effect, so only within-departure variation is used. The pooled slope
    is derived from per-departure variances and covariances, computed in a single aggregation.
    """
    _, competitors = split_focal(listings.where(all_not_null(*DEPARTURE_KEYS)))
    departures = (
        where_parsed(competitors, (col("price") > 0) & has_plausible_load())
        .groupBy(*DEPARTURE_KEYS)
        .agg(
            count("*").alias("snapshots"),
            covar_pop("load_factor", F.log("price")).alias("covariance"),
            var_pop("load_factor").alias("variance"),
            (F.min("load_factor") < F.max("load_factor")).alias("load_moved"),
        )
    )
    slope = try_divide(
        *[
            F.sum(col(moment) * col("snapshots"))
            for moment in ("covariance", "variance")
        ]
    )
    return (
        departures.where(col("load_moved"))
        .groupBy("route_number")
        .agg(
            count("*").alias("departures"),
            F.sum("snapshots").alias("snapshots"),
            exp(slope).alias("full_load_ratio"),
        )
    )


def _block_means(cells: DataFrame, value_col: str) -> DataFrame:
    """Return each block's row count and the row-weighted mean of `value_col`."""
    mean = F.sum(col("rows") * col(value_col)) / F.sum("rows")
    return cells.groupBy(*BLOCK_KEYS).agg(
        F.sum("rows").alias("block_rows"), mean.alias("block_mean")
    )


def _init_solver_state(cells: DataFrame) -> DataFrame:
    """Initialise one row per operator with a zero effect, its `residual` and its matrix `diagonal` entry."""
    row_count = col("rows")
    return (
        block_join(cells, _block_means(cells, "log_price"), BLOCK_KEYS)
        .groupBy("operator_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count * (col("log_price") - col("block_mean"))).alias("residual"),
            (1 + F.sum(row_count * (1 - row_count / col("block_rows")))).alias(
                "diagonal"
            ),
        )
        .withColumns({"effect": lit(0.0), "heading": lit(0.0)})
    )


def _with_matvec_product(state: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `response`, the product of the system matrix and the search direction (`heading`)."""
    with_direction = block_join(
        cells, state.select("operator_name", "heading"), ["operator_name"]
    )
    block_contributions = (
        block_join(cells, _block_means(with_direction, "heading"), BLOCK_KEYS, "left")
        .groupBy("operator_name")
        .agg(F.sum(col("rows") * col("block_mean")).alias("response"))
    )
    matvec = (col("row_count") + 1) * col("heading") - col("response")
    return state.join(block_contributions, "operator_name").withColumn(
        "response", matvec
    )


def _solve_conjugate_gradient(
    cells: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Run conjugate gradient with a diagonal preconditioner, storing each vector as a column of `state`."""
    residual = col("residual")
    direction = col("heading")
    matvec = col("response")
    preconditioned = residual / col("diagonal")
    residual_stats = (
        F.max(F.abs(residual)),
        F.sum(residual * preconditioned),
        avg(preconditioned),
    )

    checkpoint = make_rolling_materializer("effects")
    state = checkpoint(_init_solver_state(cells))
    prev_rho = float("inf")
    for step in range(max_steps):
        max_residual, rho, preconditioned_mean = state.agg(*residual_stats).first()
        log.info("step %d: effects are within %s of the solution", step, max_residual)
        if max_residual is None or max_residual <= tolerance:
            return state
        # The exact effects sum to zero, so centring the search direction greatly speeds up convergence.
        state = state.withColumn(
            "heading",
            preconditioned - preconditioned_mean + direction * (rho / prev_rho),
        )
        state = checkpoint(_with_matvec_product(state, cells))
        step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
        state = (
            state.withColumn("effect", col("effect") + direction * step_size)
            .withColumn("residual", residual - matvec * step_size)
            .drop("response")
        )
        prev_rho = rho
    raise RuntimeError(
        f"operator effects did not come within {tolerance} in {max_steps} steps"
    )


def operator_price_effects(
    listings: DataFrame, tolerance: float = 0.004, max_steps: int = 1000
) -> DataFrame:
    """Estimate each operator's price `premium`, controlling for route, date and product.

    Log price is modelled as a block effect plus an operator effect, with a unit ridge penalty on the
    latter. After eliminating the block effects, the operator effects solve (L + I) x = b, where L is
    the graph Laplacian of operators that share a block. L is never materialised: multiplying by it
    takes two joins. The inverse of L + I is non-negative with unit row sums, so the error in each
    effect is bounded by the largest absolute residual, which is within `tolerance` on convergence.
    """
    cells = (
        where_parsed(
            listings.where(all_not_null("operator_name", *MARKET_KEYS)),
            col("price") > 0,
        )
        .groupBy("operator_name", *BLOCK_KEYS)
        .agg(count("*").alias("rows"), avg(F.log("price")).alias("log_price"))
        .hint("rebalance", *BLOCK_KEYS)
        .transform(materialize, "cells")
    )
    effects = _solve_conjugate_gradient(cells, tolerance, max_steps)
    return effects.select("operator_name", "row_count", exp("effect").alias("premium"))
