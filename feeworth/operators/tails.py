"""Incrementally updates each scheme's latest valid dataset row from a bounded tail of its price history.

A scheme's state holds its `recent` prices, enough to cover the window of its last trading day, and its
`latest` valid row. `tail_from` is the start date of the truncated tail, or null if the tail is the full history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.periods import quarter_start
from feeworth.functions.risk import DEFAULT_RISK
from feeworth.operators.balance import broadcast_if_small, deal
from feeworth.operators.indexes import join_by_date
from feeworth.operators.prices import scheme_window, latest_prices
from feeworth.session import materialize, materialize_with_metrics

TAIL_SCHEMA = "tail_from DATE, recent ARRAY<STRUCT<nav_date: DATE, record_id: BIGINT, nav: DOUBLE>>"


def update_tail_state(
    new_prices: DataFrame,
    stored_state: DataFrame,
    benchmark: DataFrame,
    compute_latest: Callable[[DataFrame], DataFrame],
    load_history: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge `new_prices` into `stored_state` and return the updated state of each affected scheme.

    `compute_latest` maps prices to `(schemecode, latest)`. `load_history` returns the full price history
    of the given schemes. It is called only for schemes whose tail has no valid row and whose row for an
    earlier quarter may have changed.
    """
    first_new_dates = new_prices.groupBy("schemecode").agg(
        F.min("nav_date").alias("first_new")
    )
    previous_state = materialize(
        first_new_dates.join(
            stored_state.hint("merge"), "schemecode", "left"
        ).withColumnRenamed("latest", "old")
    )
    combined_prices = previous_state.select(
        "schemecode", F.inline("recent")
    ).unionByName(new_prices)
    merged = latest_prices(combined_prices).join(
        previous_state.select("schemecode", "tail_from"), "schemecode"
    )

    # Trim while still partitioned by scheme, so that only arrays of dates and prices are shuffled afterwards.
    tails = _trim_to_tail(
        merged.filter("tail_from IS NULL OR nav_date >= tail_from"), benchmark
    )
    tails, metrics = materialize_with_metrics(tails, prices=F.sum(F.size("uncut")))
    price_arrays = deal(
        tails.select("schemecode", "uncut.nav_date", "uncut.nav"),
        metrics["prices"] or 0,
        "schemecode",
    )
    prices = price_arrays.select(
        "schemecode", F.inline(F.arrays_zip("nav_date", "nav")).alias("nav_date", "nav")
    )

    is_append_only = F.col("first_new") > F.array_max("recent.nav_date")
    can_reuse_previous = is_append_only & (
        F.col("old").isNull() | (F.col("old.nav_date") < quarter_start("first_new"))
    )
    needs_fallback = F.col("latest").isNull() & F.col("tail_from").isNotNull()
    latest_rows = previous_state.join(
        compute_latest(prices), "schemecode", "left"
    ).select(
        "schemecode",
        F.when(needs_fallback & can_reuse_previous, F.col("old"))
        .otherwise(F.col("latest"))
        .alias("latest"),
        (needs_fallback & ~can_reuse_previous).alias("needs_history"),
    )
    states = tails.drop("uncut").join(broadcast_if_small(latest_rows), "schemecode")
    resolved = states.filter("NOT needs_history")
    unresolved = states.filter("needs_history").drop("latest")
    if unresolved.isEmpty():
        return resolved
    recomputed = compute_latest(load_history(unresolved.select("schemecode")))
    return resolved.unionByName(unresolved.join(recomputed, "schemecode", "left"))


def _trim_to_tail(prices: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep each scheme's last trading day, the preceding window and one more trading day before it.

    Prices on non-trading days in between are kept too. `uncut` holds all dates and prices before trimming.
    """
    flagged_prices = join_by_date(
        prices, benchmark.select("trade_date", F.lit(1).alias("traded")), "left"
    )
    later_trading_days = F.count("traded").over(
        Window.partitionBy("schemecode")
    ) - F.count("traded").over(scheme_window())
    in_tail = F.col("later_days") <= DEFAULT_RISK.window + 1
    recent = F.sort_array(
        F.collect_list(F.when(in_tail, F.struct("nav_date", "record_id", "nav")))
    )
    tail_from = F.when(F.bool_and(in_tail), F.max("tail_from")).otherwise(
        F.min(F.when(in_tail, F.col("nav_date")))
    )
    by_scheme = flagged_prices.withColumn("later_days", later_trading_days).groupBy(
        "schemecode"
    )
    untrimmed = F.collect_list(F.struct("nav_date", "nav"))
    return by_scheme.agg(
        tail_from.alias("tail_from"), recent.alias("recent"), untrimmed.alias("uncut")
    )
