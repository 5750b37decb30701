"""Builds the point-in-time model dataset as of each quarter end, for all quarters in one query plan.

A vintage is one scheme's prices as known at the end of one quarter. It needs only the trailing window
of prices, so each price is replicated into about five vintages, regardless of the history's length.
The copies are created and consumed within the scheme's partition, and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.periods import quarter_start, utc_day
from feeworth.functions.risk import DEFAULT_RISK, RiskSettings
from feeworth.operators.balance import deal
from feeworth.operators.features import build_panel
from feeworth.operators.indexes import join_by_date
from feeworth.operators.prices import (
    PRICE_KEY,
    pack_prices_by_week,
    explode_weeks,
    with_daily_return,
)
from feeworth.operators.snapshots import model_dataset

VINTAGE_KEY = ("schemecode", "vintage")


def point_in_time_dataset(
    feed: DataFrame, benchmark: DataFrame, risk: RiskSettings = DEFAULT_RISK
) -> DataFrame:
    """Build each quarter's dataset rows using only records published before the end of that quarter (UTC)."""
    prices = vintage_prices(feed, benchmark, max(risk.window, risk.momentum_window + 1))
    # Run each vintage through the standard feature pipeline as a separate time series.
    panel = build_panel(with_daily_return(prices, key=VINTAGE_KEY), benchmark)
    dataset = model_dataset(panel, risk=risk, key=VINTAGE_KEY)
    return dataset.filter(quarter_start("nav_date") == F.col("vintage")).drop("vintage")


def vintage_prices(
    feed: DataFrame, benchmark: DataFrame, lookback_days: int
) -> DataFrame:
    """Return each scheme's prices as known at the end of each `vintage` quarter.

    History permitting, a vintage extends more than `lookback_days` trading days before its last price.
    """
    published = feed.withColumn(
        "known_from",
        F.greatest(*map(quarter_start, ["nav_date", utc_day("published_at")])),
    )
    row_count = feed.count()
    versions = explode_weeks(
        deal(
            pack_prices_by_week(published, keep=["known_from"], row_count=row_count),
            row_count,
            "schemecode",
        )
    )

    # A version is valid until a newer record for the same date becomes known.
    newer_records_window = (
        Window.partitionBy(*PRICE_KEY)
        .orderBy(F.desc("record_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = versions.withColumn(
        "known_until", F.min("known_from").over(newer_records_window)
    )
    flagged_versions = join_by_date(
        versions, benchmark.select("trade_date", F.lit(True).alias("traded")), "left"
    )

    # Prices published within their own quarter are known in every later vintage, so they safely count toward its lookback.
    is_on_time = F.col("traded") & (F.col("known_from") == quarter_start("nav_date"))
    quarters = flagged_versions.groupBy(
        "schemecode", quarter_start("nav_date").alias("quarter")
    ).agg(
        F.count_if(is_on_time).alias("punctual"),
        F.collect_list(F.struct("nav_date", "known_from", "known_until", "nav")).alias(
            "versions"
        ),
    )
    with_running_count = quarters.withColumn(
        "so_far",
        F.sum("punctual").over(Window.partitionBy("schemecode").orderBy("quarter")),
    )
    vintage_window = (
        Window.partitionBy("schemecode")
        .orderBy("so_far")
        .rangeBetween(Window.currentRow, lookback_days + 1)
    )
    vintages = F.collect_list(F.when(F.col("punctual") > 0, F.col("quarter"))).over(
        vintage_window
    )
    return (
        with_running_count.withColumn("vintages", vintages)
        .select("schemecode", "vintages", F.inline("versions"))
        .withColumn("vintage", F.explode("vintages"))
        .filter(
            "known_from <= vintage AND (known_until IS NULL OR vintage < known_until)"
        )
        .select(*VINTAGE_KEY, "nav_date", "nav")
    )
