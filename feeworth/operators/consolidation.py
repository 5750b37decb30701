"""Validates prices from two sources independently, then merges the valid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.operators.balance import deal
from feeworth.operators.prices import (
    pack_prices_by_week,
    explode_weeks,
    with_daily_return,
)

FEED, FETCH = "feed", "fetch"
SPIKE_ABOVE, SPIKE_BELOW = 1.2, 0.8


def flag_invalid_prices(feed: DataFrame, fetched: DataFrame) -> DataFrame:
    """Deduplicate prices by `source`, scheme and date, and add a rejection `reason`: "not_positive", "spike" or null.

    A spike is a price far above, or far below, both the previous and the next positive price.
    Fetched entries are listed newest first, so the first entry is kept when a date is duplicated.
    """
    all_prices = feed.select(
        "schemecode", "nav_date", "nav", "record_id", F.lit(FEED).alias("source")
    ).union(
        fetched.select(
            "schemecode", "nav_date", "nav", -F.col("entry_no"), F.lit(FETCH)
        )
    )
    feed_count = feed.count()
    weeks = deal(
        pack_prices_by_week(all_prices, keep=["source"], row_count=feed_count),
        feed_count,
        "schemecode",
    )
    prices = explode_weeks(weeks).drop("record_id")

    nav = F.col("nav")
    window = Window.partitionBy("schemecode", "source", F.col("nav") > 0).orderBy(
        "nav_date"
    )
    prev_nav = F.col("before")
    next_nav = F.col("after")
    is_peak = (nav > SPIKE_ABOVE * prev_nav) & (nav > SPIKE_ABOVE * next_nav)
    is_dip = (nav < SPIKE_BELOW * prev_nav) & (nav < SPIKE_BELOW * next_nav)
    with_adjacent_navs = prices.withColumns(
        {"before": F.lag(nav).over(window), "after": F.lead(nav).over(window)}
    )
    reason = F.when(nav <= 0, "not_positive").when(is_peak | is_dip, "spike")
    return with_adjacent_navs.select(*prices.columns, reason.alias("reason"))


def merge_price_sources(flagged_prices: DataFrame) -> DataFrame:
    """Return one valid price per scheme and date, preferring the feed. `other_nav` holds any overridden fetched price."""
    source_navs = [
        F.max(F.when(F.col("source") == source, F.col("nav"))).alias(source)
        for source in (FEED, FETCH)
    ]
    daily_prices = (
        flagged_prices.filter(F.col("reason").isNull())
        .groupBy("schemecode", "nav_date")
        .agg(*source_navs)
    )
    has_feed = F.col(FEED).isNotNull()
    return with_daily_return(
        daily_prices.select(
            "schemecode",
            "nav_date",
            F.coalesce(FEED, FETCH).alias("nav"),
            F.when(has_feed, FEED).otherwise(FETCH).alias("source"),
            F.when(has_feed, F.col(FETCH)).alias("other_nav"),
        )
    )
