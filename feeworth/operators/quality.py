"""Data quality checks for price issues that would silently distort rolling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.numeric import varies
from feeworth.functions.periods import utc_day
from feeworth.operators.balance import deal
from feeworth.operators.indexes import join_by_date
from feeworth.operators.prices import (
    scheme_window,
    is_valid_record,
    pack_prices_by_week,
)
from feeworth.session import materialize

MAX_PLAUSIBLE_MOVE = 0.2
STALE_RUN_LENGTH = 5
ALLOWED_DELAY_DAYS = 1


def feed_quality_counts(feed: DataFrame) -> DataFrame:
    """Break down each scheme's delivered rows into duplicate, invalid, superseded and current records."""
    by_record = feed.groupBy("schemecode", "record_id").agg(
        F.count("*").alias("deliveries"),
        F.max(F.when(is_valid_record(), F.col("nav_date"))).alias("priced_date"),
        F.max("nav").alias("nav"),
    )
    by_date = by_record.groupBy("schemecode", "priced_date").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("records"),
        varies("nav").alias("is_restated"),
    )
    is_priced = F.col("priced_date").isNotNull()
    return by_date.groupBy("schemecode").agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.sum("records").alias("records"),
        F.sum(F.when(is_priced, 0).otherwise(F.col("records"))).alias(
            "unusable_records"
        ),
        F.sum(F.when(is_priced, F.col("records") - 1).otherwise(0)).alias(
            "superseded_records"
        ),
        F.count("priced_date").alias("priced_dates"),
        F.count_if(is_priced & F.col("is_restated")).alias("restated_dates"),
        F.min("priced_date").alias("first_date"),
        F.max("priced_date").alias("last_date"),
    )


def find_price_gaps(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find runs of consecutive trading days with no price between a scheme's first and last price.

    Trading days are numbered, so a gap is detected as a jump in that number between adjacent prices,
    without generating rows for the missing days.
    """
    calendar = materialize(_trading_calendar(trading_days))
    first_day, last_day = (
        calendar.agg(agg_func("trade_date")).scalar() for agg_func in (F.min, F.max)
    )
    window = scheme_window()
    joined = join_by_date(
        prices.select(
            "schemecode",
            F.least(F.greatest("nav_date", first_day), last_day).alias("nav_date"),
        ),
        calendar,
    )

    # A price on a non-trading day does not split a gap, but it can be a scheme's first or last price.
    is_end = (
        F.lag("nav_date").over(window).isNull()
        | F.lead("nav_date").over(window).isNull()
    )
    bounds = joined.withColumn("is_end", is_end).filter(
        F.col("is_end") | (F.col("days_through") > F.col("days_before"))
    )
    gaps = bounds.select(
        "schemecode",
        F.lag("next_day").over(window).alias("gap_start"),
        F.col("previous_day").alias("gap_end"),
        (F.col("days_before") - F.lag("days_through").over(window)).alias(
            "missed_days"
        ),
    )
    return gaps.filter(F.col("missed_days") > 0)


def _trading_calendar(trading_days: DataFrame) -> DataFrame:
    """Build a daily calendar with cumulative trading-day counts and the previous and next trading day.

    It runs from the day before the first trading day to the day after the last.
    """
    date_range = F.sequence(
        F.date_sub(F.min("trade_date"), 1), F.date_add(F.max("trade_date"), 1)
    )
    dates = trading_days.agg(date_range.alias("span")).select(
        F.explode("span").alias("trade_date")
    )
    preceding = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.orderBy(F.desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = F.count("traded").over(preceding)
    return dates.join(
        trading_days.withColumn("traded", F.col("trade_date")), "trade_date", "left"
    ).select(
        "trade_date",
        days_before.alias("days_before"),
        (days_before + F.col("traded").isNotNull().cast("int")).alias("days_through"),
        F.max("traded").over(preceding).alias("previous_day"),
        F.min("traded").over(following).alias("next_day"),
    )


def find_suspect_prices(
    returns: DataFrame,
    max_move: float = MAX_PLAUSIBLE_MOVE,
    stale_run_length: int = STALE_RUN_LENGTH,
) -> DataFrame:
    """Return suspect prices with a `reason`: "not_positive", "jump" (move above `max_move`) or "frozen" (stale)."""
    window = scheme_window()
    numbered = returns.withColumns(
        {
            "row_no": F.row_number().over(window),
            "moved": ~F.col("nav").eqNullSafe(F.lag("nav").over(window)),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_start = F.max(F.when(F.col("moved"), F.col("row_no"))).over(running_window)
    runs = numbered.withColumn(
        "run_length", (F.col("row_no") - run_start + 1).cast("bigint")
    )
    reason = (
        F.when(F.col("nav") <= 0, "not_positive")
        .when(F.abs("daily_return") > max_move, "jump")
        .when(F.col("run_length") >= stale_run_length, "frozen")
    )
    flagged = runs.select(
        "schemecode",
        "nav_date",
        "nav",
        "daily_return",
        "run_length",
        reason.alias("reason"),
    )
    return flagged.dropna(subset="reason")


def calendar_coverage(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Count each scheme's prices on non-trading days and those whose return period differs from the index's."""
    calendar = trading_days.withColumns(
        {
            "is_trading": F.lit(True),
            "previous_day": F.lag("trade_date").over(Window.orderBy("trade_date")),
        }
    )
    joined = join_by_date(
        prices.withColumn("previous_price", F.lag("nav_date").over(scheme_window())),
        calendar,
        "left",
    )
    total_count = F.count("*")
    matched_count = F.count("is_trading")
    return joined.groupBy("schemecode").agg(
        total_count.alias("price_rows"),
        matched_count.alias("matched_rows"),
        (total_count - matched_count).alias("lost_rows"),
        F.count_if(F.col("previous_price") != F.col("previous_day")).alias(
            "misaligned_rows"
        ),
        (matched_count / total_count).alias("matched_share"),
    )


def reconcile_sources(feed: DataFrame, fetched: DataFrame) -> DataFrame:
    """Count, per scheme, the dates priced by only one source and the shared dates whose prices differ.

    Fetched entries are listed newest first, so the first entry is kept when a date is duplicated.
    """
    row_count = feed.count()

    def pack_navs(records: DataFrame, name: str) -> DataFrame:
        return pack_prices_by_week(records, row_count=row_count).select(
            "schemecode", "week", F.col("nav").alias(name)
        )

    fetched_weeks = pack_navs(
        fetched.withColumn("record_id", -F.col("entry_no")), "fetched_nav"
    )
    joined = pack_navs(feed, "feed_nav").join(
        fetched_weeks, ["schemecode", "week"], "full"
    )
    nav_pairs = F.arrays_zip(
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("feed_nav", "fetched_nav")
        ]
    )

    difference = F.col("feed_nav") - F.col("fetched_nav")
    shared_count = F.count(difference)
    return (
        joined.select("schemecode", F.inline(nav_pairs))
        .groupBy("schemecode")
        .agg(
            (F.count("feed_nav") - shared_count).alias("feed_only"),
            (F.count("fetched_nav") - shared_count).alias("fetched_only"),
            shared_count.alias("shared_dates"),
            F.count_if(difference != 0).alias("differing_dates"),
            F.max(F.abs(difference)).alias("max_abs_difference"),
        )
    )


def delivery_delays(feed: DataFrame) -> DataFrame:
    """Return each row's UTC `publish_day` and `delay_days` since `nav_date`. The delay is null for invalid records."""
    publish_day = utc_day("published_at")
    delay = F.when(is_valid_record(), F.datediff(publish_day, "nav_date"))
    return feed.select(
        "record_id", publish_day.alias("publish_day"), delay.alias("delay_days")
    )


def daily_late_record_counts(
    delays: DataFrame, allowed_days: int = ALLOWED_DELAY_DAYS, row_count: int = 0
) -> DataFrame:
    """Deduplicate the output of `delivery_delays` and count total, invalid and late records per publish day.

    Pass the `row_count` of `delays` to bound the number of rows that each task deduplicates.
    """
    delay = F.col("delay_days")
    return (
        deal(delays, row_count, *delays.columns)
        .distinct()
        .groupBy("publish_day")
        .agg(
            F.count("*").alias("records"),
            F.count_if(delay.isNull()).alias("unusable_records"),
            F.count_if(delay > allowed_days).alias("late_records"),
            F.max(delay).alias("max_delay_days"),
        )
    )
