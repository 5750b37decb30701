"""Deduplicate the raw price feed to one price per scheme and day, and derive returns and quarter-end prices.

The raw feed is skewed because a publisher may resend a scheme's history many times, so it is always
aggregated first on a key that includes a date range. After that, the rows per scheme are bounded by the
number of dates, and windows partitioned by scheme are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feeworth.functions.numeric import is_finite, simple_return
from feeworth.functions.periods import (
    add_quarters,
    quarter_label,
    quarter_start,
    utc_day,
)
from feeworth.operators.balance import deal, fits_one_wave

DAYS_PER_WEEK = 7
DAY_OF_WEEK_EXPR = f"pmod(unix_date(nav_date), {DAYS_PER_WEEK})"
WEEK_START_EXPR = f"date_sub(nav_date, {DAY_OF_WEEK_EXPR})"
DATE_ORDER = ("nav_date",)
ENTRY_ORDER = ("nav_date", "entry_no")
SCHEME_KEY = ("schemecode",)
PRICE_KEY = ("schemecode", "nav_date")
# Among candidates for the same price key, the one that sorts highest on these columns takes precedence.
PRICE_CANDIDATE_COLUMNS = ("ranking_file", "record_id", "nav")


def scheme_window(
    order: Sequence[str] = DATE_ORDER, key: Sequence[str] = SCHEME_KEY
) -> WindowSpec:
    """Return a window partitioned by scheme and sorted by `order`.

    Do not use it on the raw feed, where the rows per scheme are unbounded. Extra `key` columns
    distinguish multiple series within a scheme and require no additional shuffle.
    """
    return Window.partitionBy(*key).orderBy(*order)


def is_valid_record() -> Column:
    """Return whether a feed row has a date and a finite price. The result is never null."""
    return F.col("nav_date").isNotNull() & F.col("nav").isNotNull() & is_finite("nav")


def pack_prices_by_week(
    feed: DataFrame, keep: Sequence[str] = (), row_count: int = 0
) -> DataFrame:
    """Pack each day's latest valid record into `record_id` and `nav` arrays, with one row per scheme and `week`.

    Most days have a single record, so aggregating by day would not reduce the data. Aggregating by week
    leaves a fifth of the rows for downstream shuffles, sorts and joins, and for this shuffle too if a file
    spans several days. `keep` lists extra columns to retain, which must depend only on the scheme.

    Pass `row_count` if the feed may be large. It is then repartitioned by scheme and week before grouping;
    otherwise a task would hold every week of a file split, and then of a shuffle partition, in memory.
    A heavily duplicated week streams through its task and uses the memory of a single row.
    """
    ids_by_day = [
        f"IF(day_no = {day}, record_id, NULL)" for day in range(DAYS_PER_WEEK)
    ]
    records = feed.filter(is_valid_record()).selectExpr(
        "*", f"{DAY_OF_WEEK_EXPR} AS day_no", f"{WEEK_START_EXPR} AS week"
    )
    if not fits_one_wave(feed, row_count):
        records = deal(records, row_count, "schemecode", "week", from_scan=True)
    return records.groupBy("schemecode", "week", *keep).agg(
        F.expr(f"array({', '.join(f'max({ids})' for ids in ids_by_day)}) AS record_id"),
        F.expr(
            f"array({', '.join(f'max_by(nav, {ids})' for ids in ids_by_day)}) AS nav"
        ),
    )


def explode_weeks(
    weeks: DataFrame, array_cols: Sequence[str] = ("nav", "record_id")
) -> DataFrame:
    """Explode `pack_prices_by_week` output to one row per `nav_date` where the first of `array_cols` is non-null."""
    first, *others = array_cols
    id_cols = [name for name in weeks.columns if name not in ("week", *array_cols)]
    days = weeks.selectExpr(
        *id_cols, "week", *others, f"posexplode({first}) AS (day_no, {first})"
    ).dropna(subset=first)
    return days.selectExpr(
        *id_cols,
        "date_add(week, day_no) AS nav_date",
        first,
        *[f"{x}[day_no] AS {x}" for x in others],
    )


def latest_prices(feed: DataFrame, schemes: DataFrame | None = None) -> DataFrame:
    """Return the valid record with the highest `record_id` per scheme and date, optionally filtered to `schemes`.

    The output is partitioned by scheme and sorted by date, ready for windows and joins by scheme. The
    feed is counted first so that partition sizes stay roughly constant as the feed grows.
    """
    row_count = feed.count()
    weeks = deal(
        pack_prices_by_week(feed, row_count=row_count), row_count, "schemecode"
    )
    if schemes is not None:
        weeks = weeks.join(schemes, "schemecode", "left_semi")
    return explode_weeks(weeks.sortWithinPartitions("schemecode", "week"))


def with_daily_return(
    prices: DataFrame,
    order: Sequence[str] = DATE_ORDER,
    key: Sequence[str] = SCHEME_KEY,
) -> DataFrame:
    """Add `daily_return` relative to the scheme's previous price. It is null for the first row and after a zero."""
    return prices.withColumn(
        "daily_return",
        simple_return("nav", F.lag("nav").over(scheme_window(order, key))),
    )


def explode_with_returns(histories: DataFrame) -> DataFrame:
    """Explode each history's sorted `prices` array to one row per price, adding `daily_return`."""
    exploded = histories.select("*", F.posexplode("prices").alias("place", "price"))
    daily_return = simple_return(
        "price.nav", F.get("prices", F.col("place") - 1)["nav"]
    ).alias("daily_return")
    return exploded.select(*histories.drop("prices").columns, "price.*", daily_return)


def closing_record(condition: Column | None = None) -> Column:
    """Aggregate to the record with the latest date, then highest `record_id`, optionally filtered by `condition`."""
    record = F.struct("nav_date", "record_id", "nav")
    return F.max(record if condition is None else F.when(condition, record))


def adjacent_quarter_value(value_col: str, offset: int) -> Column:
    """Return `value_col` from the next (`offset=1`) or previous (`offset=-1`) quarter, or null if it is missing.

    Expects one row per scheme and `quarter_start`.
    """
    quarter_window = scheme_window(["quarter_start"])
    is_adjacent = F.lead("quarter_start", offset).over(quarter_window) == add_quarters(
        "quarter_start", offset
    )
    return F.when(is_adjacent, F.lead(value_col, offset).over(quarter_window))


def quarter_ends(prices: DataFrame) -> DataFrame:
    """Return each scheme's last price per calendar quarter and its quarter-over-quarter return."""
    closing_prices = prices.groupBy(
        "schemecode", quarter_start("nav_date").alias("quarter_start")
    ).agg(
        F.max("nav_date").alias("nav_date"),
        F.max_by("nav", "nav_date").alias("nav"),
        F.count("*").alias("price_rows"),
    )
    return closing_prices.select(
        "schemecode",
        quarter_label("quarter_start").alias("quarter"),
        "quarter_start",
        "nav_date",
        "nav",
        "price_rows",
        simple_return("nav", adjacent_quarter_value("nav", -1)).alias("quarter_return"),
    )


def point_in_time_quarter_ends(feed: DataFrame) -> DataFrame:
    """Return each quarter's current closing price and the one known as of quarter end, flagging restatements."""
    quarter = quarter_start("nav_date")
    is_known_by_quarter_end = utc_day("published_at") < add_quarters(quarter, 1)
    closing_prices = (
        feed.filter(is_valid_record())
        .groupBy("schemecode", quarter.alias("quarter_start"))
        .agg(
            closing_record().alias("final"),
            closing_record(is_known_by_quarter_end).alias("known"),
        )
    )
    is_unchanged = (F.col("known.nav_date") == F.col("final.nav_date")) & (
        F.col("known.nav") == F.col("final.nav")
    )
    return closing_prices.select(
        "schemecode",
        quarter_label("quarter_start").alias("quarter"),
        F.col("final.nav_date").alias("final_date"),
        F.col("final.nav").alias("final_nav"),
        F.col("known.nav_date").alias("known_date"),
        F.col("known.nav").alias("known_nav"),
        (~is_unchanged.eqNullSafe(True)).alias("restated"),
    )


def select_best_price_candidates(
    candidates: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the highest candidate by `PRICE_CANDIDATE_COLUMNS` per scheme, date and `keep` columns."""
    key = [*PRICE_KEY, *keep]
    return (
        candidates.groupBy(*key)
        .agg(F.max(F.struct(*PRICE_CANDIDATE_COLUMNS)).alias("best"))
        .select(*key, "best.*")
    )


def compute_price_changes(
    stored: DataFrame, candidates: DataFrame, bounds: DataFrame, row_count: int = 0
) -> DataFrame:
    """Compute the upserts and deletes that `candidates` cause in a table of prices, `previous_nav` and returns.

    A candidate with `overrides` set always replaces the stored price, or deletes it if its `nav` is null.
    `is_changed` marks rows whose price is inserted, updated or deleted, or whose return changes as a result.
    If the candidates reach a scheme's latest row, that row is also returned, flagged `is_last`.

    For each affected scheme, `bounds` holds the earliest candidate date (`from_date`), the first stored date
    after the latest candidate (`next_date`), if any, and the stored `last_nav`. Stored rows outside this range
    are not needed: the preceding price is the next stored row's `previous_nav`, falling back to `last_nav`.

    The `row_count` candidates and stored rows are shuffled and sorted once, by scheme. A scheme with far
    more candidates than dates must therefore be deduplicated with `select_best_price_candidates` first.
    """
    candidates = candidates.withColumn("is_stored", F.lit(False))
    existing = stored.join(bounds, "schemecode").filter(
        "nav_date BETWEEN from_date AND coalesce(next_date, nav_date)"
    )
    existing = existing.withColumns(
        {"overrides": F.lit(False), "is_stored": F.lit(True)}
    )
    combined = candidates.unionByName(
        existing.select(*candidates.columns, "previous_nav"), allowMissingColumns=True
    )

    precedence_window = scheme_window(
        ["nav_date", "overrides", *PRICE_CANDIDATE_COLUMNS, "is_stored"]
    )
    full_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "following_date": F.lead("nav_date").over(precedence_window),
        "first_stored": F.first(
            F.when(F.col("is_stored"), F.struct("previous_nav")), True
        ).over(full_window),
    }
    deduped = (
        deal(combined, row_count, "schemecode")
        .withColumns(window_cols)
        .filter("following_date IS DISTINCT FROM nav_date")
        .withColumnRenamed("previous_nav", "was_previous")
        .join(bounds, "schemecode")
    )
    preceding = scheme_window().rowsBetween(Window.unboundedPreceding, -1)
    seed_nav = F.when(F.col("first_stored").isNull(), F.col("last_nav")).otherwise(
        F.col("first_stored.previous_nav")
    )
    lagged = deduped.withColumn(
        "previous_nav",
        F.coalesce(F.last("nav", ignorenulls=True).over(preceding), seed_nav),
    )
    return lagged.select(
        *PRICE_KEY,
        *PRICE_CANDIDATE_COLUMNS,
        "previous_nav",
        simple_return("nav", "previous_nav").alias("daily_return"),
        F.col("nav").isNull().alias("is_deleted"),
        F.expr("NOT is_stored OR previous_nav IS DISTINCT FROM was_previous").alias(
            "is_changed"
        ),
        F.expr("following_date IS NULL AND next_date IS NULL").alias("is_last"),
    ).filter("is_changed OR is_last")
