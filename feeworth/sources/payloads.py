"""Parse fetched price histories: one JSON document per request, with a `data` array of dates and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.functions.parsing import parse_decimal, parse_json, parse_price_date
from feeworth.operators.balance import with_pushdown_barrier
from feeworth.session import materialize

HTTP_OK = 200
ENTRIES_SCHEMA = "ARRAY<STRUCT<date: STRING, nav: STRING>>"

_NUMERIC_FIELD_PATTERN = r'("(?:date|nav)"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])'


def quote_numeric_fields(payloads: DataFrame) -> DataFrame:
    """Quote dates and prices encoded as JSON numbers to preserve their digits; otherwise 1.50 would become 1.5."""
    return payloads.withColumn(
        "payload", F.regexp_replace("payload", _NUMERIC_FIELD_PATTERN, '$1"$2"')
    )


def validate_fetches(payloads: DataFrame) -> DataFrame:
    """Add each fetch's raw `entries` and a `verdict`.

    The verdict is "failed" (bad status), "malformed" (not a JSON object), "no_data" (no `data`
    array), "empty" or "usable". Each fetch is validated independently.
    """
    succeeded = F.col("status_code").eqNullSafe(HTTP_OK)
    parsed = with_pushdown_barrier(
        payloads, document=F.when(succeeded, _parse_payload())
    )
    entries = F.col("document.data")
    verdict = (
        F.when(~succeeded, "failed")
        .when(F.col("document").isNull(), "malformed")
        .when(entries.isNull(), "no_data")
        .when(F.size(entries) == 0, "empty")
        .otherwise("usable")
    )
    return parsed.withColumns({"entries": entries, "verdict": verdict}).drop("document")


def _parse_payload() -> Column:
    """Parse the payload, falling back to the slower VARIANT parse only if `data` is not an array of objects."""
    untyped = parse_json("payload", "STRUCT<data: VARIANT>")
    return F.coalesce(
        parse_json("payload", f"STRUCT<data: {ENTRIES_SCHEMA}>"),
        untyped.try_cast(f"STRUCT<data: {ENTRIES_SCHEMA}>"),
    )


def is_usable() -> Column:
    """Return a predicate for fetches that have entries. Requires the `verdict` column from `validate_fetches`."""
    return F.col("verdict") == "usable"


def get_latest_usable_fetches(fetches: DataFrame) -> DataFrame:
    """Return the usable fetch with the highest `fetch_id` for each scheme, given validated fetches.

    Partial aggregation drops older fetches before the shuffle, so frequently fetched schemes do not cause skew.
    """
    return (
        fetches.filter(is_usable())
        .groupBy("schemecode")
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            F.max_by("entries", "fetch_id").alias("entries"),
        )
    )


def flatten_entries(fetches: DataFrame) -> DataFrame:
    """Return one row per entry with raw and typed values. `reason` says what failed to parse, or is null if valid."""
    entries = (
        fetches.select("*", F.posexplode("entries").alias("entry_no", "entry"))
        .withColumns({"raw_date": F.col("entry.date"), "raw_nav": F.col("entry.nav")})
        .drop("entries", "entry")
    )
    parsed = with_pushdown_barrier(
        entries, nav_date=parse_price_date("raw_date"), nav=parse_decimal("raw_nav")
    )
    bad_date = F.col("nav_date").isNull()
    bad_nav = F.col("nav").isNull()
    reason = (
        F.when(bad_date & bad_nav, "both")
        .when(bad_date, "bad_date")
        .when(bad_nav, "bad_nav")
    )
    return parsed.withColumn("reason", reason)


def good_entries(fetches: DataFrame) -> DataFrame:
    """Return the entries whose date and price both parse. Duplicate dates and non-positive prices are kept."""
    return (
        flatten_entries(fetches)
        .filter(F.col("reason").isNull())
        .drop("raw_date", "raw_nav", "reason")
    )


def build_price_array() -> Column:
    """Build a sorted array of the valid entries as `(nav_date, entry_no, nav)`, keeping each history in one row."""

    def parse_entry(entry: Column, entry_no: Column) -> Column:
        date = parse_price_date(entry["date"])
        nav = parse_decimal(entry["nav"])
        return F.struct(
            date.alias("nav_date"), entry_no.alias("entry_no"), nav.alias("nav")
        )

    parsed = F.transform("entries", parse_entry)
    return F.sort_array(
        F.filter(
            parsed,
            lambda price: price["nav_date"].isNotNull() & price["nav"].isNotNull(),
        )
    )


def build_fetch_audit(payloads: DataFrame) -> DataFrame:
    """Return one row per fetch with its verdict, entry counts, and whether it is the scheme's latest usable fetch."""
    entries = F.when(is_usable(), F.col("entries")).otherwise(F.array())
    dates = F.transform(
        entries,
        lambda entry: F.when(
            parse_decimal(entry["nav"]).isNotNull(), parse_price_date(entry["date"])
        ),
    )
    fetch_stats = materialize(
        with_pushdown_barrier(
            validate_fetches(payloads), good_dates=F.array_compact(dates)
        ).select(
            "fetch_id",
            "schemecode",
            "verdict",
            F.size(entries).cast("bigint").alias("entries"),
            F.size("good_dates").cast("bigint").alias("good_entries"),
            F.size(F.array_distinct("good_dates"))
            .cast("bigint")
            .alias("distinct_dates"),
        )
    )
    latest_fetches = (
        fetch_stats.filter(is_usable())
        .groupBy("schemecode")
        .agg(F.max("fetch_id").alias("fetch_id"))
    )
    current_flags = latest_fetches.select("fetch_id", F.lit(True).alias("is_current"))
    return fetch_stats.join(current_flags, "fetch_id", "left").fillna(
        {"is_current": False}
    )
