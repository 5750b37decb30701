"""Data quality checks for prices and index files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeworth.data import FundData
from feeworth.operators import quality, sketches
from feeworth.operators.prices import point_in_time_quarter_ends
from feeworth.sources import payloads
from feeworth.sources.index_csv import inspect_files


def nav_feed_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the redelivered, invalid, superseded and restated NAV feed records per scheme."""
    return quality.feed_quality_counts(FundData(spark, input_dir).read("nav_feed"))


def missing_price_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find consecutive trading days without a price. Windows are row-based, so gaps extend their time span."""
    data = FundData(spark, input_dir)
    return quality.find_price_gaps(data.prices(), data.trading_days())


def suspect_price_moves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find prices that are non-positive, move by more than 20%, or repeat five or more times."""
    return quality.find_suspect_prices(FundData(spark, input_dir).returns())


def benchmark_join_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the prices dropped and the returns misaligned by the benchmark join, per scheme."""
    data = FundData(spark, input_dir)
    return quality.calendar_coverage(data.prices(), data.trading_days())


def point_in_time_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each quarter's last price with the one known at quarter end, to detect look-ahead bias."""
    return point_in_time_quarter_ends(FundData(spark, input_dir).read("nav_feed"))


def reconcile_nav_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the daily feed with the latest fetched history, reporting missing days and mismatches per scheme."""
    data = FundData(spark, input_dir)
    fetched_navs = payloads.good_entries(
        payloads.get_latest_usable_fetches(
            payloads.validate_fetches(data.read("nav_payloads"))
        )
    )
    return quality.reconcile_sources(data.read("nav_feed"), fetched_navs)


def validate_index_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each index file's detected date and close columns, and whether it can be loaded."""
    inspected_files = inspect_files(FundData(spark, input_dir).read("index_files"))
    return inspected_files.select(
        "file_id", "verdict", "date_header", "close_header", "data_lines"
    )


def approx_return_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate the tail quantiles and median of daily returns across all schemes, per quarter."""
    return sketches.return_quantiles(FundData(spark, input_dir).returns())


def approx_distinct_schemes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate the distinct count of priced schemes per quarter, per year and overall."""
    return sketches.priced_schemes(FundData(spark, input_dir).read("nav_feed"))
