"""Analyses of the scheme catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.data import FundData
from feeworth.operators import twins, universe
from feeworth.operators.prices import pack_prices_by_week, explode_weeks


def universe_filter_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the listings remaining after each universe filter, to show which rule removes the most."""
    return universe.selection_funnel(FundData(spark, input_dir).read("scheme_catalog"))


def classify_catalog_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing with its base name, fund house and reason for inclusion in or exclusion from the universe."""
    return universe.classify_listings(FundData(spark, input_dir).read("scheme_catalog"))


def fund_house_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each fund house's schemes and funds in the universe, and their price history coverage."""
    data = FundData(spark, input_dir)
    feed = data.read("nav_feed")
    return universe.fund_house_totals(
        data.universe(),
        explode_weeks(pack_prices_by_week(feed, row_count=feed.count())),
    )


def pair_direct_regular_plans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each regular plan with the same fund's direct plan, which holds the same assets at a lower fee."""
    return FundData(spark, input_dir).pairs()


def match_unpaired_plans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest direct plans for regular plans left unpaired by a typo of up to two characters."""
    plans = universe.select_growth_plans(
        FundData(spark, input_dir).read("scheme_catalog")
    )
    return twins.suggest_plan_pairs(plans.filter(~F.col("is_paired")))


def fund_lineage_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the scheme codes that belong to one fund across its plans, renames and acquisitions."""
    return twins.resolve_scheme_lineages(
        FundData(spark, input_dir).read("scheme_catalog")
    )
