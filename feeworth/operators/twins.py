"""Links schemes of the same fund: regular/direct plan pairs, fuzzy name matches and lineage groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeworth.functions.names import base_fund_name, fund_house, is_direct_plan
from feeworth.operators.balance import salted_join
from feeworth.operators.components import connected_components
from feeworth.operators.prices import explode_weeks
from feeworth.operators.similarity import find_nearest_targets
from feeworth.session import materialize

MAX_SPELLING_EDITS = 2


def pair_plans(universe: DataFrame) -> DataFrame:
    """Pair each regular scheme with its fund's lowest-coded direct scheme, if the fund has one."""
    is_direct = is_direct_plan("schemename")
    regular = universe.filter(~is_direct).select(
        F.col("schemecode").alias("regular_code"), "base_fund_name"
    )
    direct = (
        universe.filter(is_direct)
        .groupBy("base_fund_name")
        .agg(
            F.min("schemecode").alias("direct_code"),
            F.count("*").alias("direct_candidates"),
        )
    )
    pairs = salted_join(regular, direct, "base_fund_name", spread_by="regular_code")
    return pairs.select(
        "regular_code", "direct_code", "base_fund_name", "direct_candidates"
    )


def fund_members(pairs: DataFrame) -> DataFrame:
    """Return every paired scheme, regular or direct, with the `direct_code` of its fund."""
    plan_codes = F.explode(F.array("regular_code", "direct_code"))
    return pairs.select(plan_codes.alias("schemecode"), "direct_code").distinct()


def join_pair_prices_by_week(member_weeks: DataFrame) -> DataFrame:
    """Return one row per pair and week with both plans' prices.

    The input is the output of `pack_prices_by_week` joined with `fund_members`. The week is part of
    the join key, which reduces skew when a direct plan is paired with many regular plans.
    """
    weekly_prices = materialize(
        member_weeks.select("schemecode", "direct_code", "week", "nav")
    )
    is_direct = F.col("schemecode") == F.col("direct_code")
    regular = weekly_prices.filter(~is_direct).select(
        F.col("schemecode").alias("regular_code"),
        "direct_code",
        "week",
        F.col("nav").alias("regular_nav"),
    )
    direct = weekly_prices.filter(is_direct).select(
        "direct_code", "week", F.col("nav").alias("direct_nav")
    )
    return regular.join(direct, ["direct_code", "week"])


def shared_days(pair_weeks: DataFrame) -> DataFrame:
    """Explode `join_pair_prices_by_week` output to one row per pair and date on which both plans have a price."""
    return explode_weeks(pair_weeks, ["regular_nav", "direct_nav"]).dropna(
        subset="direct_nav"
    )


def suggest_plan_pairs(
    unpaired: DataFrame, max_edits: int = MAX_SPELLING_EDITS
) -> DataFrame:
    """Fuzzy-match each unpaired regular plan to its fund house's unpaired direct plan with the nearest base name."""
    plan_names = materialize(
        unpaired.select(
            F.col("schemecode").alias("id"),
            F.lower(fund_house("schemename")).alias("block"),
            F.col("base_fund_name").alias("text"),
            is_direct_plan("schemename").alias("is_direct"),
        )
    )
    return find_nearest_targets(
        plan_names.filter(~F.col("is_direct")),
        plan_names.filter("is_direct"),
        max_edits,
    ).select(
        F.col("probe_id").alias("regular_code"),
        F.col("target_id").alias("direct_code"),
        "edit_distance",
        F.col("probe_text").alias("regular_base"),
        F.col("target_text").alias("direct_base"),
    )


def resolve_scheme_lineages(catalog: DataFrame) -> DataFrame:
    """Group scheme codes that are transitively connected by a shared base name or ISIN.

    `lineage_id` is the group's lowest code. Schemes that share a match key are linked only to the
    lowest code among them, which connects them all with one edge per scheme.
    """
    listings = catalog.filter(F.col("schemecode").isNotNull())
    match_keys = F.create_map(
        F.lit("name:"), base_fund_name("schemename"), F.lit("isin:"), "isin"
    )
    scheme_keys = materialize(
        listings.select("schemecode", F.explode(match_keys))
        .filter(F.col("value") != "")
        .select(F.col("schemecode").alias("a"), F.concat("key", "value").alias("clue"))
        .distinct()
    )
    edges = salted_join(
        scheme_keys,
        scheme_keys.groupBy("clue").agg(F.min("a").alias("b")),
        "clue",
        spread_by="a",
    )

    components = connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "schemecode"
    )
    component_stats = components.groupBy("component").agg(
        F.min("schemecode").alias("lowest"), F.count("*").alias("codes")
    )
    lineages = salted_join(
        components, component_stats, "component", spread_by="schemecode"
    )
    return (
        listings.select("schemecode")
        .distinct()
        .join(lineages, "schemecode", "left")
        .select(
            "schemecode",
            F.coalesce("lowest", "schemecode").alias("lineage_id"),
            F.coalesce("codes", F.lit(1)).alias("group_size"),
        )
    )
