"""Selects the fund universe: equity growth plans whose fund has at least two such plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.functions.names import base_fund_name, contains_any, fund_house
from feeworth.session import materialize, observe_metrics

LISTING_ORDER = ("listing_no",)


@dataclass(frozen=True)
class UniverseRules:
    """Keywords matched as plain substrings of the lowercased scheme name."""

    # A name must contain one of these to count as an equity fund.
    equity: tuple[str, ...] = (
        "equity",
        "flexi cap",
        "mid cap",
        "small cap",
        "large cap",
        "multi cap",
        "contra",
        "focused",
        "value",
    )
    # Passive, hybrid and specialized categories to exclude.
    excluded: tuple[str, ...] = (
        "etf",
        "index",
        "gold",
        "liquid",
        "debt",
        "fof",
        "fund of fund",
        "hybrid",
        "balanced",
        "income",
        "sectoral",
        "thematic",
    )
    # Growth plans reinvest, so their NAV reflects the total return; payout plans distribute part of it.
    growth: tuple[str, ...] = ("growth",)
    payout: tuple[str, ...] = ("idcw", "dividend", "payout", "bonus")


DEFAULT_RULES = UniverseRules()

# Maps each funnel stage to the verdicts of the listings it filters out.
FUNNEL_STAGES = {
    "listed": [],
    "equity": ["incomplete", "not_equity"],
    "category": ["excluded_category"],
    "growth": ["not_growth"],
    "no_payout": ["payout_plan"],
    "distinct": ["repeated_code"],
    "paired": ["unpaired"],
}


def rejection_reason(rules: UniverseRules = DEFAULT_RULES) -> Column:
    """Return the reason a listing fails the row-level rules, or null if it is an equity growth plan."""
    name = F.lower("schemename")
    return (
        F.when(name.isNull() | F.col("schemecode").isNull(), "incomplete")
        .when(~contains_any(name, rules.equity), "not_equity")
        .when(contains_any(name, rules.excluded), "excluded_category")
        .when(~contains_any(name, rules.growth), "not_growth")
        .when(contains_any(name, rules.payout), "payout_plan")
    )


def deduplicate_listings(
    listings: DataFrame, order: Sequence[str] = LISTING_ORDER
) -> DataFrame:
    """Keep the first listing per scheme code. Uses an aggregate so duplicates are combined before the shuffle."""
    details = F.struct(*listings.drop("schemecode").columns)
    return (
        listings.filter(F.col("schemecode").isNotNull())
        .groupBy("schemecode")
        .agg(F.min_by(details, F.struct(*order)).alias("first"))
        .select("schemecode", "first.*")
    )


def select_growth_plans(
    catalog: DataFrame,
    order: Sequence[str] = LISTING_ORDER,
    rules: UniverseRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one listing per equity growth scheme, with its `base_fund_name` and an `is_paired` flag.

    Schemes with a unique base name are joined back on scheme code, so a base name shared by many
    schemes does not skew the join.
    """
    return _with_paired_flag(catalog.filter(rejection_reason(rules).isNull()), order)


def _with_paired_flag(candidates: DataFrame, order: Sequence[str]) -> DataFrame:
    plans = deduplicate_listings(candidates, order).withColumn(
        "base_fund_name", base_fund_name("schemename")
    )
    funds = plans.groupBy("base_fund_name").agg(
        F.count("*").alias("plans"), F.min("schemecode").alias("schemecode")
    )
    unpaired = funds.filter(F.col("plans") == 1).select(
        "schemecode", F.lit(False).alias("is_paired")
    )
    return plans.join(unpaired, "schemecode", "left").fillna({"is_paired": True})


def select_universe(
    catalog: DataFrame,
    order: Sequence[str] = LISTING_ORDER,
    rules: UniverseRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the equity growth schemes that share their base name with at least one other."""
    return _select_paired_plans(select_growth_plans(catalog, order, rules))


def write_universe_with_funnel(
    catalog: DataFrame,
    write: Callable[[DataFrame], DataFrame],
    rules: UniverseRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Pass the universe to `write` and return its result with the `selection_funnel`, built from observed metrics."""
    *row_level_reasons, _, _ = sum(FUNNEL_STAGES.values(), [])
    rejection_metrics = {
        reason: F.count_if(F.col("fault") == reason) for reason in row_level_reasons
    }
    listings, listing_observation = observe_metrics(
        catalog.withColumn("fault", rejection_reason(rules)),
        listed=F.count("*"),
        **rejection_metrics,
    )
    candidates = materialize(listings.filter("fault IS NULL").drop("fault"))
    pairing_metrics = {
        "kept": F.count_if("is_paired"),
        "unpaired": F.count_if(~F.col("is_paired")),
    }
    plans, pairing_observation = observe_metrics(
        _with_paired_flag(candidates, LISTING_ORDER), **pairing_metrics
    )
    written = write(_select_paired_plans(plans))

    counts = listing_observation.get | pairing_observation.get
    listing_count = counts.pop("listed")
    counts["repeated_code"] = listing_count - sum(counts.values())
    stages = _funnel_stages(
        F.lit(listing_count),
        lambda verdicts: F.lit(sum(counts[verdict] for verdict in verdicts)),
    )
    return written, catalog.sparkSession.range(1, numPartitions=1).select(
        F.inline(stages)
    )


def _select_paired_plans(plans: DataFrame) -> DataFrame:
    lowercase_name = F.lower("schemename").alias("scheme_lower")
    return plans.filter("is_paired").select(
        "schemecode", "schemename", "isin", lowercase_name, "base_fund_name"
    )


def classify_listings(
    catalog: DataFrame, rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Return every listing with its base name, fund house and universe selection `verdict`."""
    paired_flags = select_growth_plans(catalog, rules=rules).select(
        "listing_no", "is_paired"
    )
    pairing_status = (
        F.when(F.col("is_paired"), "kept")
        .when(~F.col("is_paired"), "unpaired")
        .otherwise("repeated_code")
    )
    return catalog.join(paired_flags, "listing_no", "left").select(
        "listing_no",
        "schemecode",
        base_fund_name("schemename").alias("base_fund_name"),
        fund_house("schemename").alias("fund_house"),
        F.coalesce(rejection_reason(rules), pairing_status).alias("verdict"),
    )


def selection_funnel(
    catalog: DataFrame, rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Count the listings remaining and removed at each selection stage. Always returns one row per stage."""
    stages = _funnel_stages(
        F.count("*"), lambda verdicts: F.count_if(F.col("verdict").isin(verdicts))
    )
    return (
        classify_listings(catalog, rules)
        .agg(stages.alias("stages"))
        .select(F.inline("stages"))
    )


def _funnel_stages(
    listing_count: Column, count_verdicts: Callable[[list[str]], Column]
) -> Column:
    cumulative_verdicts, stages = [], []
    for stage_no, (stage, stage_verdicts) in enumerate(FUNNEL_STAGES.items()):
        cumulative_verdicts = cumulative_verdicts + stage_verdicts
        stages.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                (listing_count - count_verdicts(cumulative_verdicts))
                .cast("bigint")
                .alias("rows_left"),
                count_verdicts(stage_verdicts).cast("bigint").alias("rows_removed"),
            )
        )
    return F.array(*stages)


def fund_house_totals(universe: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate scheme counts, fund counts and price history coverage per fund house."""
    price_stats = prices.groupBy("schemecode").agg(
        F.count("*").alias("price_rows"),
        F.min("nav_date").alias("first_date"),
        F.max("nav_date").alias("last_date"),
    )
    return (
        universe.join(price_stats, "schemecode", "left")
        .groupBy(fund_house("schemename").alias("fund_house"))
        .agg(
            F.count("*").alias("schemes"),
            F.count_distinct("base_fund_name").alias("funds"),
            F.count("price_rows").alias("priced_schemes"),
            F.coalesce(F.sum("price_rows"), F.lit(0)).alias("price_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def universe_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two universes, classifying each scheme as "added", "removed", "renamed" or "unchanged"."""

    def prefix_columns(universe: DataFrame, prefix: str) -> DataFrame:
        return universe.select("schemecode", "schemename", "base_fund_name").toDF(
            "schemecode", f"{prefix}_name", f"{prefix}_base"
        )

    old_name = F.col("old_name")
    new_name = F.col("new_name")
    change_type = (
        F.when(old_name.isNull(), "added")
        .when(new_name.isNull(), "removed")
        .when(old_name != new_name, "renamed")
        .otherwise("unchanged")
    )
    joined = prefix_columns(old, "old").join(
        prefix_columns(new, "new"), "schemecode", "full"
    )
    base_name = F.coalesce("new_base", "old_base")
    return joined.select(
        "schemecode",
        change_type.alias("change_type"),
        old_name,
        new_name,
        base_name.alias("base_fund_name"),
    )


def upsert_schemes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming names and ISINs into the stored schemes, and report each row's `change_type`.

    Both inputs must have one row per scheme code. A null never overwrites a stored value, and a
    scheme missing from `incoming` is kept and marked "absent".
    """

    def nest_attributes(schemes: DataFrame, alias: str) -> DataFrame:
        return schemes.select("schemecode", F.struct("schemename", "isin").alias(alias))

    name, isin = (
        F.coalesce(f"incoming.{field}", f"stored.{field}")
        for field in ("schemename", "isin")
    )
    is_renamed = ~name.eqNullSafe(F.col("stored.schemename"))
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("incoming").isNull(), "absent")
        .when(is_renamed | ~isin.eqNullSafe(F.col("stored.isin")), "updated")
        .otherwise("unchanged")
    )
    joined = nest_attributes(stored, "stored").join(
        nest_attributes(incoming, "incoming"), "schemecode", "full"
    )
    return joined.select(
        "schemecode",
        name.alias("schemename"),
        isin.alias("isin"),
        change_type.alias("change_type"),
        F.when(is_renamed, F.col("stored.schemename")).alias("previous_name"),
    )
