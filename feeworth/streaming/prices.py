"""Streaming jobs that consume the daily price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth import schemas
from feeworth.functions.periods import quarter_label, quarter_start
from feeworth.jobs.scoring import load_stored_model
from feeworth.ml.explain import probability
from feeworth.ml.trees import log_odds, model_digest
from feeworth.operators.balance import broadcast_if_small
from feeworth.operators.features import build_panel, current_risk
from feeworth.operators.prices import (
    WEEK_START_EXPR,
    scheme_window,
    closing_record,
    is_valid_record,
    latest_prices,
    pack_prices_by_week,
    explode_weeks,
    with_daily_return,
)
from feeworth.operators.quality import daily_late_record_counts, delivery_delays
from feeworth.operators.snapshots import model_dataset
from feeworth.operators.tails import TAIL_SCHEMA, update_tail_state
from feeworth.operators.twins import fund_members, join_pair_prices_by_week, shared_days
from feeworth.session import materialize
from feeworth.sources.partitioned import (
    PARTITION_BY_SCHEME,
    Batch,
    Layout,
    month_partition_expr,
)
from feeworth.sources.tables import cast_to_schema, empty_dataframe
from feeworth.streaming.runner import (
    SideInput,
    read_input_stream,
    process_backlog,
    write_streaming_aggregate,
)
from feeworth.workspace import Workspace

CURRENT_RISK_TABLE = Layout(
    "current_risk",
    "schemecode BIGINT, nav_date DATE, nav DOUBLE, mean_return DOUBLE, volatility DOUBLE, sharpe DOUBLE, "
    "recent ARRAY<STRUCT<nav_date: DATE, record_id: BIGINT, nav: DOUBLE>>",
    ["schemecode"],
    PARTITION_BY_SCHEME,
)
PRICE_RATIOS_TABLE = Layout(
    "price_ratios",
    "regular_code BIGINT, nav_date DATE, direct_code BIGINT, regular_nav DOUBLE, direct_nav DOUBLE, price_ratio DOUBLE",
    ["regular_code", "nav_date"],
    month_partition_expr("nav_date"),
)
MEMBER_WEEKS_TABLE = Layout(
    "twin_prices",
    "schemecode BIGINT, direct_code BIGINT, week DATE, record_id ARRAY<BIGINT>, nav ARRAY<DOUBLE>",
    ["schemecode", "week"],
    month_partition_expr("week"),
)
FUND_MEMBERS_TABLE = Layout("fund_members", "schemecode BIGINT, direct_code BIGINT")
CURRENT_SCORES_TABLE = Layout(
    "current_scores",
    "schemecode BIGINT, "
    f"latest STRUCT<quarter: STRING, nav_date: DATE, net_alpha: DOUBLE, prediction_prob: DOUBLE>, {TAIL_SCHEMA}",
    ["schemecode"],
    PARTITION_BY_SCHEME,
)
SCORED_PRICES_TABLE = Layout("scored_prices", schemas.PRICES_SCHEMA, ["schemecode"])
# One digest per trading day, covering the benchmark row and the model used to compute the stored scores.
SCORE_BASIS_TABLE = Layout("score_basis", "trade_date DATE, digest BIGINT")
RECORD_DELAYS_TABLE = Layout(
    "seen_records",
    "record_id BIGINT, publish_day DATE, delay_days INT",
    ["publish_day"],
    month_partition_expr("publish_day"),
)
FEED_LATENESS_TABLE = Layout(
    "feed_lateness",
    "publish_day DATE, records BIGINT, unusable_records BIGINT, late_records BIGINT, max_delay_days INT",
    ["publish_day"],
    "year(publish_day)",
)


def stream_quarter_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each scheme's quarterly closing price. The state store holds one record per output row."""
    workspace = Workspace(spark, input_dir, output_dir)
    closing_prices_df = (
        read_input_stream(workspace, "nav_feed")
        .filter(is_valid_record())
        .groupBy("schemecode", quarter_start("nav_date").alias("quarter_start"))
        .agg(closing_record().alias("closing"))
        .select(
            "schemecode", quarter_label("quarter_start").alias("quarter"), "closing.*"
        )
    )
    return write_streaming_aggregate(
        workspace, "quarter_snapshots", closing_prices_df, key=["schemecode", "quarter"]
    )


def stream_rolling_risk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each scheme's mean return, volatility and Sharpe ratio over its last 252 prices.

    Each scheme's row stores the prices in its rolling window, so a batch never reads older history.
    """
    workspace = Workspace(spark, input_dir, output_dir)

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.upsert(
            CURRENT_RISK_TABLE,
            materialize(
                current_risk(latest_prices(batch_df), batch.read(CURRENT_RISK_TABLE))
            ),
        )

    snapshot = process_backlog(
        workspace,
        CURRENT_RISK_TABLE.name,
        read_input_stream(workspace, "nav_feed"),
        apply_batch,
    )
    return snapshot.read(CURRENT_RISK_TABLE).drop("recent")


def stream_plan_price_ratio(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally join each regular plan's daily price to its direct plan's, however far apart the two arrive.

    Prices are buffered in a table instead of join state, and each batch recomputes only the affected weeks.
    If the catalogue has changed since the last run, funds whose plans changed are recomputed from
    that table and the files still in the feed.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    members_df = broadcast_if_small(fund_members(workspace.pairs()))

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_keys_df = (
            batch_df.filter(is_valid_record())
            .selectExpr("schemecode", f"{WEEK_START_EXPR} AS week")
            .distinct()
        )
        affected_keys_df = materialize(
            batch_keys_df.join(members_df, "schemecode").select("direct_code", "week")
        )
        buffered_df = explode_weeks(
            batch.matching(MEMBER_WEEKS_TABLE, affected_keys_df).drop("direct_code")
        )
        weeks_df = materialize(
            pack_prices_by_week(
                buffered_df.union(batch_df.select(buffered_df.columns))
            ).join(members_df, "schemecode")
        )
        batch.upsert(MEMBER_WEEKS_TABLE, weeks_df)
        batch.upsert(PRICE_RATIOS_TABLE, materialize(_compute_price_ratios(weeks_df)))

    def recompute_changed_funds(changed_plans_df: DataFrame, batch: Batch) -> None:
        changed_funds_df = broadcast_if_small(
            changed_plans_df.select("direct_code").distinct()
        )
        plans_df = broadcast_if_small(
            members_df.join(changed_funds_df, "direct_code", "left_semi")
        )
        all_weeks_df = (
            batch.read(MEMBER_WEEKS_TABLE)
            .drop("direct_code")
            .unionByName(pack_prices_by_week(workspace.read("nav_feed")))
        )
        weeks_df = materialize(
            pack_prices_by_week(
                explode_weeks(all_weeks_df.join(plans_df, "schemecode")),
                keep=["direct_code"],
            )
        )
        for table, rows in (
            (MEMBER_WEEKS_TABLE, weeks_df),
            (PRICE_RATIOS_TABLE, _compute_price_ratios(weeks_df)),
        ):
            unchanged_df = batch.read(table).join(
                changed_funds_df, "direct_code", "left_anti"
            )
            batch.replace(
                table, unchanged_df.unionByName(cast_to_schema(rows, table.schema))
            )

    feed_df = read_input_stream(workspace, "nav_feed")
    side_input = SideInput(FUND_MEMBERS_TABLE, members_df, recompute_changed_funds)
    return process_backlog(
        workspace, PRICE_RATIOS_TABLE.name, feed_df, apply_batch, side=side_input
    ).read(PRICE_RATIOS_TABLE)


def stream_fund_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each scheme's latest probability of justifying its commission.

    Each scheme's row stores the trailing prices used for its score, so a daily batch reads no history.
    Older prices are read only when a correction leaves that tail without a valid quarter. A scheme
    with no valid quarter at all has no score.

    Trading days appended to the benchmark since the last run are backfilled from the stored tails.
    A model change or a benchmark correction rescores every scheme from the stored prices.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    trees = load_stored_model(workspace, model_dir)
    score = probability(log_odds(trees)).alias("prediction_prob")
    benchmark_df = materialize(workspace.benchmark())

    def score_latest_quarter(prices_df: DataFrame) -> DataFrame:
        return (
            model_dataset(build_panel(with_daily_return(prices_df), benchmark_df))
            .withColumn("is_latest", F.lead("nav_date").over(scheme_window()).isNull())
            .filter("is_latest")
            .select(
                "schemecode",
                F.struct("quarter", "nav_date", "net_alpha", score).alias("latest"),
            )
        )

    def update_scores(state_df: DataFrame, prices_df: DataFrame, batch: Batch) -> None:
        def read_history(schemes_df: DataFrame) -> DataFrame:
            in_range = F.col("schemecode").between(
                *schemes_df.agg(F.min("schemecode"), F.max("schemecode")).first()
            )
            return latest_prices(
                batch.read(SCORED_PRICES_TABLE).filter(in_range),
                broadcast_if_small(schemes_df),
            )

        batch.upsert(
            CURRENT_SCORES_TABLE,
            materialize(
                update_tail_state(
                    prices_df,
                    state_df,
                    benchmark_df,
                    score_latest_quarter,
                    read_history,
                )
            ),
        )

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df = batch_df.filter(is_valid_record())
        update_scores(
            batch.read(CURRENT_SCORES_TABLE),
            batch.append(SCORED_PRICES_TABLE, valid_df, valid_df.count()),
            batch,
        )

    def rescore(changed_days_df: DataFrame, batch: Batch) -> None:
        first_changed_date = changed_days_df.agg(F.min("trade_date")).first()[0]
        if (
            batch.read(SCORE_BASIS_TABLE)
            .filter(F.col("trade_date") >= first_changed_date)
            .isEmpty()
        ):
            recent_prices_df = batch.read(CURRENT_SCORES_TABLE).select(
                "schemecode", F.inline("recent")
            )
            update_scores(
                batch.read(CURRENT_SCORES_TABLE),
                recent_prices_df.filter(F.col("nav_date") >= first_changed_date),
                batch,
            )
        else:
            update_scores(
                empty_dataframe(spark, CURRENT_SCORES_TABLE.schema),
                batch.read(SCORED_PRICES_TABLE),
                batch,
            )

    digests_df = benchmark_df.select(
        "trade_date",
        F.xxhash64(F.lit(model_digest(trees)), *benchmark_df.columns).alias("digest"),
    )
    feed_df = read_input_stream(workspace, "nav_feed")
    side_input = SideInput(SCORE_BASIS_TABLE, digests_df, rescore)
    snapshot = process_backlog(
        workspace, CURRENT_SCORES_TABLE.name, feed_df, apply_batch, side=side_input
    )
    return (
        snapshot.read(CURRENT_SCORES_TABLE)
        .filter("latest IS NOT NULL")
        .select("schemecode", "latest.*")
    )


def stream_feed_lateness(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feed's total, unusable and late record counts per publication day.

    A redelivered record keeps its original publication day, so only the days in a batch are
    reaggregated, from a table of previously seen records. Streaming state does not grow with the feed.
    """
    workspace = Workspace(spark, input_dir, output_dir)

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        appended_df = batch.append(
            RECORD_DELAYS_TABLE, delivery_delays(batch_df), batch_df.count()
        )
        delays_df, row_count = _read_matching_days(
            appended_df, "publish_day", batch, RECORD_DELAYS_TABLE
        )
        batch.upsert(
            FEED_LATENESS_TABLE,
            materialize(daily_late_record_counts(delays_df, row_count=row_count)),
        )

    return process_backlog(
        workspace,
        FEED_LATENESS_TABLE.name,
        read_input_stream(workspace, "nav_feed"),
        apply_batch,
    ).read(FEED_LATENESS_TABLE)


def _compute_price_ratios(weeks_df: DataFrame) -> DataFrame:
    return shared_days(join_pair_prices_by_week(weeks_df)).withColumn(
        "price_ratio", F.try_divide("direct_nav", "regular_nav")
    )


def _read_matching_days(
    rows: DataFrame, date_col: str, batch: Batch, table: Layout
) -> tuple[DataFrame, int]:
    """Return the table's rows for the dates in `rows`, and the row count of their month partitions. Other partitions are pruned."""
    months, epoch_days = rows.agg(
        F.collect_set(F.expr(table.partition)), F.collect_set(F.unix_date(date_col))
    ).first()
    dates_sql = ", ".join(
        f"date_from_unix_date({epoch_day})" for epoch_day in epoch_days
    )
    stored_df, row_count = batch.read_in_waves(table, months)
    return stored_df.filter(f"{date_col} IN ({dates_sql or 'NULL'})"), row_count
