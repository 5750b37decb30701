"""Sensitivity analysis: rerun the study under alternative assumptions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.assumptions import AssumptionOverrides
from feeworth.errors import InputError
from feeworth.functions.periods import label_start
from feeworth.jobs.scoring import load_stored_model
from feeworth.ml.explain import with_scores
from feeworth.ml.trees import Tree
from feeworth.operators.backtests import (
    RETURN_SCALES,
    TRAILING_RETURN,
    strategy_holdings,
)
from feeworth.operators.balance import partition_count_for_rows
from feeworth.operators.features import build_panel
from feeworth.operators.portfolios import deposit_outcomes, period_returns
from feeworth.operators.prices import PRICE_KEY, latest_prices, with_daily_return
from feeworth.schemas import LABEL
from feeworth.session import materialize, run_concurrently
from feeworth.workspace import Workspace

SCENARIOS = {
    "default": {},
    "short": {
        "window": 126,
        "risk_free_rate": 0.04,
        "expense_gap": 0.005,
        "require_future": True,
        "deposit": 30_000.0,
        "top_percent": 20.0,
    },
    "long": {
        "window": 504,
        "risk_free_rate": 0.07,
        "expense_gap": 0.015,
        "require_future": True,
        "deposit": 6_000.0,
        "top_percent": 5.0,
    },
}


def run_study_scenarios(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scenarios: Mapping[str, AssumptionOverrides] = SCENARIOS,
    model_dir: str | None = None,
) -> DataFrame:
    """Build, score and backtest the dataset under each named set of assumptions, and return the combined results.

    Each scenario's dataset and result are overwritten under `scenarios/<name>/`, with its settings in every row.
    """
    if not (
        scenarios
        and isinstance(scenarios, Mapping)
        and all(re.fullmatch(r"\w[\w .-]*", name) for name in scenarios)
    ):
        raise InputError(
            "Give at least one scenario, each under a name that can serve as a folder."
        )
    root_workspace = Workspace(spark, input_dir, output_dir)
    workspaces = {
        name: Workspace(
            spark, input_dir, root_workspace.path(f"scenarios/{name}"), overrides
        )
        for name, overrides in scenarios.items()
    }
    trees = load_stored_model(root_workspace, model_dir)
    # Clean the feed once and write one bucket per cleaning task, so every scenario can reuse it without a shuffle.
    feed = root_workspace.read("nav_feed")
    panel = build_panel(
        with_daily_return(latest_prices(feed)), root_workspace.benchmark()
    ).drop("record_id")
    panel_table = root_workspace.table(
        "scenario_panel", panel.schema.toNullable(), clustered_by=PRICE_KEY
    )
    panel = panel_table.replace(
        panel, buckets=partition_count_for_rows(feed, feed.count())
    )
    results = run_concurrently(
        spark,
        [
            partial(_run_scenario, *scenario, panel, trees)
            for scenario in workspaces.items()
        ],
    )
    return reduce(DataFrame.unionByName, results)


def _run_scenario(
    name: str, workspace: Workspace, panel: DataFrame, trees: Sequence[Tree]
) -> DataFrame:
    assumptions = workspace.assumptions
    settings = F.struct(
        *[F.lit(value).alias(setting) for setting, value in asdict(assumptions).items()]
    ).alias("settings")
    dataset = workspace.write("dataset", workspace.dataset(panel).select("*", settings))

    mean_columns = {
        "justified_share": LABEL,
        "mean_sharpe": "rolling_sharpe",
        "mean_net_alpha": "net_alpha",
    }
    scores = with_scores(dataset, trees).select(
        "schemecode",
        label_start("quarter").alias("quarter_start"),
        "prediction_prob",
        TRAILING_RETURN,
        *mean_columns.values(),
    )
    holdings = strategy_holdings(
        materialize(scores), ["quarter_start"], assumptions.top_share
    )
    mean_exprs = [F.avg(column).alias(alias) for alias, column in mean_columns.items()]
    strategy_stats = holdings.groupBy("strategy").agg(
        F.count("*").alias("holdings"), *mean_exprs
    )
    returns = period_returns(
        holdings, ["strategy"], TRAILING_RETURN, RETURN_SCALES["original"]
    )
    result = strategy_stats.join(
        deposit_outcomes(returns, ["strategy"], assumptions.deposit), "strategy"
    ).select(
        F.lit(name).alias("scenario"),
        "strategy",
        "holdings",
        "quarters",
        *mean_columns,
        "final_portfolio_value",
        "xirr",
    )
    return workspace.write("result", result.select("*", settings)).drop("settings")
