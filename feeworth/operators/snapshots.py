"""Builds the model dataset: each scheme's last row per quarter, with rolling features and a label.

Only about one daily row in sixty becomes a snapshot, so this avoids a sliding window over daily rows.
Each scheme's series is split at the snapshot window boundaries, each segment is pre-aggregated once,
and a snapshot merges the dozen or so partial aggregates in its window. Values outside the window
never affect the result. Everything runs within the scheme's partition, with no additional shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.numeric import finite_or_null
from feeworth.functions.periods import quarter_label
from feeworth.functions.risk import (
    DEFAULT_RISK,
    RiskSettings,
    net_of_fees,
    lagged_momentum,
    one_day_alpha,
    sharpe_ratio,
)
from feeworth.operators.prices import DATE_ORDER, SCHEME_KEY, scheme_window
from feeworth.schemas import LABEL

DAILY_METRICS = ("nav", "daily_return", "benchmark_return")
DERIVED_METRICS = (
    "rolling_252d_return",
    "rolling_volatility",
    "rolling_sharpe",
    "beta",
    "alpha",
    "information_ratio",
    "expense_gap",
    "net_alpha",
    "momentum_90d",
)

# Series to aggregate, as name -> (SQL expression, lag). Each window ends `lag` rows before the snapshot.
_SERIES = {
    "fund": ("daily_return", 1),
    "market": ("benchmark_return", 1),
    "excess": ("daily_return - benchmark_return", 0),
}


def model_dataset(
    panel: DataFrame,
    order: Sequence[str] = DATE_ORDER,
    risk: RiskSettings = DEFAULT_RISK,
    require_future: bool = False,
    key: Sequence[str] = SCHEME_KEY,
) -> DataFrame:
    """Return quarterly snapshots with complete features, labeled by the net alpha of the scheme's next snapshot.

    A snapshot with a null `future_net_alpha` is labeled 0, or dropped if `require_future` is set.
    Each value of `key` is treated as a separate time series.
    """
    required_cols = [
        *DAILY_METRICS,
        *DERIVED_METRICS,
        *(["future_net_alpha"] if require_future else []),
    ]
    return (
        quarterly_snapshots(panel, order, risk, key)
        .drop("earlier_rows", "has_all_returns")
        .withColumn(
            "future_net_alpha", F.lead("net_alpha").over(scheme_window(key=key))
        )
        .withColumn(LABEL, F.when(F.col("future_net_alpha") > 0, 1).otherwise(0))
        .dropna(subset=required_cols)
    )


def dropped_snapshots(
    panel: DataFrame,
    order: Sequence[str] = DATE_ORDER,
    risk: RiskSettings = DEFAULT_RISK,
) -> DataFrame:
    """Return the snapshots that `model_dataset` drops, with the reason and their missing features."""
    missing_features = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in DERIVED_METRICS]
    )
    reason = (
        F.when(F.col("earlier_rows") < risk.window, "short_history")
        .when(F.col("has_all_returns"), "zero_divisor")
        .otherwise("missing_return")
    )
    audited = quarterly_snapshots(panel, order, risk).select(
        "schemecode",
        "quarter",
        "nav_date",
        "earlier_rows",
        reason.alias("reason"),
        missing_features.alias("missing_features"),
    )
    return audited.filter(F.col("missing_features") != "")


def quarterly_snapshots(
    panel: DataFrame,
    order: Sequence[str] = DATE_ORDER,
    risk: RiskSettings = DEFAULT_RISK,
    key: Sequence[str] = SCHEME_KEY,
) -> DataFrame:
    """Return each scheme's last row per calendar quarter with all feature columns; undefined features are null.

    `earlier_rows` and `has_all_returns` (covering this row and the preceding window) explain missing features.
    """
    window_stats = _aggregate_windows(
        _assign_segments_to_windows(
            _summarize_segments(panel, order, risk, key), risk.window, key
        ),
        risk.window,
        key,
    )
    alpha = one_day_alpha("beta")
    derived_cols = {
        "rolling_sharpe": sharpe_ratio(
            "rolling_252d_return", "rolling_volatility", risk
        ),
        "alpha": alpha,
        "net_alpha": net_of_fees(alpha, "expense_gap", risk),
    }
    return window_stats.withColumns(derived_cols).select(
        *key,
        quarter_label("nav_date").alias("quarter"),
        "nav_date",
        *[
            finite_or_null(name).alias(name)
            for name in (*DAILY_METRICS, *DERIVED_METRICS)
        ],
        "earlier_rows",
        "has_all_returns",
    )


def _summarize_segments(
    panel: DataFrame,
    order: Sequence[str],
    risk: RiskSettings,
    key: Sequence[str] = SCHEME_KEY,
) -> DataFrame:
    """Pre-aggregate consecutive rows that fall in exactly the same windows. A snapshot row is its own segment.

    A window starts at a row if the quarter changes one window length later, so rows are grouped by
    the quarters 0, 1, `risk.window` and `risk.window + 1` rows ahead.
    """
    series_window = scheme_window(order, key)
    lead_quarters = {
        f"ahead_{offset}": F.lead("quarter_start", offset).over(series_window)
        for offset in (1, risk.window, risk.window + 1)
    }
    row_level_cols = {
        "row_no": F.row_number().over(series_window),
        "momentum_90d": lagged_momentum(series_window, risk),
        "expense_gap": risk.expense_gap_column,
    }
    agg_exprs = [
        *[f"max({name}) AS {name}" for name in ("nav_date", "nav", *row_level_cols)],
        *[
            f"struct(count({x}) AS n, avg({x}) AS mean, var_pop({x}) AS variance, min({x}) AS low, max({x}) AS high)"
            f" AS {name}"
            for name, (x, _) in _SERIES.items()
        ],
        "covar_pop(daily_return, benchmark_return) AS covariance",
    ]
    by_segment = panel.withColumns(lead_quarters | row_level_cols).groupBy(
        *key, "quarter_start", *lead_quarters
    )
    return by_segment.agg(*map(F.expr, agg_exprs))


def _assign_segments_to_windows(
    segments: DataFrame, window_size: int, key: Sequence[str] = SCHEME_KEY
) -> DataFrame:
    """Replicate each segment once per `snapshot` 0 to `window_size` rows after it, with that offset as `rows_back`.

    Each snapshot carries the means of the preceding segment, which lies within its windows. Deviations
    are measured from these reference means to avoid catastrophic cancellation when merging segments.
    """
    segment_window = scheme_window(["row_no"], key)
    reference_means = [
        F.lag(f"{name}.mean").over(segment_window).alias(name) for name in _SERIES
    ]
    snapshot = F.when(
        F.expr("quarter_start IS DISTINCT FROM ahead_1"),
        F.struct("row_no", *reference_means),
    )
    return (
        segments.withColumn(
            "snapshot",
            F.collect_list(snapshot).over(
                segment_window.rangeBetween(Window.currentRow, window_size)
            ),
        )
        .withColumn("snapshot", F.explode("snapshot"))
        .withColumn("rows_back", F.expr("snapshot.row_no - row_no"))
    )


def _aggregate_windows(
    segments: DataFrame, window_size: int, key: Sequence[str]
) -> DataFrame:
    """Merge segment aggregates into one row per snapshot.

    A metric is null unless every row in its window has a value. A constant series has a variance of exactly 0.
    """

    def mean_sql(x: str) -> str:
        return f"IF(sum({x}.n) = {window_size}, sum({x}.n * {x}.mean) / {window_size}, NULL)"

    def covariance_sql(x: str, y: str, segment_cov: str) -> str:
        dx = f"({x}.mean - snapshot.{x})"
        dy = f"({y}.mean - snapshot.{y})"
        comoment = f"sum({x}.n * ({segment_cov} + {dx} * {dy})) - sum({x}.n * {dx}) * sum({y}.n * {dy}) / {window_size}"
        both_vary = f"min({x}.low) < max({x}.high) AND min({y}.low) < max({y}.high)"
        return f"IF(sum({x}.n) = {window_size} AND sum({y}.n) = {window_size}, IF({both_vary}, ({comoment}) / {window_size - 1}, 0), NULL)"

    def variance_sql(x: str) -> str:
        return covariance_sql(x, x, f"{x}.variance")

    row_level_cols = {
        name: name for name in ("nav_date", "nav", "expense_gap", "momentum_90d")
    }
    row_level_cols |= {"daily_return": "fund.high", "benchmark_return": "market.high"}
    windowed = segments.selectExpr(
        *key,
        "snapshot",
        "snapshot.row_no - 1L AS earlier_rows",
        "covariance",
        "excess.n AS paired_returns",
        *[
            f"IF(rows_back = 0, {value}, NULL) AS {name}"
            for name, value in row_level_cols.items()
        ],
        *[
            f"IF(rows_back - {lag} BETWEEN 0 AND {window_size - 1}, {x}, NULL) AS {x}"
            for x, (_, lag) in _SERIES.items()
        ],
    )
    agg_exprs = {name: f"max({name})" for name in row_level_cols} | {
        "has_all_returns": f"sum(paired_returns) > {window_size}",
        "rolling_252d_return": mean_sql("fund"),
        "rolling_volatility": f"sqrt({variance_sql('fund')})",
        "beta": f"try_divide({covariance_sql('fund', 'market', 'covariance')}, {variance_sql('market')})",
        "information_ratio": f"try_divide({mean_sql('excess')}, sqrt({variance_sql('excess')}))",
    }
    by_snapshot = windowed.groupBy(*key, "earlier_rows")
    return by_snapshot.agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )
