"""Rolling statistics over the last N rows of each series.

Spark recomputes a sliding frame for every row, which costs O(rows x width). Differencing running sums is
fast, but one extreme value corrupts all later results. This operator runs in linear time and never uses a
value outside the window. It adds no shuffle if the input is already partitioned by `key`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_rolling_moments(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    width: int,
    x: str,
    y: str | None = None,
    lag: int = 0,
) -> DataFrame:
    """Add the rolling `mean` and sample `variance` of `x`, and its sample `covariance` with `y` if given.

    The window covers the `width` rows ending `lag` rows before the current row. Results are null unless
    the window is full and has no nulls. The variance of a constant window is exactly 0.

    Each series is split into blocks of `width` rows. Every window is then the tail of one block followed by
    the head of the next, so one forward and one backward pass over each block yield its partial aggregates.
    """
    series_window = Window.partitionBy(key).orderBy(*order)
    has_values = F.col(x).isNotNull() & F.col(y or x).isNotNull()
    blocks = df.withColumns(
        {
            "row_no": F.row_number().over(series_window) - 1,
            "value": F.when(has_values, F.col(x)),
        }
    ).withColumn("block", F.floor(F.col("row_no") / width))

    block_window = Window.partitionBy(key, "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tail_moments = _frame_moments(block_window.orderBy(F.desc("row_no")), y)
    head_moments = _frame_moments(block_window.orderBy("row_no"), y)
    partials = blocks.withColumns(
        {f"tail_{name}": moment for name, moment in tail_moments.items()}
    ).withColumns({f"head_{name}": moment for name, moment in head_moments.items()})

    # Ordering by block first lets this window reuse the sort from the forward pass.
    lag_window = Window.partitionBy(key).orderBy("block", "row_no")
    aligned = partials.withColumns(
        {
            f"{part}_{name}": F.lag(f"{part}_{name}", offset).over(lag_window)
            for part, offset in (("head", lag), ("tail", lag + width - 1))
            for name in head_moments
        }
    )
    return aligned.select(
        *df.columns, *_pooled_moments(width, lag, with_covariance=y is not None)
    )


def _frame_moments(frame: WindowSpec, y: str | None) -> dict[str, Column]:
    moments = {
        "count": F.count("value").over(frame),
        "mean": F.avg("value").over(frame),
        "variance": F.var_pop("value").over(frame),
        "value": F.col("value"),
    }
    if y:
        moments |= {
            "y_mean": F.avg(y).over(frame),
            "covariance": F.covar_pop("value", y).over(frame),
        }
    return moments


def _pooled_moments(width: int, lag: int, with_covariance: bool) -> list[Column]:
    """Merge each window's head and tail moments (Chan, Golub and LeVeque, 1979). The head may be empty."""
    head_rows = F.pmod(F.col("row_no") - lag + 1, F.lit(width))
    tail_rows = width - head_rows
    is_full = (F.col("tail_count") == tail_rows) & (F.col("head_count") >= head_rows)

    def weighted_sum(name: str) -> Column:
        return F.col(f"head_{name}") * head_rows + F.col(f"tail_{name}") * tail_rows

    def delta(name: str) -> Column:
        return F.col(f"head_{name}") - F.col(f"tail_{name}")

    def merge_moment(name: str, other_mean: str) -> Column:
        return (
            weighted_sum(name)
            + delta("mean") * delta(other_mean) * head_rows * tail_rows / width
        ) / (width - 1)

    is_constant = (weighted_sum("variance") == 0) & (delta("value") == 0)
    variance = F.when(is_constant, 0.0).otherwise(merge_moment("variance", "mean"))
    results = {"mean": weighted_sum("mean") / width, "variance": variance}
    if with_covariance:
        results["covariance"] = merge_moment("covariance", "y_mean")
    return [F.when(is_full, result).alias(name) for name, result in results.items()]
