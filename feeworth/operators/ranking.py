"""Exact row numbers and running totals within groups of any size, up to the whole table.

A plain window sorts each group in a single task. These operators range-partition the rows into evenly
sized slices, accumulate within each slice, and add the totals of the preceding slices as an offset.
Grouping columns must be non-null, and the sort order must have no ties.

For large inputs, pass `row_count` (or an upper bound) so that the number of slices scales with the rows.
Otherwise Spark sizes them by compressed bytes and caps them at the session's shuffle partition count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName, floor_fraction
from feeworth.operators.balance import (
    broadcast_if_small,
    fits_one_task,
    salted_join,
    partition_count_for_rows,
)
from feeworth.session import materialize, observe_metrics

TOP_SHARE = 0.1
PREVIEW_ROWS = 5
# At this accuracy, the quantile sketch's relative rank error is at most half of the margin.
SKETCH_ACCURACY, BRACKET_MARGIN = 1_000, 0.002


def range_slices(
    rows: DataFrame, order: Sequence[ColumnOrName], row_count: int = 0
) -> DataFrame:
    """Range-partition by `order`, adding a non-decreasing `slice_no` and a `serial` that is consecutive per slice.

    Spark samples the data to choose range boundaries, so the result is materialized: every consumer and
    every retried task must see the same partitioning.
    """
    partition_args = (
        [] if fits_one_task(row_count) else [partition_count_for_rows(rows, row_count)]
    )
    sorted_rows = rows.repartitionByRange(*partition_args, *order).sortWithinPartitions(
        *order
    )
    id_cols = {
        "slice_no": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(id_cols))


def with_position(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    row_count: int = 0,
) -> DataFrame:
    """Add each row's 1-based `position` within its group and the `group_size`. The rows are shuffled once."""
    sliced = range_slices(rows, [*by, *order], row_count)
    joined = sliced.join(
        _slice_offsets(sliced, {"rows": F.lit(1)}, by), [*by, "slice_no"]
    )
    position = F.col("rows_offset") + F.col("serial") - F.col("first_serial") + 1
    return joined.select(
        *rows.columns,
        position.alias("position"),
        F.col("rows_total").alias("group_size"),
    )


def with_running_totals(
    rows: DataFrame,
    amounts: Mapping[str, ColumnOrName],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    row_count: int = 0,
) -> DataFrame:
    """Add the inclusive running total `<name>_so_far` and the group total `<name>_total` for each named amount."""
    sliced = range_slices(rows, [*by, *order], row_count)
    window = (
        Window.partitionBy("slice_no", *by)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.repartitionById(max(sliced.rdd.getNumPartitions(), 1), "slice_no")
        .join(_slice_offsets(sliced, amounts, by), [*by, "slice_no"])
        .select(
            *rows.columns,
            *[
                (F.col(f"{name}_offset") + F.sum(x).over(window)).alias(
                    f"{name}_so_far"
                )
                for name, x in amounts.items()
            ],
            *[f"{name}_total" for name in amounts],
        )
    )


def with_running_minimum(
    rows: DataFrame, output_col: str, value: Column, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the running minimum of `value`, including the current row, as `output_col`."""
    sliced = range_slices(rows, order)
    preceding = Window.orderBy("slice_no").rowsBetween(Window.unboundedPreceding, -1)
    preceding_minimums = sliced.groupBy("slice_no").agg(
        F.min(F.min(value)).over(preceding).alias("carried")
    )
    local_minimum = F.min(value).over(Window.partitionBy("slice_no").orderBy("serial"))
    joined = sliced.join(broadcast_if_small(preceding_minimums), "slice_no")
    return joined.select(
        *rows.columns, F.least("carried", local_minimum).alias(output_col)
    )


def with_rank(
    rows: DataFrame, value: str, by: Sequence[str], spread_by: str
) -> DataFrame:
    """Add `group_size` and `rank`, 1 plus the number of rows in the group with a higher `value`.

    Any number of rows may tie.
    """
    rows = materialize(rows)
    join_key = F.struct(*by, value).alias("level")
    value_counts = rows.groupBy(*by, value).agg(F.count("*").alias("tied"))
    ranks = with_running_totals(
        value_counts, {"rows": "tied"}, [F.desc(value)], by
    ).select(
        join_key,
        (F.col("rows_so_far") - F.col("tied") + 1).alias("rank"),
        F.col("rows_total").alias("group_size"),
    )
    return salted_join(rows.select("*", join_key), ranks, "level", spread_by).drop(
        "level"
    )


def _slice_offsets(
    sliced: DataFrame, amounts: Mapping[str, ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and slice, with each amount's sum over the preceding slices and over all slices."""
    slice_totals = sliced.groupBy(*by, "slice_no").agg(
        F.min("serial").alias("first_serial"),
        *[F.sum(amount).alias(name) for name, amount in amounts.items()],
    )
    group_window = Window.partitionBy(*by).orderBy("slice_no")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.withColumns(
        {
            f"{name}_offset": F.coalesce(F.sum(name).over(preceding), F.lit(0))
            for name in amounts
        }
        | {f"{name}_total": F.sum(name).over(full_window) for name in amounts}
    )
    return broadcast_if_small(offsets.drop(*amounts))


def is_in_top_share(share: float) -> Column:
    """Return whether a row is in the first `share` of its group, rounded down. Requires `with_position` columns."""
    return F.col("position") <= floor_fraction("group_size", share)


def top_share(
    rows: DataFrame,
    score_col: str,
    tie_break: Sequence[str],
    by: Sequence[str],
    share: float,
    at_least: int = 0,
) -> DataFrame:
    """Return the exact top `share` of each group by score, rounded down, with `position` and `group_size`.

    An approximate quantile gives each group a threshold just below its cutoff, and only rows at or above
    it are sorted. If too few rows pass to cover the top share, that group falls back to a full sort.
    `rows` is read twice, so it should be a plain scan or materialized.
    """
    threshold = F.percentile_approx(
        score_col, max(1 - share - BRACKET_MARGIN, 0.0), SKETCH_ACCURACY
    ).alias("floor")
    top_n = F.least(
        F.greatest(floor_fraction(F.count("*"), share), F.lit(at_least)), F.count("*")
    ).alias("wanted")
    group_stats = rows.groupBy(*by).agg(
        F.count("*").alias("all_rows"), threshold, top_n
    )
    group_stats, observation = observe_metrics(group_stats, count=F.sum("all_rows"))
    thresholds = broadcast_if_small(group_stats)
    # Any number of rows may tie at a threshold, so size the slices for the full row count.
    row_count = observation.get["count"] or 0

    def rank_candidates(bounds: DataFrame) -> DataFrame:
        candidates = rows.join(bounds, list(by)).filter(
            F.col("floor").isNull() | (F.col(score_col) >= F.col("floor"))
        )
        return with_position(candidates, [F.desc(score_col), *tie_break], by, row_count)

    ranked = rank_candidates(thresholds)
    underfilled = ranked.filter("position = 1 AND group_size < wanted").select(
        *by, F.lit(True).alias("is_short")
    )
    if not underfilled.isEmpty():
        relaxed = thresholds.join(underfilled, list(by), "left").withColumn(
            "floor", F.expr("IF(is_short, NULL, floor)")
        )
        ranked = rank_candidates(broadcast_if_small(relaxed))
    return ranked.filter("position <= wanted").select(
        *rows.columns, "position", F.col("all_rows").alias("group_size")
    )


def preview(
    rows: DataFrame, order: Sequence[ColumnOrName], count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `count` rows by `order`. Each task keeps only its own top rows, which avoids a full sort."""
    return rows.orderBy(*order).limit(count)


def with_decile(
    value_counts: DataFrame, value: str, by: Sequence[str] = (), row_count: int = 0
) -> DataFrame:
    """Add `decile` (1 to 10) to a DataFrame with one row per distinct value and a `row_count` column.

    The decile is based on the fraction of rows with a strictly smaller value, so ties share a decile.
    """
    cumulative_counts = with_running_totals(
        value_counts, {"rows": "row_count"}, [value], by, row_count
    )
    decile = F.expr("CAST(1 + 10 * (rows_so_far - row_count) DIV rows_total AS INT)")
    return cumulative_counts.withColumn("decile", decile).drop(
        "rows_so_far", "rows_total"
    )
