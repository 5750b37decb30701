"""Compounding and annual rates of return (XIRR) over arrays of dated cash flows.

A flow array contains one `(flow_date, amount)` struct per day, sorted by date, so its length is
bounded by the date range rather than by the number of ledger entries in the portfolio.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName, as_column, is_finite

DAYS_PER_YEAR = 365

# Enough iterations to narrow the default range to a width of about 2e-14.
BISECTION_ITERATIONS = 48
# Relative tolerance that prevents a grid interval from being pruned because of rounding error.
ROUNDING_TOLERANCE = 1e-12
# Approximate number of cash flows discounted per batch, which bounds the memory used by the search.
TERMS_AT_ONCE = 200_000


@dataclass(frozen=True)
class RateGrid:
    """Search grid of `points` evenly spaced annual rates, including both endpoints."""

    lowest: float = -0.99
    highest: float = 5.0
    points: int = 10_000

    def rate_at(self, index: Column | np.ndarray) -> Column | np.ndarray:
        return self.lowest + (self.highest - self.lowest) * index / (self.points - 1)


DEFAULT_GRID = RateGrid()


def compound_deposits(
    returns: ColumnOrName, deposit: Column | float, deposit_first: bool = False
) -> Column:
    """Return the final value of one deposit per period, given an ordered array of period returns.

    Deposits are made at the end of each period, or at the start if `deposit_first` is set. Uses a fold
    rather than a sum of logarithms, so returns of -100% and below need no special handling.
    """

    def compound_period(balance: Column, period_return: Column) -> Column:
        growth = 1 + period_return
        return (
            (balance + deposit) * growth
            if deposit_first
            else balance * growth + deposit
        )

    return F.aggregate(returns, F.lit(0.0), compound_period)


def to_timed_flows(flows: ColumnOrName) -> Column:
    """Convert a flow array to `(years, amount)` structs, with time measured from the first flow."""
    flows = as_column(flows)
    return F.transform(
        flows,
        lambda flow: F.struct(
            (
                F.datediff(flow["flow_date"], flows[0]["flow_date"]) / DAYS_PER_YEAR
            ).alias("years"),
            flow["amount"].alias("amount"),
        ),
    )


def net_present_value(timed_flows: ColumnOrName, rate: Column) -> Column:
    """Sum the `(years, amount)` flows, each discounted at the annual `rate`."""
    return F.aggregate(
        timed_flows,
        F.lit(0.0),
        lambda total, flow: total + flow["amount"] * F.pow(1 + rate, -flow["years"]),
    )


def solve_irr_by_bisection(
    timed_flows: ColumnOrName, grid: RateGrid = DEFAULT_GRID
) -> Column:
    """Find the rate with zero net present value (NPV) by bisecting the grid's range.

    Returns null unless the NPVs at the two endpoints are finite and have opposite signs.
    """
    npv_low, npv_high = (
        net_present_value(timed_flows, F.lit(rate))
        for rate in (grid.lowest, grid.highest)
    )
    is_bracketed = (
        is_finite(npv_low)
        & is_finite(npv_high)
        & (F.signum(npv_low) * F.signum(npv_high) < 0)
    )
    span = grid.highest - grid.lowest
    widths = F.transform(
        F.sequence(F.lit(1), F.lit(BISECTION_ITERATIONS)),
        lambda step: span / F.pow(2.0, step),
    )

    def bisect_step(lower_bound: Column, width: Column) -> Column:
        midpoint = lower_bound["rate"] + width
        root_is_above = (
            net_present_value(timed_flows, midpoint) * lower_bound["sign"] > 0
        )
        return F.when(root_is_above, lower_bound.withField("rate", midpoint)).otherwise(
            lower_bound
        )

    initial = F.struct(
        F.lit(grid.lowest).alias("rate"), F.signum(npv_low).alias("sign")
    )
    return F.when(
        is_bracketed,
        F.aggregate(widths, initial, bisect_step)["rate"]
        + span / 2 ** (BISECTION_ITERATIONS + 1),
    )


def best_grid_index(timed_flows: ColumnOrName, grid: RateGrid = DEFAULT_GRID) -> Column:
    """Return the index of the grid rate whose NPV is closest to zero, choosing the lowest index on ties.

    Rates with a non-finite NPV are skipped. Returns null if no rate has a finite NPV.
    """

    def search(years: pa.Array, amounts: pa.Array) -> pa.Array:
        flows = (years.value_lengths(), years.flatten(), amounts.flatten())
        with np.errstate(over="ignore", invalid="ignore"):
            indices = _search_grid(
                -np.log(1 + grid.rate_at(np.arange(grid.points))),
                *[x.to_numpy(False) for x in flows],
            )
        return pa.array(indices, pa.int32(), mask=indices == grid.points)

    timed_flows = as_column(timed_flows)
    return F.arrow_udf(search, "int")(timed_flows["years"], timed_flows["amount"])


def _search_grid(
    log_discounts: np.ndarray, sizes: np.ndarray, years: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Find each portfolio's best grid index by branch and bound; return the grid size where there is none.

    `years` and `amounts` hold the concatenated flows of all portfolios, and `sizes` their flow counts.
    Discounted inflows and outflows both decrease as the rate rises, so their values at an interval's
    endpoints bound the NPV within it. Intervals are bisected for all portfolios together and pruned if they
    cannot improve on the portfolio's best rate so far. This matches an exhaustive search at under 1% of the cost.
    """
    num_points = len(log_discounts)
    offsets = np.cumsum(sizes) - sizes
    best_error = np.full(len(sizes), np.inf)
    best_index = np.full(len(sizes), num_points)

    def evaluate_rates(portfolio_ids: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Evaluate one rate per entry, update the best results, and return the rows `(index, inflow, outflow)`."""
        counts = sizes[portfolio_ids]
        batch_offsets = np.cumsum(counts) - counts
        flow_indices = np.arange(counts.sum()) + np.repeat(
            offsets[portfolio_ids] - batch_offsets, counts
        )
        terms = (
            np.exp(np.repeat(log_discounts[index], counts) * years[flow_indices])
            * amounts[flow_indices]
        )
        error = np.abs(np.add.reduceat(terms, batch_offsets))
        previous_error = best_error[portfolio_ids]
        np.fmin.at(best_error, portfolio_ids, error)
        best_index[portfolio_ids[best_error[portfolio_ids] < previous_error]] = (
            num_points
        )
        is_best = (error == best_error[portfolio_ids]) & np.isfinite(error)
        np.minimum.at(best_index, portfolio_ids[is_best], index[is_best])
        return np.stack(
            [
                index,
                *[
                    np.add.reduceat(np.maximum(side, 0), batch_offsets)
                    for side in (terms, -terms)
                ],
            ]
        )

    def split_batches(portfolio_ids: np.ndarray) -> list[np.ndarray]:
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes[portfolio_ids]) // TERMS_AT_ONCE))
            + 1
        )
        return (
            np.split(np.arange(len(portfolio_ids)), boundaries)
            if len(portfolio_ids)
            else []
        )

    nonempty_ids = np.flatnonzero(sizes)
    id_batches = (nonempty_ids[batch] for batch in split_batches(nonempty_ids))
    pending = [
        (
            ids,
            *(
                evaluate_rates(ids, np.full(len(ids), end))
                for end in (0, num_points - 1)
            ),
        )
        for ids in id_batches
    ]
    while pending:
        portfolio_ids, low, high = pending.pop()
        (low_index, max_inflow, max_outflow), (high_index, min_inflow, min_outflow) = (
            low,
            high,
        )
        error_lower_bound = np.maximum(
            min_inflow - max_outflow, min_outflow - max_inflow
        )
        is_pruned = error_lower_bound > best_error[
            portfolio_ids
        ] + ROUNDING_TOLERANCE * (max_inflow + max_outflow)
        is_constant = (max_inflow == min_inflow) & (max_outflow == min_outflow)
        is_active = (
            (high_index - low_index > 1)
            & ~is_pruned
            & ~is_constant
            & np.isfinite(min_inflow + min_outflow)
        )
        portfolio_ids, low, high = (
            portfolio_ids[is_active],
            low[:, is_active],
            high[:, is_active],
        )
        for batch in split_batches(portfolio_ids):
            midpoint = evaluate_rates(
                portfolio_ids[batch], (low[0, batch] + high[0, batch]).astype(int) // 2
            )
            subintervals = np.hstack([low[:, batch], midpoint]), np.hstack(
                [midpoint, high[:, batch]]
            )
            pending.append((np.tile(portfolio_ids[batch], 2), *subintervals))
    return best_index
