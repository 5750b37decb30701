"""Arithmetic helpers that represent undefined results as null."""

from __future__ import annotations

import math
import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def simple_return(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return `current / previous - 1`, or null when `previous` is null or zero."""
    return F.try_divide(current, previous) - 1


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 when the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_fraction(count: ColumnOrName, fraction: float) -> Column:
    """Compute `floor(fraction * count)` in decimal arithmetic, so that 29% of 100 is 29 rather than 28."""
    return F.floor(as_column(count) * F.lit(Decimal(str(fraction)))).cast("bigint")


def varies(value: ColumnOrName) -> Column:
    """Return an aggregate that is true if the group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)
