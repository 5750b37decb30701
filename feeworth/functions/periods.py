"""Calendar quarter and UTC date helpers. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName

SECONDS_PER_DAY = 86_400


def quarter_start(day: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter containing `day`."""
    return F.trunc(day, "quarter")


def quarter_end(day: ColumnOrName) -> Column:
    """Return the last day of the calendar quarter containing `day`."""
    return F.date_sub(add_quarters(quarter_start(day), 1), 1)


def add_quarters(day: ColumnOrName, quarters: Column | int) -> Column:
    """Return the same day of the month, `quarters` quarters later."""
    return F.add_months(day, quarters * 3)


def quarter_label(day: ColumnOrName) -> Column:
    """Format the quarter containing `day` as a label such as 2021Q3."""
    return F.concat(
        F.year(day).cast("string"), F.lit("Q"), F.quarter(day).cast("string")
    )


def label_start(label: ColumnOrName) -> Column:
    """Return the first day of the quarter for a label such as 2021Q3."""
    year, quarter = (
        F.substring_index(label, "Q", side).cast("int") for side in (1, -1)
    )
    return F.make_date(year, quarter * 3 - 2, F.lit(1))


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
