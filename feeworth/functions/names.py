"""Column expressions that extract attributes from free-text scheme names."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeworth.functions.numeric import ColumnOrName, as_column

# Words and punctuation that distinguish the plans of a fund, in removal order.
PLAN_MARKERS = (
    "direct",
    "regular",
    "growth",
    "plan",
    "option",
    "idcw",
    "dividend",
    "-",
    "(",
    ")",
)

# Characters that common file systems do not allow in file names.
PATH_UNSAFE_CHARACTERS = '/\\:*?"<>|'


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any keyword as a substring."""
    text = as_column(text)
    return reduce(
        operator.or_, (text.contains(keyword) for keyword in keywords), F.lit(False)
    )


def base_fund_name(name: ColumnOrName) -> Column:
    """Normalise a scheme name to its fund name: lowercase it, remove plan markers and collapse whitespace.

    Markers are removed sequentially because removing one can create a match for a later one.
    """
    without_markers = reduce(
        lambda text, marker: F.replace(text, F.lit(marker)), PLAN_MARKERS, F.lower(name)
    )
    return F.trim(F.regexp_replace(without_markers, r"(?U)\s+", " "))


def fund_house(name: ColumnOrName) -> Column:
    """Return the first word of the name with its case preserved, or null for a blank name."""
    return F.regexp_substr(name, F.lit(r"(?U)\S+"))


def is_direct_plan(name: ColumnOrName) -> Column:
    """Return whether the name contains "direct". Regular plans are not always labelled as such."""
    return F.lower(name).contains("direct")


def file_label(code: ColumnOrName, name: ColumnOrName) -> Column:
    """Build a `<code>_<name>` label, replacing path-unsafe characters with underscores."""
    safe_name = F.translate(
        name, PATH_UNSAFE_CHARACTERS, "_" * len(PATH_UNSAFE_CHARACTERS)
    )
    return F.concat(as_column(code).cast("string"), F.lit("_"), safe_name)
