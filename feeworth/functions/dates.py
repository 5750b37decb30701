"""Date parsing and per-path configuration of the accepted date layouts."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.functions.numeric import ColumnOrName

# Default layouts, tried in this order. Callers can override them with any Spark date pattern.
NAMED_LAYOUTS = {
    "iso": "yyyy-M-d",
    "day_first": "d/M/yyyy",
    "month_first": "M/d/yyyy",
    "named": "MMM d, yyyy",
    "compact": "yyyyMMdd",
}

DateLayoutSpec = str | Sequence[str] | Mapping[str, str | Sequence[str]]

_TIME_OF_DAY = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)?\z"
_PATTERN_FIELDS = [{"d", "dd"}, {"M", "MM", "MMM", "MMMM"}, {"yy", "yyyy"}]


def parse_date(text: ColumnOrName, *layouts: str) -> Column:
    """Parse a date with the first matching layout, ignoring any trailing time. Return null if none matches."""
    date_text = F.regexp_replace(F.trim(text), _TIME_OF_DAY, "")
    return F.coalesce(
        *[
            F.try_to_date(date_text, NAMED_LAYOUTS.get(layout, layout))
            for layout in layouts
        ]
    )


@dataclass(frozen=True)
class DateLayouts:
    """Accepted date layouts by path.

    `by_path` is keyed by input, directory or file name, with `*` as a wildcard. The longest matching
    key takes precedence. Price and dataset files that match no key fall back to `otherwise`.
    """

    by_path: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    otherwise: tuple[str, ...] = ()

    @classmethod
    def of(cls, spec: DateLayoutSpec | None) -> DateLayouts:
        """Build from a mapping like `{"index_quotes": "dd.MM.yyyy"}`, or from layouts for price and dataset files."""
        if isinstance(spec, Mapping):
            return cls(
                {
                    key: _validate_layouts(spec[key])
                    for key in sorted(spec, key=lambda key: (-len(key), key))
                }
            )
        return cls() if spec is None else cls(otherwise=_validate_layouts(spec))

    @property
    def in_use(self) -> list[str]:
        """Distinct layouts accepted across all price and dataset files."""
        return list(
            dict.fromkeys(
                sum(self.by_path.values(), self.otherwise or tuple(NAMED_LAYOUTS))
            )
        )

    def stated_for(self, path: str) -> tuple[str, ...]:
        """Return the layouts configured for `path`, or an empty tuple if no key matches."""
        return next(
            (
                layouts
                for key, layouts in self.by_path.items()
                if re.search(_path_key_to_regex(key), path)
            ),
            (),
        )

    def allowed_for(self, path: Column) -> Column:
        """Return the indices into `in_use` of the layouts accepted for a price or dataset file."""

        def to_layout_indices(layouts: Sequence[str]) -> Column:
            return F.lit([self.in_use.index(layout) for layout in layouts])

        path_cases = [
            F.when(path.rlike(_path_key_to_regex(key)), to_layout_indices(layouts))
            for key, layouts in self.by_path.items()
        ]
        return F.coalesce(
            *path_cases, to_layout_indices(self.otherwise or NAMED_LAYOUTS)
        )


def _path_key_to_regex(key: str) -> str:
    return (
        "(?:^|/)"
        + "[^/]*".join(map(re.escape, key.strip("/").split("*")))
        + r"(?:\.csv)?(?:/|$)"
    )


def _validate_layouts(layouts: str | Sequence[str]) -> tuple[str, ...]:
    layouts = (layouts,) if isinstance(layouts, str) else tuple(layouts)
    for layout in layouts or [""]:
        tokens = [
            match[0]
            for match in re.finditer(
                r"([A-Za-z\[\]{}#'])\1*", NAMED_LAYOUTS.get(layout, str(layout))
            )
        ]
        if len(tokens) != len(_PATTERN_FIELDS) or not all(
            variants.intersection(tokens) for variants in _PATTERN_FIELDS
        ):
            raise InputError(
                f"{layout!r} is no date layout: give one of {', '.join(NAMED_LAYOUTS)}, or a pattern like dd.MM.yyyy."
            )
    return layouts
