"""Configurable parameters of the study."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from decimal import Decimal

from feeworth.errors import InputError
from feeworth.functions.risk import DEFAULT_RISK, RiskSettings
from feeworth.operators.portfolios import QUARTERLY_DEPOSIT

AssumptionOverrides = Mapping[str, object]


@dataclass(frozen=True)
class Assumptions:
    """Dataset settings (first four fields) and backtest settings (last two). Rates are annual; deposits quarterly."""

    window: int = DEFAULT_RISK.window
    risk_free_rate: float = DEFAULT_RISK.risk_free_rate
    expense_gap: float = DEFAULT_RISK.expense_gap
    require_future: bool = False
    deposit: float = QUARTERLY_DEPOSIT
    top_percent: float = 10.0

    @classmethod
    def of(cls, overrides: AssumptionOverrides | None) -> Assumptions:
        """Return the default assumptions with the given overrides applied."""
        field_names = [field.name for field in fields(cls)]
        if not isinstance(overrides or {}, Mapping) or not set(overrides or {}) <= set(
            field_names
        ):
            raise InputError(
                f"Invalid assumptions {overrides!r}: give values for any of {', '.join(field_names)}."
            )
        return cls(**(overrides or {}))

    def __post_init__(self) -> None:
        rules = {
            "window": ("a whole number from 2", lambda x: type(x) is int and x >= 2),
            "risk_free_rate": ("a finite number", _is_finite_number),
            "expense_gap": ("a finite number", _is_finite_number),
            "require_future": ("true or false", lambda x: type(x) is bool),
            "deposit": ("a positive number", lambda x: _is_finite_number(x) and x > 0),
            "top_percent": (
                "above 0 and at most 100",
                lambda x: _is_finite_number(x) and 0 < x <= 100,
            ),
        }
        for name, (expected, is_valid) in rules.items():
            if not is_valid(getattr(self, name)):
                raise InputError(
                    f"Invalid assumptions: {name} must be {expected}, not {getattr(self, name)!r}."
                )

    @property
    def risk(self) -> RiskSettings:
        return RiskSettings(
            self.window,
            risk_free_rate=float(self.risk_free_rate),
            expense_gap=float(self.expense_gap),
        )

    @property
    def top_share(self) -> float:
        return float(Decimal(str(self.top_percent)) / 100)

    @property
    def dataset_settings(self) -> str:
        """Cache key covering every setting that affects the dataset."""
        return f"{self.risk} {self.require_future}"


def _is_finite_number(value: object) -> bool:
    return type(value) in (int, float) and math.isfinite(value)
