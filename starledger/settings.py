"""Group-wide settings that every model shares."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Constants of the warehouse.

    reporting_timezone: the one zone all UTC-storing sources are converted to.
    epoch_cutoff: dates on or before it are "no date" placeholders written by ERPs.
    unknown_key: surrogate key of the unknown member of a dimension.
    calendar_start / calendar_end: inclusive range of the date dimension.
    fiscal_start_month: first month of the fiscal year (July).
    """

    reporting_timezone: str = "Europe/Oslo"
    epoch_cutoff: dt.date = dt.date(1970, 1, 2)
    unknown_key: int = -1
    calendar_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date = dt.date(2026, 12, 31)
    fiscal_start_month: int = 7
    quantity_limit: float = 1_000_000.0


DEFAULT_SETTINGS = Settings()
