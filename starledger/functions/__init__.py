"""Column functions: each returns a Spark ``Column`` built from built-in expressions only."""

from starledger.functions.columns import (
    clean_text,
    date_key,
    extended_amount,
    fiscal_period,
    fiscal_year,
    flag_reliable,
    is_working_day,
    lead_time_days,
    map_codes,
    normalize_units,
    null_if_epoch,
    resolve_key,
    round_to,
    safe_divide,
    surrogate_key,
    to_reporting_time,
)

__all__ = [
    "clean_text",
    "date_key",
    "extended_amount",
    "fiscal_period",
    "fiscal_year",
    "flag_reliable",
    "is_working_day",
    "lead_time_days",
    "map_codes",
    "normalize_units",
    "null_if_epoch",
    "resolve_key",
    "round_to",
    "safe_divide",
    "surrogate_key",
    "to_reporting_time",
]
