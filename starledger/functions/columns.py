"""Cleaning and conforming rules as Column expressions.

Every rule here is a built-in Spark expression, so it stays inside whole-stage
code generation and is pushed through projections by Catalyst.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.settings import DEFAULT_SETTINGS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Cast to text, strip leading and trailing spaces, and turn an empty result into NULL."""
    return F.nullif(F.trim(_col(c).cast("string")), F.lit(""))


def to_reporting_time(
    ts: Column | str, stores_utc: Column | str, zone: str = DEFAULT_SETTINGS.reporting_timezone
) -> Column:
    """Move a UTC wall clock to the reporting zone, only where the source stores UTC (flag 1).

    A flag of 0 or NULL (unknown company) leaves the timestamp as recorded.
    """
    ts = _col(ts)
    return F.when(
        _col(stores_utc) == 1, F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
    ).otherwise(ts)


def null_if_epoch(ts: Column | str, cutoff: dt.date = DEFAULT_SETTINGS.epoch_cutoff) -> Column:
    """NULL when the date is on or before the epoch cutoff, which ERPs write to mean "no date"."""
    ts = _col(ts)
    return F.when(F.to_date(ts) > F.lit(cutoff), ts)


def date_key(ts: Column | str, cutoff: dt.date = DEFAULT_SETTINGS.epoch_cutoff) -> Column:
    """YYYYMMDD integer of a date or timestamp; NULL for NULL or epoch-placeholder input."""
    d = F.to_date(_col(ts))
    key = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return F.when(d > F.lit(cutoff), key).cast("int")


def surrogate_key(*parts: Column | str) -> Column:
    """Deterministic non-negative 64-bit key from the trimmed parts joined by a pipe.

    NULL parts become ``~`` and the separator keeps ('AB', 'C') apart from ('A', 'BC').
    The key is the first 60 bits of the MD5 digest, so it is never negative and never -1.
    """
    text = F.concat_ws(
        "|", *[F.coalesce(F.trim(_col(p).cast("string")), F.lit("~")) for p in parts]
    )
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def resolve_key(key: Column | str, unknown_key: int = DEFAULT_SETTINGS.unknown_key) -> Column:
    """A failed dimension lookup resolves to the unknown member instead of dropping the row."""
    return F.coalesce(_col(key), F.lit(unknown_key))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Ratio that is NULL when the denominator is NULL or zero."""
    den = _col(den).cast("double")
    return F.when(den != 0, _col(num).cast("double") / den)


def round_to(x: Column | str, places: int) -> Column:
    """Round a double half away from zero on its binary value, as ``x * 10^d`` rounded, over 10^d.

    Rounding the scaled binary value (instead of its shortest decimal spelling) makes
    1.005 round to 1.0, the same as most SQL engines do for doubles.
    """
    scale = float(10**places)
    return F.round(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def normalize_units(value: Column | str, unit: Column | str) -> tuple[Column, Column]:
    """Convert a booked quantity to hours.

    Returns (hours, cleaned upper-case unit). ``SEC`` divides by 3600; any other unit,
    NULL included, already counts as hours.
    """
    clean_unit = F.upper(clean_text(unit))
    hours = F.when(clean_unit == "SEC", _col(value) / F.lit(3600.0)).otherwise(_col(value))
    return hours, clean_unit


def map_codes(
    code: Column | str, mapping: Mapping[str, int], default: int = DEFAULT_SETTINGS.unknown_key
) -> Column:
    """Map a cleaned, upper-cased text code to an integer; anything else, NULL too, gets ``default``."""
    cleaned = F.upper(clean_text(code))
    expr = None
    for name, value in mapping.items():
        expr = (F if expr is None else expr).when(cleaned == name, F.lit(value))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def flag_reliable(
    quantity: Column | str, limit: float = DEFAULT_SETTINGS.quantity_limit
) -> Column:
    """0 only for a quantity strictly above the limit; NULL and negative quantities give 1."""
    return F.when(_col(quantity) > F.lit(limit), F.lit(0)).otherwise(F.lit(1)).cast("int")


def lead_time_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (23:00 to 01:00 next day is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def extended_amount(qty: Column | str, rate: Column | str, places: int = 2) -> Column:
    """Quantity times rate rounded to ``places``; NULL when either side is NULL."""
    return round_to(_col(qty) * _col(rate), places)


def fiscal_year(d: Column | str, start_month: int = DEFAULT_SETTINGS.fiscal_start_month) -> Column:
    """Fiscal year named after the calendar year in which it ends."""
    d = _col(d)
    if start_month == 1:
        return F.year(d).cast("int")
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def fiscal_period(d: Column | str, start_month: int = DEFAULT_SETTINGS.fiscal_start_month) -> Column:
    """Month number within the fiscal year, 1 for the start month."""
    return (F.pmod(F.month(_col(d)) - F.lit(start_month), F.lit(12)) + 1).cast("int")


def is_working_day(d: Column | str) -> Column:
    """1 on Monday to Friday, 0 on weekends."""
    return F.when(F.weekday(_col(d)) < 5, 1).otherwise(0).cast("int")
