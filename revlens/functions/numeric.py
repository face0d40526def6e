"""Exact rounding and percentage helpers.

Ratios of integer counts are rounded with integer arithmetic, so a value that is exactly
half-way always rounds up, whatever its binary floating-point form would be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double, unrounded; null when whole is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def ratio_round_half_up(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """scale * num / den rounded half-up to `places` decimals, for non-negative integers.

    Computed as floor((2 * scale * 10^places * num + den) / (2 * den)) / 10^places in
    exact integer arithmetic; null when den is 0 or null.
    """
    factor = 10**places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scaled = F.call_function("div", F.lit(2 * scale * factor) * n + d, F.nullif(F.lit(2) * d, F.lit(0)))
    return (scaled.cast("double") / F.lit(float(factor))).cast("double")


def percent_round_half_up(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 * part / whole rounded half-up to `places` decimals."""
    return ratio_round_half_up(part, whole, places, scale=100)


def decimal_round_half_up(value: Column | str, places: int) -> Column:
    """Round a decimal or double half-up on its decimal digits and return a double."""
    v = _col(value).cast("decimal(38,18)")
    return F.round(v, places).cast("double")


def round6(value: Column | str) -> Column:
    """Round to 6 places before comparing or ranking floating-point means."""
    return F.round(_col(value).cast("decimal(38,18)"), 6).cast("double")
