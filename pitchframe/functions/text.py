"""Locale-independent string formatting for columns."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_VELTKAMP_SPLITTER = float(2**27 + 1)
_MAX_FRACTIONAL_VALUE = float(2**50)


def format_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` in ``template`` from ``values``, defaulting to the column of that name.

    The result is null if any substituted value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat(*parts)


def format_or_unknown(value: Column) -> Column:
    """Cast ``value`` to a string, replacing null with a question mark."""
    return F.coalesce(value.cast("string"), F.lit("?"))


def format_fixed(value: Column, decimals: int) -> Column:
    """Format ``value`` to ``decimals`` places, rounding its exact binary value half to even.

    ``format_string`` and ``bround`` round the shortest decimal representation instead, which turns
    2.675 into 2.68 even though that double is below the midpoint.
    """
    rounded = (
        _round_half_even(value, float(10**decimals)) if decimals else F.rint(value)
    )
    return F.replace(F.format_number(rounded, decimals), F.lit(","))


def _round_half_even(value: Column, scale: float) -> Column:
    scaled = value * scale
    # Dekker's exact product recovers the rounding error, which separates true ties from false ones.
    split_product = value * _VELTKAMP_SPLITTER
    high_part = split_product - (split_product - value)
    rounding_error = (high_part * scale - scaled) + (value - high_part) * scale
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    adjusted = F.when(is_tie, scaled + 0.25 * F.signum(rounding_error)).otherwise(
        scaled
    )
    return F.when(
        F.abs(scaled) < _MAX_FRACTIONAL_VALUE, F.rint(adjusted) / scale
    ).otherwise(value)


def format_percent(fraction: Column, decimals: int) -> Column:
    """Format a fraction as a percentage, such as ``91.25%``."""
    return F.concat(format_fixed(fraction * 100.0, decimals), F.lit("%"))
