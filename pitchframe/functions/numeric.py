"""Numeric expressions with explicit null and NaN handling."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite; false for null, NaN and infinite values."""
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to [``low``, ``high``]. Null and NaN return null rather than a bound."""
    # Spark sorts NaN above infinity, and ``least`` and ``greatest`` skip nulls.
    return F.when(
        value <= math.inf, F.greatest(F.lit(low), F.least(F.lit(high), value))
    )


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + F.exp(-value))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, using a denominator of at least 1 so that 0 / 0 returns 0."""
    return numerator / F.greatest(denominator, F.lit(1))
