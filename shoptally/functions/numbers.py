"""Numeric helpers for safe division, non-finite values and monetary comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Absolute tolerance for comparing monetary totals.
HALF_CENT = 0.005


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning 0 unless the denominator is positive."""
    divisor = col(denominator)
    return when(divisor > 0, col(numerator) / divisor).otherwise(0.0)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def money_differs(left: str, right: str) -> Column:
    """Check whether two monetary amounts differ by more than half a cent."""
    return (col(left) != col(right)) & (F.abs(col(left) - col(right)) > HALF_CENT)
