"""Order-independent sums and means that ignore null and non-finite values.

A floating-point mean of 0.6 and 0.8 can fall on either side of 0.70 depending on partitioning,
which can trigger or suppress an alert. Values are therefore summed as fixed-point integers
(millionths). These are stored as doubles: sums are exact up to 2**53, about nine billion
congestion readings per group, and beyond that lose precision instead of overflowing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.columns import ColumnOrName, column

READING_SCALE = 6
KPI_SCALE = 9

# rint rounds half to even; scaling by 1 + 2**-52 makes it round half away from zero.
_ROUNDING_CORRECTION = 1 + 2**-52


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def to_fixed_point(value: ColumnOrName, scale: int = READING_SCALE) -> Column:
    """Convert a finite value to fixed point by multiplying by ``10**scale`` and rounding."""
    return F.rint(finite_or_null(value) * (10.0**scale * _ROUNDING_CORRECTION))


def fast_round(value: ColumnOrName, scale: int) -> Column:
    """Round a finite value to ``scale`` decimal places without the cost of decimal arithmetic."""
    return to_fixed_point(value, scale) / 10.0**scale


def fixed_point_mean(
    scaled_sum: ColumnOrName, count: ColumnOrName, scale: int = READING_SCALE
) -> Column:
    """Compute the unscaled mean from a sum of ``to_fixed_point`` values and their count."""
    return F.try_divide(column(scaled_sum), column(count) * 10.0**scale)


def exact_sum(value: ColumnOrName, scale: int = READING_SCALE) -> Column:
    """Aggregate: return the exact sum of the finite values, each rounded to ``scale`` decimal places."""
    return F.sum(to_fixed_point(value, scale)) / 10.0**scale


def finite_mean(value: ColumnOrName) -> Column:
    """Aggregate: return the floating-point mean of the finite values. Use only for informational metrics."""
    return F.avg(finite_or_null(value))


def count_sum(value: ColumnOrName) -> Column:
    """Aggregate: sum device-reported counts, saturating at the 64-bit limits if huge error codes cause overflow.

    A plain sum would fail on overflow, so one reading could permanently block every rebuild and stream.
    A null result would be ignored by downstream sums, whose totals would then appear valid.
    """
    approx_sum = F.sum(column(value).cast("double"))
    return F.coalesce(
        F.try_sum(value),
        F.when(approx_sum >= 0, 2**63 - 1).when(approx_sum < 0, -(2**63)),
    )


def clamp_to_unit(value: Column) -> Column:
    """Clamp a value to the range [0, 1]."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))
