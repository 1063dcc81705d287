"""Threshold rules for classifying a congestion index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.columns import ColumnOrName, column
from roadflow.functions.measures import finite_or_null

NORMAL = "NORMAL"
BUSY = "BUSY"
CRITICAL = "CRITICAL"

# Exclusive lower bounds for a busy reading, a critical reading, and a window mean that triggers an alert.
BUSY_THRESHOLD = 0.6
CRITICAL_THRESHOLD = 0.85
ALERT_THRESHOLD = 0.70


def congestion_status(
    congestion: ColumnOrName,
    busy_threshold: float = BUSY_THRESHOLD,
    critical_threshold: float = CRITICAL_THRESHOLD,
) -> Column:
    """Classify a reading as NORMAL, BUSY or CRITICAL. Null and non-finite values are NORMAL."""
    value = finite_or_null(congestion)
    return (
        F.when(value > critical_threshold, CRITICAL)
        .when(value > busy_threshold, BUSY)
        .otherwise(NORMAL)
    )


def congestion_flag(
    mean_congestion: ColumnOrName, threshold: float = ALERT_THRESHOLD
) -> Column:
    """Classify a window's mean congestion as CRITICAL or NORMAL. A null mean is NORMAL."""
    return F.when(column(mean_congestion) > threshold, CRITICAL).otherwise(NORMAL)


def has_flag(flag: str = CRITICAL) -> Column:
    """Check whether a KPI row's ``critical_flag`` exactly matches ``flag``."""
    return F.col("critical_flag") == flag
