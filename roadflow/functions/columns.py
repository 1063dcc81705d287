"""Small helpers for writing column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining ``expression`` into downstream filters and projections.

    Predicate pushdown inlines a derived column into every filter that uses it, which would parse each
    timestamp or payload several times. Spark does not inline through a generator.
    """
    return F.explode(F.array(expression))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(
    rules: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
