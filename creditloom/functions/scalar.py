"""Row-level expressions with explicit handling of missing values, division by zero and overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    nanvl,
    try_divide,
    when,
)

DAYS_PER_YEAR = 365

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark otherwise treats NaN as larger than any number."""
    return nanvl(value, lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), _to_column(value))


def finite_or_zero(value: ColumnOrName) -> Column:
    return coalesce(finite_or_null(value), lit(0.0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null on a missing operand, division by zero or overflow."""
    return finite_or_null(try_divide(numerator, denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    return try_divide(100.0 * _to_column(part), total)


def exceeds(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left > right``, or false if either side is null or NaN."""
    return coalesce(nan_to_null(left) > nan_to_null(right), lit(False))


def days_to_years(days: ColumnOrName) -> Column:
    """Convert a day offset (negative for past dates) to elapsed years."""
    return -_to_column(days) / DAYS_PER_YEAR


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute numerically stable cross-entropy from log-odds and a label between 0 and 1."""
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return softplus - label * log_odds


def predict_label(score: ColumnOrName, threshold: float) -> Column:
    """Return 1 for scores above the threshold and 0 for scores at or below it."""
    return (_to_column(score) > threshold).cast("int")


def verdict(prediction: ColumnOrName) -> Column:
    expected_to_repay = _to_column(prediction) == 0
    return when(expected_to_repay, "expected to repay").otherwise(
        "WARNING: expected to default"
    )
