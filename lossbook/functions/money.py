"""Rounding and aggregation of euro amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

# At or above this magnitude a double lacks cent precision, and scaling it could overflow.
_CENT_PRECISION_LIMIT = 1e15


def to_cents(amount: Column) -> Column:
    """Convert to cents, giving a whole number unless the amount has more than two decimal places.

    Doubles add whole numbers exactly up to 2**53, so sums of cents do not depend on row order.
    They are also faster than decimals and have no declared precision to overflow.
    """
    rounded_cents = rint(amount * 100)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)


def round_to_cents(amount: Column) -> Column:
    """Round the amount to two decimal places using half-even rounding."""
    return when(
        F.abs(amount) < _CENT_PRECISION_LIMIT, rint(amount * 100) / 100
    ).otherwise(amount)


def sum_or_zero(col: Column | str) -> Column:
    """Sum the column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def exact_sum(amount: Column) -> Column:
    """Sum the amounts, returning 0 if there are none. Exact for amounts in whole cents."""
    return sum_or_zero(to_cents(amount)) / 100
