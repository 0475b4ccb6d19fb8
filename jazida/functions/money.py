"""Monetary amounts, stored as exact decimals with cent precision."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zeroifnull

MONEY = "decimal(18,2)"

_CENT = Decimal("0.01")


def round_to_cents(amount: Column) -> Column:
    """Round an amount half up to cents."""
    return amount.cast(MONEY)


def finite_or_zero(number: str) -> Column:
    """Replace null, infinity and NaN with zero in a floating-point column."""
    return when(F.abs(number) < float("inf"), col(number)).otherwise(0.0)


def sum_money(amount_col: str, condition: Column | None = None) -> Column:
    """Sum a money column over rows matching an optional condition; return zero if none match.

    Sums integer cents because Spark would use its slow, arbitrary-precision form for a decimal sum.
    """
    cents = expr(f"bigint({amount_col} * 100)")
    filtered_cents = cents if condition is None else when(condition, cents)
    return round_to_cents(zeroifnull(F.sum(filtered_cents)) * _CENT)
