"""Exact decimal arithmetic. Amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when
from pyspark.sql.types import DecimalType

from tillroll.schemas import MONEY, READ_PRICE


def line_amount() -> Column:
    """Return quantity multiplied by unit price."""
    return col("quantity") * col("unit_price")


def units_amount(units: Column) -> Column:
    """Multiply aggregated units by their shared unit price, without rounding.

    Prices have low cardinality, so summing units per price first avoids most decimal arithmetic.
    """
    return units.cast(DecimalType(19, 0)) * col("unit_price")


def round_money(amount: Column) -> Column:
    """Round an amount to two decimal places, with ties away from zero (HALF_UP)."""
    return amount.cast(MONEY)


def total(value: Column, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching the optional `condition`, returning 0 instead of null if none match."""
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def ratio(
    numerator: Column, denominator: Column, decimals: int = READ_PRICE.scale
) -> Column:
    """Divide and round once to two decimal places (HALF_UP). Return null for a zero denominator.

    Spark's decimal division rounds at the sixth decimal, which would turn 0.0049999996 into
    0.005 and then into 0.01. Truncating the quotient to three decimals avoids this double rounding.
    `decimals` is the maximum scale of the operands; a lower scale allows larger values.
    """
    # The widest type that Spark can multiply by 1000 without precision loss.
    operand_type = DecimalType(33, decimals)
    scaled_numerator = numerator.cast(operand_type) * 1000
    divisor = nullif(denominator.cast(operand_type), lit(0))
    return round_money(
        (scaled_numerator - scaled_numerator % divisor) / (divisor * 1000)
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return one count or monetary amount as a percentage of another, rounded like `ratio`."""
    return ratio(round_money(numerator) * 100, denominator, MONEY.scale)


def growth_percentage(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `current`, or null if `previous` is null or zero."""
    return percentage(current - previous, previous)
