"""Strict parsers for staging strings. Surrounding spaces are ignored, and invalid values become null.

Spark's casts alone are too permissive: they skip tabs and line breaks, accept non-ASCII digits
and complete partial dates. Each cast is therefore guarded by a regex.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from tillroll.schemas import READ_PRICE, STORED_PRICE

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_SCIENTIFIC = _DECIMAL + r"[eE][+-]?[0-9]+"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def as_quantity(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(_matches_pattern(text, _INTEGER), text.try_cast("int"))


def as_price(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, rounding to six decimal places."""
    price = text.try_cast(READ_PRICE)
    # Short-circuit tiny values: rescaling 1e-999999999 would build a number with that many digits.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-7
    return when(_matches_pattern(text, _DECIMAL), price).when(
        _matches_pattern(text, _SCIENTIFIC), when(is_near_zero, 0).otherwise(price)
    )


def as_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss, without a time zone."""
    return when(_matches_pattern(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))


def as_stored_price(price: Column) -> Column:
    """Cast a price to the fact table's type, rounding to cents. Return null on overflow."""
    return price.try_cast(STORED_PRICE)


COLUMN_PARSERS = {
    "quantity": as_quantity,
    "unit_price": as_price,
    "invoice_date": as_timestamp,
}


def parse_columns(df: DataFrame, *names: str) -> DataFrame:
    """Parse the named staging columns into their types, defaulting to all of `COLUMN_PARSERS`.

    A single-row generator ensures each value is parsed only once. With a plain projection,
    predicate pushdown would copy the parsing expression into every filter on its result.
    """
    names = names or tuple(COLUMN_PARSERS)
    parsed_values = struct(
        *(COLUMN_PARSERS[name](col(name)).alias(name) for name in names)
    )
    passthrough_columns = [column for column in df.columns if column not in names]
    return df.select(*passthrough_columns, inline(array(parsed_values))).select(
        *df.columns
    )


def is_unreadable(name: str) -> Column:
    """Check whether the named staging column is non-null but fails to parse."""
    text = col(name)
    return text.isNotNull() & COLUMN_PARSERS[name](text).isNull()
