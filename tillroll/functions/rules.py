"""Business rules for filtering and validating rows, shared by batch and streaming jobs."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, when

from tillroll.functions.parsing import as_price, as_stored_price, is_unreadable
from tillroll.schemas import KEY_LENGTHS

# Invoice number prefix that marks a cancellation (case-sensitive).
CANCELLATION_PREFIX = "C"

# Placeholder for customers who gave no country. Their sales count in totals, but not in maps.
UNSPECIFIED_COUNTRY = "Unspecified"

# Stock codes or descriptions of administrative charges that are recorded as products.
ADMINISTRATIVE_NAMES = ("POSTAGE", "Manual", "DOTCOM POSTAGE")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def first_matching_label(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(default)
    )


def all_not_null(*names: str) -> Column:
    """Check whether all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def is_cancelled() -> Column:
    """Check whether the row is a cancellation.

    Returns null if invoice_no is null; such rows are neither cancelled nor non-cancelled.
    """
    return col("invoice_no").startswith(CANCELLATION_PREFIX)


def is_non_cancelled() -> Column:
    """Check whether the row has an invoice number and is not a cancellation."""
    return all_not_null("invoice_no") & ~is_cancelled()


def has_known_country() -> Column:
    """Check whether the country differs from `UNSPECIFIED_COUNTRY`. Return null if it is null."""
    return col("country") != UNSPECIFIED_COUNTRY


def is_too_long(key: str) -> Column:
    """Check whether the named key exceeds its maximum length in the star schema. Return false for null."""
    return all_not_null(key) & (length(key) > KEY_LENGTHS[key])


def is_loadable() -> Column:
    """Check whether the row is non-cancelled and all its keys are within the star schema's length limits."""
    return is_non_cancelled() & ~any_of(is_too_long(key) for key in KEY_LENGTHS)


def is_write_off() -> Column:
    """Check whether a parsed row is a stock write-off: non-cancelled with a negative quantity."""
    return is_non_cancelled() & (col("quantity") < 0)


def is_unpaid() -> Column:
    """Check whether a parsed row is non-cancelled and has a zero or negative price."""
    return is_non_cancelled() & (col("unit_price") <= 0)


def is_customer_sale() -> Column:
    """Check whether a parsed row is non-cancelled and has a customer ID and a positive quantity and price."""
    return (
        is_non_cancelled()
        & all_not_null("customer_id")
        & (col("quantity") > 0)
        & (col("unit_price") > 0)
    )


def is_fact_line() -> Column:
    """Check whether a parsed row is a customer sale with a stock code and a price that fits the fact table.

    The positive-price check runs before rounding, so 0.001 passes and is stored as 0.00.
    """
    return (
        all_not_null("stock_code")
        & is_customer_sale()
        & as_stored_price(col("unit_price")).isNotNull()
    )


def is_administrative(charge_names: Sequence[str] = ADMINISTRATIVE_NAMES) -> Column:
    """Check whether the stock code or description matches an administrative charge. Nulls are non-matches."""
    is_charge = col("stock_code").isin(*charge_names) | col("description").isin(
        *charge_names
    )
    return coalesce(is_charge, lit(False))


def domain_problems() -> dict[str, Column]:
    """Map each validated staging column to an expression giving its domain violation, or null if valid."""
    is_invalid_price = (
        all_not_null("unit_price")
        & as_stored_price(as_price(col("unit_price"))).isNull()
    )
    return {
        **{key: when(is_too_long(key), "too_long") for key in KEY_LENGTHS},
        "quantity": when(is_unreadable("quantity"), "bad_type"),
        "unit_price": when(is_invalid_price, "bad_type"),
        "invoice_date": when(is_unreadable("invoice_date"), "bad_type"),
    }


def has_domain_violation() -> Column:
    """Check whether any value in a staging row violates the star schema's type or length constraints."""
    return any_of(violation.isNotNull() for violation in domain_problems().values())
