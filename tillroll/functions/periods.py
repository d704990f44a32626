"""Date arithmetic that doesn't depend on the session time zone.

Jobs represent days and months as integer indexes, so date differences are plain subtraction.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    floor,
    format_string,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    unix_date,
    year,
)


def day_index(timestamp_column: str = "invoice_date") -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(col(timestamp_column).cast("date"))


def week_index(timestamp: Column) -> Column:
    """Return the number of whole weeks since 1970-01-01."""
    return floor(unix_date(timestamp.cast("date")) / 7).cast("int")


def month_index(timestamp_column: str = "invoice_date") -> Column:
    """Return the number of months since January of year 0."""
    return year(timestamp_column) * 12 + month(timestamp_column) - 1


def _year(month_column: str) -> Column:
    return floor(col(month_column) / 12)


def _month_of_year(month_column: str) -> Column:
    return col(month_column) % 12 + 1


def month_label(month_column: str = "month") -> Column:
    """Format a month index as yyyy-MM."""
    return format_string("%04d-%02d", _year(month_column), _month_of_year(month_column))


def year_label(month_column: str = "month") -> Column:
    """Format a month index as a four-digit year."""
    return format_string("%04d", _year(month_column))


def month_name(month_column: str = "month") -> Column:
    """Return the English month name for a month index."""
    return date_format(
        make_date(lit(2000), _month_of_year(month_column), lit(15)), "MMMM"
    )


def hour_start(timestamp_column: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = col(timestamp_column).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp_column))
