"""Text normalization for comparing descriptions regardless of case and spacing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def fold(text: Column) -> Column:
    """Uppercase ASCII letters, collapse repeated spaces and trim surrounding spaces.

    Non-ASCII letters keep their case, because Unicode case mapping can change a string's length.
    """
    uppercased = translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return trim(regexp_replace(uppercased, " {2,}", " "))
