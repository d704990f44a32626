"""Helpers for inspecting broadcasts in Spark physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_broadcast_columns(df: DataFrame) -> set[str]:
    """Return the input column names of every BroadcastExchange in the physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan.getvalue()
    )
    return set(re.findall(r"(\w+)#", " ".join(broadcast_inputs)))
