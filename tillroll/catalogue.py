"""Registry of named queries. Each takes a SparkSession and a data folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.analysis import queries as analysis
from tillroll.incremental import queries as incremental
from tillroll.models import queries as models
from tillroll.plans import queries as plans
from tillroll.profiling import queries as profiling
from tillroll.quality import queries as quality
from tillroll.sketches import queries as sketches
from tillroll.star import queries as star
from tillroll.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    profiling,
    star,
    quality,
    analysis,
    incremental,
    streaming,
    sketches,
    models,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
