"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxframe.plans import (
    evaluation,
    exploration,
    ingestion,
    pictures,
    streams,
    training_data,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in (
            ingestion,
            exploration,
            training_data,
            pictures,
            evaluation,
            streams,
        )
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }
