"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapedeck.queries import (
    audit,
    estimates,
    files,
    gold,
    ingestion,
    quality,
    silver,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every function in this package whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            files,
            quality,
            silver,
            gold,
            audit,
            streams,
            estimates,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
