"""Predefined jobs and reports over a folder of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs write under the ``output`` folder and return the published data. If ``output`` is not set, they use new folders
under ``spark.checkpoint.dir`` and log the paths. Input tables are never modified.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from litsieve.queries import (
    content,
    corpus,
    downloads,
    history,
    ingest,
    learning,
    scoring,
    searches,
    streams,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (
        ingest,
        downloads,
        corpus,
        history,
        searches,
        scoring,
        content,
        learning,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
