"""Helpers for running an operator as materialized steps, each of which Spark can retry after executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from litsieve.llm.memory import release_unused
from litsieve.llm.words import PIECE_BYTES
from litsieve.operators.scaling import prepare_lookup_join
from litsieve.session import temporary_settings
from litsieve.sources import scratch

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPARK_CONF = {
    # Each step is materialized to a table, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one text chunk, unless the session already configures a batch size.

    Spark defaults to 64 MB, and both the JVM and its Python workers retain several times the size of their largest
    batch. The setting is not restored because scores and tokens are evaluated lazily, when the caller writes them.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, PIECE_BYTES * 7 // 8)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch.scope` with shuffle file cleanup and skew join optimization enabled."""
    limit_arrow_batch_size(spark)
    with temporary_settings(spark, _SPARK_CONF), scratch.scope() as keep:
        yield keep
    # Arrow's pool would otherwise retain the memory used by collected results for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    release_unused(spark)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with :func:`scratch.stage`, then release the application's unused memory."""
    staged = scratch.stage(df)
    release_unused(df.sparkSession)
    return staged


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame with :func:`stage` and return it with its row count."""
    staged = stage(df)
    return staged, staged.count()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage a join input and broadcast it only if its row count is small. Assumes a few numeric columns."""
    return prepare_lookup_join(*stage_and_count(df))
