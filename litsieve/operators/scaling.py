"""Skew-tolerant joins, windows and running totals."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from litsieve.sources import scratch

# Broadcast row limit. A table of this size with a few numeric columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 2_000_000

# Maximum total size of the string data in a broadcast table.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Keys with more rows than this are hot keys, too large for a single task.
HOT_KEY_ROWS = 500_000


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a row explosion, since Spark would otherwise size the tasks by their small input."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows`` or ``MAX_BROADCAST_BYTES``."""
    table = df.limit(max_rows + 1).toArrow()
    return (
        table
        if table.num_rows <= max_rows and table.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def is_broadcastable(row_count: int, text_bytes: int = 0) -> bool:
    """Return whether a table with a few numeric columns and ``text_bytes`` of string data fits the broadcast limits."""
    return row_count <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_BYTES


def prepare_lookup_join(
    lookup: DataFrame, row_bound: int | None = None, text_bytes: int = 0
) -> DataFrame:
    """Prepare an aggregated lookup table for a join on potentially skewed keys.

    If it is known to be small, it is broadcast to avoid shuffling the other side. Otherwise it is
    rebalanced: adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, which is not the case for a side that was just aggregated by the join key.
    """
    if row_bound is not None and is_broadcastable(row_bound, text_bytes):
        return broadcast(lookup)
    return lookup.hint("rebalance")


def prepare_shuffle_join(lookup: DataFrame) -> DataFrame:
    """Like :func:`prepare_lookup_join`, but force a sort-merge join so that neither side is broadcast.

    Broadcasts go through the driver. In a loop, that cost is paid on every iteration, however small the table is.
    """
    return prepare_lookup_join(lookup).hint("merge")


def with_running_totals(
    df: DataFrame,
    block: Column,
    order: Sequence[Column],
    totals: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals over ``order``, including the current row, without a single-partition sort.

    ``block`` partitions the rows and must be non-decreasing along ``order``. Each block is summed independently,
    and only the per-block totals are accumulated across blocks. Totals restart for each ``within`` group.
    """
    keys = [*within, "_block"]
    df = df.withColumns({"_block": block, **totals})
    preceding_blocks = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in totals))
    offsets = offsets.select(
        *keys,
        *(
            F.sum(name).over(preceding_blocks).alias(f"_before_{name}")
            for name in totals
        ),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns({name: F.sum(name).over(running_window) for name in totals})
        .join(offsets, keys)
        .withColumns(
            {name: col(name) + coalesce(f"_before_{name}", lit(0)) for name in totals}
        )
        .drop("_block", *(f"_before_{name}" for name in totals))
    )


def with_range_blocks(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a ``block`` column identifying range partitions of similar size, for :func:`with_running_totals`.

    The range boundaries are sampled, so the result is staged to keep them consistent across reads.
    """
    return scratch.stage(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def with_previous_value(
    df: DataFrame, key: str, order: Sequence[str], block: Column, value: Column
) -> DataFrame:
    """Add a ``previous`` column containing the ``value`` of the preceding row with the same non-null key.

    Hot keys are sub-partitioned by ``block``, which must be non-decreasing along ``order``. Only the
    first and last rows of each block are then shuffled to a single task.
    """
    key_window = Window.partitionBy(key).orderBy(*order)
    key_counts = df.groupBy(key).count()
    hot_keys, num_hot_keys = scratch.stage_and_count(
        key_counts.filter(col("count") > HOT_KEY_ROWS).select(key)
    )
    if not num_hot_keys:
        return df.withColumn("previous", lag(value).over(key_window))

    skewed, non_skewed = (
        df.join(prepare_lookup_join(hot_keys, num_hot_keys), key, how)
        for how in ("left_semi", "left_anti")
    )
    block_window = Window.partitionBy(key, block).orderBy(*order)
    is_first = lag(key).over(block_window).isNull()
    is_last = lead(key).over(block_window).isNull()
    lagged = skewed.withColumns(
        {
            "previous": lag(value).over(block_window),
            "_is_first": is_first,
            "_is_edge": is_first | is_last,
        }
    )
    boundary_window = Window.partitionBy(key, when(~col("_is_edge"), block)).orderBy(
        *order
    )
    previous_value = when(col("_is_first"), lag(value).over(boundary_window)).otherwise(
        col("previous")
    )
    skewed = lagged.withColumn("previous", previous_value).drop("_is_first", "_is_edge")
    return (
        non_skewed.withColumn("previous", lag(value).over(key_window))
        .unionByName(skewed)
        .select(*df.columns, "previous")
    )
