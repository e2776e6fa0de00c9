"""Merge deliveries into the corpus.

A merge deletes every corpus row whose key is in the batch, regardless of label, then inserts the batch's relevant
rows. This removes revised citations that are no longer relevant. The corpus is a multiset:
rows are never deduplicated, and null keys never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    shiftright,
)
from pyspark.sql.types import IntegralType

from litsieve.operators.scaling import is_broadcastable, prepare_lookup_join


class KeySet:
    """The non-null values of a key column, sized once so that membership tests can avoid a shuffle.

    Integer keys are packed into one bitmap per 64 consecutive values. Citation ids are dense, so even the
    full set is small enough to broadcast. Only sets that exceed the broadcast limit are shuffled.
    """

    def __init__(self, df: DataFrame, key: str = "pmid"):
        self.rows = df.select(key).dropna()
        if isinstance(df.schema[key].dataType, IntegralType):
            block = shiftright(key, 6)
            bit_index = col(key).bitwiseAND(63).cast("int")
            bitmap = bit_or(
                call_function("shiftleft", lit(1).cast("bigint"), bit_index)
            )
            bitmaps = self.rows.groupBy(block.alias("key_block")).agg(
                bitmap.alias("key_bits")
            )
            row_count = self.rows.count()
            self._table = prepare_lookup_join(
                bitmaps, row_count if is_broadcastable(row_count) else bitmaps.count()
            )
            self._holds = (block == col("key_block")) & (
                bit_get("key_bits", bit_index) == 1
            )
        else:
            row_count, key_bytes = self.rows.agg(
                count("*"), F.sum(octet_length(col(key).cast("string")))
            ).first()
            self._table = prepare_lookup_join(
                self.rows.toDF("key_value").distinct(), row_count, key_bytes or 0
            )
            self._holds = col(key) == col("key_value")

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return df.join(self._table, self._holds, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        return df.join(self._table, self._holds, "left_anti")


def common_keys(left: DataFrame, right: DataFrame, key: str = "pmid") -> DataFrame:
    """Return the distinct keys present in both DataFrames, treating nulls as equal.

    A single aggregation over the union shuffles each key once per task, regardless of duplicates.
    """
    tagged_keys = left.select(key, lit(1).alias("side")).unionByName(
        right.select(key, lit(2).alias("side"))
    )
    return (
        tagged_keys.groupBy(key)
        .agg(bit_or("side").alias("sides"))
        .filter("sides = 3")
        .select(key)
    )


def drop_superseded(
    corpus: DataFrame, batch: DataFrame, key: str = "pmid"
) -> DataFrame:
    """Remove every row whose key is in the batch."""
    return KeySet(batch, key).others(corpus)


def semi_join_on_key(left: DataFrame, right: DataFrame, key: str = "pmid") -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``: the complement of :func:`drop_superseded`."""
    return KeySet(right, key).members(left)


def merge_batch(
    corpus: DataFrame, batch: DataFrame, relevant: DataFrame, key: str = "pmid"
) -> DataFrame:
    """Delete all keys in ``batch`` from the corpus and insert the batch's ``relevant`` rows."""
    return drop_superseded(corpus, batch, key).unionByName(relevant)


def mark_changes(
    before: DataFrame, after: DataFrame, changes: DataFrame, key: str = "pmid"
) -> DataFrame:
    """Return the corpus ``after`` a merge, with an ``in_changes`` flag that is true for inserted rows."""
    unchanged = drop_superseded(after.dropna(subset=key), changes, key).unionByName(
        before.filter(isnull(key))
    )
    return unchanged.withColumn("in_changes", lit(False)).unionByName(
        changes.withColumn("in_changes", lit(True))
    )


def get_latest_runs(deliveries: DataFrame) -> DataFrame:
    """Return the highest ``run_id`` for each delivered ``pmid``."""
    return (
        deliveries.filter("pmid IS NOT NULL")
        .groupBy("pmid")
        .agg(F.max("run_id").alias("run_id"))
    )


def drop_outdated(
    df: DataFrame, latest_runs: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Remove the rows whose pmid has a later run in ``latest_runs``. A null ``run_id`` precedes every run.

    The result matches merging the runs sequentially, so any number of runs can be applied with one join.
    """
    lookup = prepare_lookup_join(
        latest_runs.selectExpr("pmid AS newest_pmid", "run_id AS newest_run"), key_count
    )
    return df.join(
        lookup,
        expr("pmid = newest_pmid AND (run_id IS NULL OR run_id < newest_run)"),
        "left_anti",
    )
