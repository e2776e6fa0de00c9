"""Exactly-once streaming sink that commits one snapshot per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from litsieve.operators.merge import KeySet
from litsieve.sources import scratch
from litsieve.sources.keyed import KeyedTable
from litsieve.sources.store import Draft, Store


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[Draft, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch as a snapshot of the store.

    Each snapshot records its batch ID, so an already committed batch that Spark replays on restart is skipped.
    ``interval`` is the trigger interval, such as "10 minutes". If unset, the query processes available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.latest().state.get("stream_batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The stream's checkpoint is older than the tables in {store.path}"
            )
        if batch_id > last_committed_id:
            with scratch.scope(), store.draft("stream") as draft:
                apply_batch(draft, batch_df)
                draft.remember(stream_batch=batch_id)

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.path}/_checkpoint"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def append_rows(draft: Draft, table_name: str, df: DataFrame, key_col: str) -> None:
    """Append rows to a table clustered by ``key_col``, compacting small files as it grows."""
    KeyedTable(draft, table_name, key_col, df.schema).append(df)


def append_new_keys(
    draft: Draft, table_name: str, df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Append the rows whose key is not already in the table. ``df`` must be unique on ``key_cols``.

    The table is clustered by the first key column. Only the key columns of files whose key range overlaps the
    batch are read, and only the rows that match the batch on that first column are shuffled.
    """
    table = KeyedTable(draft, table_name, key_cols[0], df.schema)
    if draft.has(table_name):
        df = scratch.stage(df)
        existing_keys = KeySet(df, key_cols[0]).members(
            table.near(df).select(*key_cols)
        )
        df = df.join(existing_keys, list(key_cols), "left_anti")
    table.append(df)
