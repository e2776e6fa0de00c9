"""Streaming jobs that build and update the corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from litsieve.operators.batches import stage_citations
from litsieve.operators.classify import Classifier, select_relevant
from litsieve.operators.merge import KeySet, drop_outdated, get_latest_runs
from litsieve.operators.normalize import normalize
from litsieve.operators.scaling import repartition_for_explode
from litsieve.schema import CITATION_COLUMNS, CORPUS_SCHEMA, CORPUS_WITH_RUN_ID_SCHEMA
from litsieve.sources import files, scratch
from litsieve.sources.keyed import KeyedTable
from litsieve.sources.pages import (
    list_skipped_page_names,
    read_named_pages,
    stream_page_names,
)
from litsieve.sources.store import MAIN, QUARANTINE, Draft, Store
from litsieve.streaming.sink import append_rows, publish_batches

# Tracks the runs that delivered each pmid. Includes retracted pmids so that late-arriving rows cannot reinsert them.
DELIVERED_KEYS = "delivered_keys"

# Tracks pages that the file stream skipped and that were ingested separately.
_SKIPPED_PAGES = "overlooked_pages"


def stream_build(
    store: Store,
    xml_folder: str,
    model: Classifier,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify pages as they arrive in a folder and append the relevant records with their ``file_name``.

    Invalid pages are quarantined. Each page must be written atomically under a new file name. Empty pages and names
    starting with ``_`` or ``.`` do not trigger a micro-batch; they are picked up by the next batch or on restart.
    """
    xml_folder = files.require_existing_path(store.spark, xml_folder)

    def apply_batch(draft: Draft, file_names: DataFrame) -> None:
        if skipped_names := list_skipped_page_names(store.spark, xml_folder):
            unprocessed_names = store.spark.createDataFrame(
                pa.table({"file_name": skipped_names})
            )
            if draft.has(_SKIPPED_PAGES):
                unprocessed_names = scratch.stage(
                    unprocessed_names.subtract(draft.read(_SKIPPED_PAGES))
                )
            append_rows(draft, _SKIPPED_PAGES, unprocessed_names, "file_name")
            file_names = file_names.union(unprocessed_names)
        batch = stage_citations(
            read_named_pages(
                repartition_for_explode(file_names, "file_name"), xml_folder
            )
        )
        append_rows(
            draft,
            MAIN,
            select_relevant(normalize(batch.records(), keep=["file_name"]), model),
            "pmid",
        )
        append_rows(draft, QUARANTINE, batch.bad_pages(), "file_name")

    if MAIN not in store.latest().folders:
        with store.draft("stream") as draft:
            draft.link(MAIN, [], f"file_name string, {CORPUS_SCHEMA}")
    if list_skipped_page_names(store.spark, xml_folder):
        with scratch.scope(), store.draft("stream") as draft:
            apply_batch(draft, store.spark.read.schema("file_name string").parquet())
    return publish_batches(
        stream_page_names(store.spark, xml_folder, files_per_batch),
        store,
        apply_batch,
        interval,
    )


def stream_update(
    store: Store,
    deliveries: DataFrame,
    model: Classifier,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge deliveries into the main table, keeping the relevant rows from each pmid's highest ``run_id``.

    Rows may arrive out of order. Each micro-batch reads only the files whose pmid range covers one of its
    pmids, and rewrites only those that contain a match.
    """

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_runs, key_count = scratch.stage_and_count(get_latest_runs(batch_df))
        corpus = KeyedTable(
            draft, MAIN, "pmid", draft.read(MAIN, CORPUS_WITH_RUN_ID_SCHEMA).schema
        )
        history = KeyedTable(draft, DELIVERED_KEYS, "pmid", batch_runs.schema)
        batch_keys = KeySet(batch_runs)
        existing_runs = history.near(batch_runs).union(
            corpus.near(batch_runs).select("pmid", "run_id")
        )
        latest_runs = get_latest_runs(
            batch_keys.members(existing_runs).union(batch_runs)
        )
        new_rows = select_relevant(
            drop_outdated(batch_df, latest_runs, key_count), model
        )
        corpus.revise(
            batch_keys, lambda df: drop_outdated(df, latest_runs, key_count), new_rows
        )
        history.append(batch_runs)

    return publish_batches(
        deliveries.select(*CITATION_COLUMNS, "run_id"), store, apply_batch, interval
    )
