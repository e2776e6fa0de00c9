"""Streaming monitors for deliveries and downloads: alerts, a version archive, hourly counts and completed downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from litsieve.functions.text import fingerprint
from litsieve.operators.classify import Classifier, classify, select_relevant
from litsieve.operators.merge import KeySet
from litsieve.operators.monitoring import hourly_counts
from litsieve.operators.paging import (
    find_complete_downloads,
    aggregate_page_counts,
    audit_page_chunks,
    with_reported_count,
)
from litsieve.operators.search import Searches
from litsieve.operators.versions import deduplicate_versions
from litsieve.schema import CITATION_COLUMNS, FEATURES
from litsieve.sources import scratch
from litsieve.sources.keyed import KeyedTable
from litsieve.sources.pages import split_page_rows
from litsieve.sources.store import Draft, Store
from litsieve.streaming.sink import append_new_keys, publish_batches

ALERTS = "alerts"
VERSIONS = "versions"
COUNTS = "counts"
COMPLETE_DOWNLOADS = "complete_downloads"

# Tracks the requests and page copies received so far, without their XML payloads.
_ARRIVALS = "arrivals"


def stream_alerts(
    store: Store,
    deliveries: DataFrame,
    searches: Searches,
    model: Classifier,
    *,
    interval: str | None = None
) -> StreamingQuery:
    """Append an alert when a relevant citation first matches a search, deduplicated by pmid and search name."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        matches = searches.hit_rows(
            select_relevant(batch_df, model), "pmid", "record_id"
        )
        alerts = matches.groupBy("search_name", "pmid").agg(
            F.min("record_id").alias("record_id")
        )
        append_new_keys(draft, ALERTS, alerts, ["pmid", "search_name"])

    valid_deliveries = deliveries.filter("pmid IS NOT NULL").select(
        "record_id", "pmid", *FEATURES
    )
    return publish_batches(valid_deliveries, store, apply_batch, interval)


def stream_archive(
    store: Store, deliveries: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct citation version once, deduplicated by pmid and ``digest``."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        versions = deduplicate_versions(batch_df).withColumn(
            "digest", fingerprint(CITATION_COLUMNS)
        )
        append_new_keys(draft, VERSIONS, versions, ["pmid", "digest"])

    return publish_batches(
        deliveries.select(*CITATION_COLUMNS, "record_id"), store, apply_batch, interval
    )


def stream_counts(
    store: Store,
    deliveries: DataFrame,
    model: Classifier,
    *,
    interval: str | None = None
) -> StreamingQuery:
    """Maintain running counts of delivered, relevant and null-key rows per run and hour."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        counts = hourly_counts(classify(batch_df, model))
        if draft.has(COUNTS):
            sum_exprs = (
                F.sum(name).alias(name)
                for name in ("delivered", "relevant", "bad_keys")
            )
            counts = (
                draft.read(COUNTS)
                .unionByName(counts)
                .groupBy("run_id", "hour_start")
                .agg(*sum_exprs)
            )
        draft.replace(COUNTS, counts)

    return publish_batches(
        deliveries.select("run_id", "parsed_at", "pmid", *FEATURES),
        store,
        apply_batch,
        interval,
    )


def stream_completion(
    store: Store, downloads: DataFrame, files: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of downloads whose pages have all arrived intact. Requests and pages may arrive in any order.

    Each file is parsed once, and each micro-batch re-evaluates only the downloads it affects.
    """
    requests = with_reported_count(downloads).filter("pages IS NOT NULL")
    chunks = audit_page_chunks(
        split_page_rows(
            files.select(
                "download_id", "file_id", "file_name", "fetched_at", "file_text"
            )
        )
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        events = scratch.stage(batch_df)
        arrivals = KeyedTable(draft, _ARRIVALS, "download_id", events.schema)
        keys = KeySet(events, "download_id")
        combined_events = keys.members(arrivals.near(events)).union(events)
        completed = find_complete_downloads(
            combined_events.filter("page IS NULL").select(*requests.columns),
            aggregate_page_counts(
                combined_events.filter("page IS NOT NULL").select(*chunks.columns)
            ),
        )
        KeyedTable(draft, COMPLETE_DOWNLOADS, "download_id", completed.schema).revise(
            keys, keys.others, completed
        )
        arrivals.append(events)

    return publish_batches(
        requests.unionByName(chunks, allowMissingColumns=True),
        store,
        apply_batch,
        interval,
    )
