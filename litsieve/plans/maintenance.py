"""Maintenance jobs that clean up corpus rows that regular updates do not remove."""

from pyspark.sql import DataFrame

from litsieve.operators.batches import extract_deleted_keys
from litsieve.operators.merge import KeySet, merge_batch, semi_join_on_key
from litsieve.operators.quality import deduplicate_with_counts, find_duplicate_keys
from litsieve.sources import scratch
from litsieve.sources.keyed import KeyedTable
from litsieve.sources.store import MAIN, Store

# Audit tables from the last repair: the removed null-key rows, and the distinct rows of each duplicate key.
KEYLESS = "keyless"
REPEATED = "repeated"

# Audit table of the rows removed by the last deletion job.
WITHDRAWN = "withdrawn"


@scratch.scope()
def repair_keys(store: Store) -> None:
    """Publish the corpus without exact duplicates or the null-key rows that accumulate when batches are replayed.

    All distinct versions of a pmid are kept, because the table does not record which is newer.
    Only rows with duplicate keys are shuffled.
    """
    with store.draft("repair") as draft:
        corpus = draft.read(MAIN)
        duplicate_keys = scratch.stage(find_duplicate_keys(corpus))
        draft.replace(KEYLESS, corpus.filter("pmid IS NULL"))
        draft.replace(
            REPEATED, deduplicate_with_counts(semi_join_on_key(corpus, duplicate_keys))
        )
        deduplicated = draft.read(REPEATED).drop("copies")
        draft.replace(
            MAIN,
            merge_batch(
                corpus.filter("pmid IS NOT NULL"), duplicate_keys, deduplicated
            ),
        )


@scratch.scope()
def apply_deletions(store: Store, pages: DataFrame) -> None:
    """Publish the corpus without the citations listed in the pages' deletion notices."""
    deleted_keys = KeySet(extract_deleted_keys(pages))
    with store.draft("deletions") as draft:
        corpus = draft.read(MAIN)
        draft.replace(WITHDRAWN, deleted_keys.members(corpus))
        KeyedTable(draft, MAIN, "pmid", corpus.schema).revise(
            deleted_keys, deleted_keys.others, corpus.limit(0)
        )


def lay_out(store: Store, key: str = "pmid") -> None:
    """Rewrite the main table range-partitioned by key, so that updates touch few files."""
    with store.draft("lay out") as draft:
        corpus = draft.read(MAIN)
        KeyedTable(draft, MAIN, key, corpus.schema).replace(corpus)
