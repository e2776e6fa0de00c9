"""End-to-end pipelines, from search to published corpus.

The run date is committed in the same snapshot as the run's tables, so this watermark cannot advance past changes
that were downloaded but never merged.
"""

from datetime import date

from litsieve.operators.batches import Batch, stage_citations
from litsieve.operators.classify import Classifier
from litsieve.operators.dates import change_window
from litsieve.operators.search import Terms
from litsieve.plans.corpus import merge_into_corpus, write_corpus
from litsieve.plans.download import (
    IncompleteDownloadError,
    finish_download,
    start_download,
)
from litsieve.plans.recipe import Recipe
from litsieve.sources import scratch
from litsieve.sources.paged import PagedSource, SearchRequest
from litsieve.sources.pages import PageFolder
from litsieve.sources.store import Store


@scratch.scope()
def setup_from_search(
    source: PagedSource,
    terms: Terms,
    model: Classifier | str,
    corpus_path: str,
    download_folder: str,
    today: date,
    *,
    recipe: Recipe = Recipe(),
    state_path: str | None = None,
    parallelism: int | None = None,
) -> Store:
    """Run the initial load: download the search results and publish the relevant records as the main table."""
    recipe.check(source.spark)
    store = Store(source.spark, corpus_path, state_path)
    batch, _ = _download_batch(
        source, SearchRequest(terms), download_folder, today, parallelism
    )
    with store.draft("setup") as draft:
        write_corpus(draft, batch, model, recipe)
        draft.remember(run_date=today)
    return store


@scratch.scope()
def refresh_from_search(
    source: PagedSource,
    terms: Terms,
    model: Classifier | str,
    corpus_path: str,
    download_folder: str,
    today: date,
    changes_path: str | None = None,
    *,
    recipe: Recipe = Recipe(),
    state_path: str | None = None,
    parallelism: int | None = None,
) -> Store:
    """Run an incremental load: download search results changed since the last run and merge them into the corpus."""
    recipe.check(source.spark)
    store = Store(source.spark, corpus_path, state_path)
    request = SearchRequest(terms, change_window(store.latest().run_date, today))
    batch, batch_id = _download_batch(
        source, request, download_folder, today, parallelism
    )
    with store.draft("refresh") as draft:
        merge_into_corpus(draft, batch, batch_id, model, recipe, changes_path)
        draft.remember(run_date=today)
    return store


@scratch.scope()
def backfill(
    source: PagedSource,
    new_terms: Terms,
    old_terms: Terms,
    model: Classifier | str,
    corpus_path: str,
    download_folder: str,
    today: date,
    changes_path: str | None = None,
    *,
    recipe: Recipe = Recipe(),
    state_path: str | None = None,
    parallelism: int | None = None,
) -> Store:
    """Download and merge the records that match ``new_terms`` but not ``old_terms``.

    The run date does not advance, because changes to the old search's records have not been fetched.
    """
    recipe.check(source.spark)
    store = Store(source.spark, corpus_path, state_path)
    request = SearchRequest(new_terms, excluding=old_terms)
    batch, batch_id = _download_batch(
        source, request, download_folder, today, parallelism
    )
    if store.latest().state.get("merged_batch") != batch_id:
        with store.draft("backfill") as draft:
            merge_into_corpus(draft, batch, batch_id, model, recipe, changes_path)
    return store


def _download_batch(
    source: PagedSource,
    request: SearchRequest,
    folder: str,
    today: date,
    parallelism: int | None,
) -> tuple[Batch, str]:
    """Download and parse a batch. Individual pages are audited only if the parsed and reported counts differ."""
    download = start_download(source, request, folder, today, parallelism)
    pages = PageFolder.at(source.spark, download.folder)
    batch = stage_citations(pages.read(parallelism))
    if batch.count_with_books() != download.result.count:
        download = finish_download(source, download)
        pages = PageFolder.at(source.spark, download.folder)
        batch = stage_citations(pages.read(parallelism))
        if (count := batch.count_with_books()) != download.result.count:
            raise IncompleteDownloadError(
                f"{download.folder} has {count} records for {download.result.count} matches"
            )
    return batch, pages.fingerprint()
