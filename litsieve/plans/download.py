"""Jobs that download search results into a folder of numbered XML pages."""

import json
import time
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litsieve.operators.dates import change_window
from litsieve.operators.paging import (
    aggregate_page_counts,
    page_file_name,
    audit_page_chunks,
    records_on_page,
)
from litsieve.operators.search import Terms
from litsieve.sources import files, scratch
from litsieve.sources.catalogue import CatalogueSource
from litsieve.sources.paged import PagedSource, SearchRequest, SearchResult
from litsieve.sources.pages import read_pages, write_pages
from litsieve.sources.store import Store

# Maximum number of retries for a missing, corrupt or incomplete page.
MAX_RETRIES = 3

# Table of the source records selected by the most recent extract.
EXTRACT = "extract"


class IncompleteDownloadError(RuntimeError):
    """The record count of the downloaded pages does not match the count reported by the search."""


@dataclass(frozen=True)
class Download:
    """A search result, its download folder, and the minimum number of tasks used to read its pages."""

    request: SearchRequest
    result: SearchResult
    batch_folder: str
    parallelism: int | None = None

    @property
    def folder(self) -> str:
        """The page folder. Each search result has its own, because pagination can differ between results."""
        return f"{self.batch_folder}/pages-{self.result.identity}".removesuffix("-")


def download_search(
    source: PagedSource,
    terms: Terms,
    output_folder: str,
    today: date,
    state_path: str | None = None,
    parallelism: int | None = None,
) -> Download:
    """Download all records that match a search, then save the run date in the store at ``state_path``.

    ``state_path`` defaults to the output folder. Pass the corpus's state path so that a refresh resumes from this date.
    """
    download = finish_download(
        source,
        start_download(source, SearchRequest(terms), output_folder, today, parallelism),
    )
    _save_run_date(Store(source.spark, state_path or output_folder), download, today)
    return download


def download_changes(
    source: PagedSource,
    terms: Terms,
    output_folder: str,
    today: date,
    state_path: str | None = None,
    parallelism: int | None = None,
) -> Download:
    """Download the matching records entered or modified since the saved run date, then advance that date."""
    state_store = Store(source.spark, state_path or output_folder)
    request = SearchRequest(terms, change_window(state_store.latest().run_date, today))
    download = finish_download(
        source, start_download(source, request, output_folder, today, parallelism)
    )
    _save_run_date(state_store, download, today)
    return download


def extract_changes(
    source: CatalogueSource, terms: Terms, state_store: Store, today: date
) -> DataFrame:
    """Publish the matches changed since the store's run date as a table, and advance the date in the same commit."""
    request = SearchRequest(terms, change_window(state_store.latest().run_date, today))
    with state_store.draft("extract") as draft:
        draft.replace(EXTRACT, source.matches(request))
        draft.remember(run_date=today)
    return state_store.read(EXTRACT)


def start_download(
    source: PagedSource,
    request: SearchRequest,
    output_folder: str,
    today: date,
    parallelism: int | None = None,
) -> Download:
    """Fetch each page of a search result once, into a batch folder unique to the request and date.

    Rerunning after an interruption reuses the saved search result and fetches only missing or invalid pages.
    """
    batch_folder = f"{files.qualify_path(source.spark, output_folder)}/batch-{today}-{request.fingerprint()}"
    if files.exists(result_path := f"{batch_folder}/search.json"):
        result = SearchResult(**json.loads(files.read_bytes(result_path)))
    else:
        result = _search(source, request, batch_folder)
    download = Download(request, result, batch_folder, parallelism)
    if files.list_folder(download.folder):
        _fetch_missing_pages(source, download)
    else:
        _fetch_and_write_pages(
            source, download, download.result.all_pages(source.spark)
        )
    return download


def finish_download(source: PagedSource, download: Download) -> Download:
    """Validate the downloaded pages and refetch any that do not have the expected record count.

    If the retries are exhausted, the session may have expired, so the search is rerun once. Existing pages are
    reused only if it returns the same result.
    """
    missing_count = _retry_missing_pages(source, download)
    if missing_count and source.sessions_expire:
        download = replace(
            download, result=_search(source, download.request, download.batch_folder)
        )
        files.make_folder(download.folder)
        _fetch_missing_pages(source, download)
        missing_count = _retry_missing_pages(source, download)
    if missing_count:
        raise IncompleteDownloadError(
            f"{missing_count} page(s) in {download.folder} failed {1 + MAX_RETRIES} times"
        )
    return download


def _retry_missing_pages(source: PagedSource, download: Download) -> int:
    """Retry missing or invalid pages with exponential backoff, and return how many remain."""
    for attempt in range(MAX_RETRIES):
        if not _fetch_missing_pages(
            source, download, pause=source.retry_pause * 2**attempt
        ):
            return 0
    return _find_missing_pages(source.spark, download).count()


def _search(
    source: PagedSource, request: SearchRequest, batch_folder: str
) -> SearchResult:
    files.make_folder(batch_folder)
    result = source.search(request, batch_folder)
    files.write_file_atomically(
        f"{batch_folder}/search.json", [json.dumps(asdict(result)).encode()]
    )
    return result


def _fetch_and_write_pages(
    source: PagedSource, download: Download, pages: DataFrame
) -> None:
    write_pages(
        source.fetch(download.result, pages).withColumn(
            "file_name", page_file_name("page")
        ),
        download.folder,
    )


@scratch.scope()
def _fetch_missing_pages(
    source: PagedSource, download: Download, pause: float = 0
) -> int:
    """Fetch any missing or invalid pages after ``pause`` seconds, and return how many were requested."""
    missing_pages, missing_count = scratch.stage_and_count(
        _find_missing_pages(source.spark, download)
    )
    if missing_count:
        time.sleep(pause)
        _fetch_and_write_pages(source, download, missing_pages)
    return missing_count


def _find_missing_pages(spark: SparkSession, download: Download) -> DataFrame:
    result = download.result
    page_counts = aggregate_page_counts(
        audit_page_chunks(read_pages(spark, download.folder, download.parallelism))
    )
    valid_pages = page_counts.filter(
        col("found") == records_on_page(col("page"), result.count, result.page_size)
    )
    return result.all_pages(spark).join(valid_pages, "page", "left_anti")


def _save_run_date(state_store: Store, download: Download, today: date) -> None:
    with state_store.draft("download") as draft:
        draft.remember(run_date=today, download_folder=download.folder)
