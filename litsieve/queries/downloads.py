"""Queries that filter source records by search and date, download them, and detect gaps in downloads."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from litsieve import plans
from litsieve.operators import batches, dates, paging
from litsieve.operators.search import Searches, prepare_searchable_records
from litsieve.plans.download import finish_download, start_download
from litsieve.plans.harvest import SEARCHES, Service
from litsieve.queries.inputs import TODAY, QueryInputs
from litsieve.sources.paged import SearchRequest
from litsieve.sources.pages import read_pages
from litsieve.sources.recorded import RecordedService

_KEY_AND_DATE_COLUMNS = ("pmid", "entered_date", "modified_date")


def search_download(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None
) -> DataFrame:
    """Download all main search results to page files, and return each record with its page."""
    inputs = QueryInputs(spark, data_dir, output)
    source = inputs.source()
    download = plans.download_search(
        source, inputs.terms(), inputs.new_folder("downloads"), today
    )
    file_name = paging.page_file_name("page").alias("file_name")
    return source.records(download.result).select(
        "pmid", "page", file_name, "record_xml"
    )


def changes_download(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None
) -> DataFrame:
    """Download search results added or modified since the last run, and return each with its page and change flags."""
    inputs = QueryInputs(spark, data_dir, output)
    source = inputs.source()
    store = inputs.corpus_store(inputs.last_run_date())
    download = plans.download_changes(
        source, inputs.terms(), inputs.new_folder("downloads"), today, store.path
    )
    window = download.request.window
    return source.records(download.result).select(
        "pmid",
        window.holds("entered_date").alias("is_entered"),
        window.holds("modified_date").alias("is_modified"),
        lit(window.start).alias("window_start"),
        "page",
        paging.page_file_name("page").alias("file_name"),
        "record_xml",
    )


def paged_source(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch the paginated main search results and parse them into flat records tagged with their page number."""
    inputs = QueryInputs(spark, data_dir, output)
    source = inputs.source()
    request = SearchRequest(inputs.terms())
    download = finish_download(
        source, start_download(source, request, inputs.new_folder("downloads"), TODAY)
    )
    pages = read_pages(spark, download.folder).select(
        paging.page_number("file_name").alias("page"), "*"
    )
    return batches.stage_citations(pages).records()


def entered_window(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return the main search results added to the source since the last run."""
    return _matches_since_last_run(
        QueryInputs(spark, data_dir), dates.entered_in, today
    ).select(*_KEY_AND_DATE_COLUMNS)


def modified_window(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return the main search results modified in the source since the last run."""
    return _matches_since_last_run(
        QueryInputs(spark, data_dir), dates.modified_in, today
    ).select(*_KEY_AND_DATE_COLUMNS)


def changed_union(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return the main search results added or modified since the last run, without duplicates."""
    return _matches_since_last_run(
        QueryInputs(spark, data_dir), dates.changed_in, today
    ).select(*_KEY_AND_DATE_COLUMNS)


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None
) -> DataFrame:
    """Publish the search results changed since the last run as a table, together with the new run date.

    The first call reads its watermark from the run log. Later calls with the same ``output`` resume from the saved one.
    """
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("extract")
    if store.latest().run_date is None:
        with store.draft("start") as draft:
            draft.remember(run_date=inputs.last_run_date())
    return plans.extract_changes(inputs.source(), inputs.terms(), store, today)


def live_service_download(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service | None = None,
    output: str | None = None
) -> DataFrame:
    """Download all remote service searches, retrying on errors and expired sessions, and return their outcomes.

    Replays recorded responses unless ``service`` is a :class:`~litsieve.sources.service.ServiceSource`.
    """
    inputs = QueryInputs(spark, data_dir, output)
    service = service or RecordedService(inputs.table("service_answers"))
    store = plans.harvest_searches(
        service, inputs.table("service_searches"), inputs.new_folder("downloads")
    )
    return store.read(SEARCHES)


def download_retry_plan(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reconcile the saved pages against each search's reported count, and publish the list of pages to retry."""
    inputs = QueryInputs(spark, data_dir, output)
    page_counts = paging.aggregate_page_counts(paging.audit_page_chunks(inputs.pages()))
    plan = paging.build_retry_plan(
        paging.with_reported_count(inputs.table("downloads")), page_counts
    )
    return inputs.new_store("retries").publish("retry_plan", plan)


def failed_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search results whose latest change was missed because the run date advanced past a failed run."""
    inputs = QueryInputs(spark, data_dir)
    missed = dates.find_missed_changes(inputs.catalogue(), inputs.table("run_log"))
    return (
        Searches(inputs.terms())
        .matching(prepare_searchable_records(missed))
        .select("pmid", "change_date", "failed_run")
    )


def _matches_since_last_run(
    inputs: QueryInputs,
    date_filter: Callable[[DataFrame, dates.DateWindow], DataFrame],
    today: date,
) -> DataFrame:
    candidates = date_filter(
        inputs.catalogue(), dates.change_window(inputs.last_run_date(), today)
    )
    return (
        Searches(inputs.terms())
        .matching(prepare_searchable_records(candidates))
        .select(*candidates.columns)
    )
