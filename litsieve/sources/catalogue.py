"""A download source backed by a table that mirrors the remote service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from litsieve.operators.dates import changed_in
from litsieve.operators.paging import (
    PAGE_SIZE,
    page_file_name,
    page_spans,
    render_pages,
    assign_pages,
)
from litsieve.operators.records import KEY_ONLY, parse_valid_records
from litsieve.operators.search import Searches, prepare_searchable_records
from litsieve.sources import files
from litsieve.sources.paged import SearchRequest, SearchResult
from litsieve.sources.pages import write_pages
from litsieve.sources.tables import SCHEMAS

_MAX_TASKS = 20_000


class CatalogueSource:
    """A paginated source over a table of ``pmid``, ``entered_date``, ``modified_date`` and ``record_xml``."""

    retry_pause = 0.0
    sessions_expire = False

    def __init__(self, catalogue: DataFrame, page_size: int = PAGE_SIZE):
        self.spark = catalogue.sparkSession
        self.catalogue = catalogue
        self.page_size = page_size

    def matches(self, request: SearchRequest) -> DataFrame:
        """Return the catalogue rows that match a request. The date filter is applied before XML parsing."""
        candidates = (
            changed_in(self.catalogue, request.window)
            if request.window
            else self.catalogue
        )
        searches = Searches.of(
            self.spark, {"wanted": request.terms, "excluded": request.excluding}
        )
        hits_df = searches.with_hits(prepare_searchable_records(candidates))
        return hits_df.filter("hits.search_name = array('wanted')").select(
            *self.catalogue.columns
        )

    def search(self, request: SearchRequest, folder: str) -> SearchResult:
        """Snapshot the matches and their page assignments so pagination stays stable if the mirror changes."""
        handle = {
            name: files.ManagedFolder(folder, name).path
            for name in ("matches", "spans")
        }
        self.matches(request).write.parquet(handle["matches"])
        matches = self._stored_matches(handle)
        result = SearchResult(matches.count(), self.page_size, handle)
        if result.pages > 1:
            page_spans(matches, result.pages, result.page_size).write.parquet(
                handle["spans"]
            )
        return result

    def records(self, result: SearchResult) -> DataFrame:
        """Return the catalogue rows of a search result with a ``page`` column."""
        matches = self._stored_matches(result.handle)
        if result.pages <= 1:
            return matches.withColumn("page", lit(0))
        return assign_pages(
            matches, self.spark.read.parquet(result.handle["spans"]), result.pages
        )

    def fetch(self, result: SearchResult, pages: DataFrame) -> DataFrame:
        """Render the requested pages, distributed evenly across tasks."""
        records = self.records(result)
        requested_records = (
            records.join(pages, "page", "left_semi") if result.pages > 1 else records
        )
        return render_pages(
            requested_records, pages, tasks=min(max(result.pages, 1), _MAX_TASKS)
        )

    def export(self, folder: str) -> None:
        """Export all valid citations as XML pages of about ``page_size`` records, as input for a corpus build."""
        num_pages = self.catalogue.count() // self.page_size + 1
        records = parse_valid_records(self.catalogue, KEY_ONLY).withColumn(
            "page", pmod(F.hash("pmid"), lit(num_pages))
        )
        pages = render_pages(
            records,
            self.spark.range(num_pages).selectExpr("int(id) AS page"),
            min(num_pages, _MAX_TASKS),
        )
        write_pages(pages.withColumn("file_name", page_file_name("page")), folder)

    def _stored_matches(self, handle: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["source_catalogue"]).parquet(
            handle["matches"]
        )
