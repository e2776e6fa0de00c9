"""Interface for paginated citation sources: run a search to get a stable result set, then fetch its pages."""

import hashlib
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from litsieve.operators.dates import DateWindow
from litsieve.operators.search import Terms


@dataclass(frozen=True)
class SearchRequest:
    """A search for records matching any of ``terms`` and none of ``excluding``, changed within ``window`` if set."""

    terms: Terms
    window: DateWindow | None = None
    excluding: Terms = ()

    def __post_init__(self):
        if isinstance(self.terms, str) or isinstance(self.excluding, str):
            raise TypeError("Give search terms as a list of strings or as a table")

    def fingerprint(self) -> str:
        """Return a stable hash of the request so a restarted download can identify its folder."""

        def summarize_terms(terms: Terms) -> object:
            if isinstance(terms, DataFrame):
                return terms.agg(F.sum(xxhash64("term").cast("decimal(20)"))).first()[0]
            return sorted(terms)

        payload = repr(
            (summarize_terms(self.terms), self.window, summarize_terms(self.excluding))
        )
        return hashlib.sha256(payload.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class SearchResult:
    """The match count and a ``handle`` that lets the source return the same pages on every fetch.

    Two results for the same request with the same ``identity`` have the same records on the same pages.
    """

    count: int
    page_size: int
    handle: dict[str, Any]
    identity: str = ""

    @property
    def pages(self) -> int:
        """The number of non-empty pages."""
        return (self.count + self.page_size - 1) // self.page_size

    def all_pages(self, spark: SparkSession) -> DataFrame:
        """Return all zero-based page numbers in a ``page`` column."""
        return spark.range(
            self.pages, numPartitions=1 + self.pages // 100_000
        ).selectExpr("CAST(id AS int) AS page")


class PagedSource(Protocol):
    """A paginated source from which citations can be downloaded."""

    spark: SparkSession

    # Initial backoff in seconds before retrying failed pages. Doubles with each retry.
    retry_pause: float

    # Whether result handles expire, requiring the search to be rerun.
    sessions_expire: bool

    def search(self, request: SearchRequest, folder: str) -> SearchResult:
        """Run a search. The source may use ``folder`` to store any state needed to serve the pages."""

    def fetch(self, result: SearchResult, pages: DataFrame) -> DataFrame:
        """Return the ``file_text`` of each requested ``page`` in consecutive rows, omitting failed pages."""
