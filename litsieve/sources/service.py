"""Paged data source for the public NCBI E-utilities API."""

import hashlib
import logging
import os
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litsieve.functions.text import trimmed
from litsieve.operators.paging import PAGE_SIZE
from litsieve.operators.search import Terms
from litsieve.schema import PAGE_TAG
from litsieve.sources.paged import SearchRequest, SearchResult

# The API base URL and database, and the environment variable that NCBI's own tools read the API key from.
BASE_URL = "https://eutils.ncbi.nlm.nih.gov/entrez/eutils"
DATABASE = "pubmed"
API_KEY_ENV_VAR = "NCBI_API_KEY"

# Requests per second across all executors. The service allows 10 with an API key and 3 without.
RATE_LIMIT_WITH_KEY = 5.0
RATE_LIMIT_WITHOUT_KEY = 2.0

# Maximum number of records the service returns for a single search.
MAX_RESULTS = 10_000

# Entry date and PMID ranges used to partition a search that exceeds the result limit.
_ALL_DAYS = range(date(1700, 1, 1).toordinal(), date(2200, 1, 1).toordinal())
_ALL_PMIDS = range(1, 2**31)

_MAX_SEARCH_ATTEMPTS = 4
_TIMEOUT_SECONDS = 300
_CHARACTERS_PER_ROW = 1_000_000

# Sends form fields to a URL and returns the response body.
Transport = Callable[[str, dict[str, str]], bytes]


class ServiceError(RuntimeError):
    """Raised when a request fails or returns an error response. The message never contains the API key."""

    http_status: int | None = None


def https_post(url: str, fields: dict[str, str]) -> bytes:
    """Send a POST request over verified TLS. Fields are sent in the body to keep the API key out of logged URLs."""
    with urlopen(url, urlencode(fields).encode(), timeout=_TIMEOUT_SECONDS) as response:
        return response.read()


def build_search_expression(request: SearchRequest) -> str:
    """Build the PubMed query for a request, or an empty string if it has no terms. Terms may contain query syntax."""
    expression = _build_or_clause(request.terms)
    exclusion_clause = _build_or_clause(request.excluding)
    if expression and request.window:
        date_range = _format_date_range(request.window.start, request.window.end)
        expression += f" AND ({date_range}[edat] OR {date_range}[mdat])"
    return (
        f"{expression} NOT {exclusion_clause}"
        if expression and exclusion_clause
        else expression
    )


class ServiceSource:
    """A paged source that fetches with up to ``connections`` parallel tasks under a shared rate limit.

    Each task starts requests only in its own wall-clock time slots, so tasks need no
    coordination and a retried task resumes the same schedule.
    """

    sessions_expire = True

    def __init__(
        self,
        spark: SparkSession,
        api_key: str | None = None,
        *,
        page_size: int = PAGE_SIZE,
        max_results: int = MAX_RESULTS,
        connections: int = 10,
        requests_per_second: float | None = None,
        retry_pause: float = 5.0,
        transport: Transport = https_post,
    ):
        api_key = api_key or os.environ.get(API_KEY_ENV_VAR)
        self.spark = spark
        self.page_size = page_size
        self.max_results = max_results
        self.connections = connections
        self.retry_pause = retry_pause
        rate_limit = requests_per_second or (
            RATE_LIMIT_WITH_KEY if api_key else RATE_LIMIT_WITHOUT_KEY
        )
        self._client = _Client(transport, 1 / rate_limit, api_key)

    def search(self, request: SearchRequest, folder: str) -> SearchResult:
        """Run a search, splitting it as needed to fit the result limit. The service retains results for a few hours."""
        expression = build_search_expression(request)
        parts = (
            self._search_in_parts(expression, _ALL_DAYS, _ALL_PMIDS)
            if expression
            else []
        )
        fingerprint = _digest([(part["count"], part.pop("identity")) for part in parts])
        return SearchResult(
            sum(part["count"] for part in parts),
            self.page_size,
            {"parts": parts},
            fingerprint,
        )

    def fetch(self, result: SearchResult, pages: DataFrame) -> DataFrame:
        """Fetch the requested pages on the executors."""
        client = self._client
        max_results = self.max_results
        num_tasks = max(min(self.connections, result.pages), 1)

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page in (
                page for batch in batches for page in batch["page"].to_pylist()
            ):
                try:
                    requests = _iter_page_requests(result, page, max_results)
                    text = _merge_pages(
                        [
                            client.call("efetch", num_tasks, retmode="xml", **params)
                            for params in requests
                        ]
                    )
                except ServiceError as error:
                    logging.getLogger(__name__).warning(
                        "Page %d is left for the next try: %s", page, error
                    )
                    continue
                for start in range(0, len(text), _CHARACTERS_PER_ROW):
                    chunk = text[start : start + _CHARACTERS_PER_ROW]
                    yield pa.record_batch(
                        {"page": pa.array([page], pa.int32()), "file_text": [chunk]}
                    )

        return (
            pages.select("page")
            .repartition(num_tasks)
            .mapInArrow(fetch_pages, "page int, file_text string")
        )

    def send(self, requests: DataFrame) -> DataFrame:
        """Send a DataFrame of requests from the executors. See :class:`~litsieve.plans.harvest.Service`."""
        client, num_tasks = self._client, self.connections

        def send_request(request: dict) -> tuple[int | None, str | None]:
            try:
                if request["request_kind"] == "search":
                    return 200, client.call(
                        "esearch",
                        num_tasks,
                        term=request["expression"],
                        usehistory="y",
                        retmax=0,
                    )
                params = {
                    "WebEnv": request["web_env"],
                    "retstart": request["retstart"],
                    "retmax": request["page_size"],
                }
                return 200, client.call(
                    "efetch",
                    num_tasks,
                    retmode="xml",
                    query_key=request["query_key"],
                    **params,
                )
            except ServiceError as error:
                return error.http_status, None

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[index : index + 1]
                for batch in batches
                for index in range(len(batch))
            ):
                status, body = send_request(row.to_pylist()[0])
                row = row.append_column("http_status", pa.array([status], pa.int32()))
                yield row.append_column("file_text", pa.array([body], pa.string()))

        schema = requests.selectExpr(
            "*", "int(NULL) AS http_status", "string(NULL) AS file_text"
        ).schema
        return requests.repartition(num_tasks).mapInArrow(send_batches, schema)

    def _search_in_parts(
        self, expression: str, days: range, pmids: range
    ) -> list[dict]:
        """Recursively bisect a search by entry date, then by PMID within a day, until each part fits the limit."""
        query = expression
        if days != _ALL_DAYS:
            query = f"({expression}) AND {_format_date_range(date.fromordinal(days[0]), date.fromordinal(days[-1]))}[edat]"
        if pmids != _ALL_PMIDS:
            query += f" AND {pmids[0]}:{pmids[-1]}[uid]"
        result = self._search_with_retries(query)
        if result["count"] <= self.max_results:
            return [result] if result["count"] else []

        parts = []
        for subrange in _bisect_range(days) if len(days) > 1 else _bisect_range(pmids):
            parts += self._search_in_parts(
                expression, *((subrange, pmids) if len(days) > 1 else (days, subrange))
            )
        if sum(part["count"] for part in parts) < result["count"]:
            raise ServiceError(
                f"The parts of a search have fewer than its {result['count']} matches; try again"
            )
        return parts

    def _search_with_retries(self, expression: str) -> dict:
        for attempt in range(_MAX_SEARCH_ATTEMPTS - 1):
            try:
                return self._search_once(expression)
            except ServiceError as error:
                logging.getLogger(__name__).warning("Searching again: %s", error)
                time.sleep(self.retry_pause * 2**attempt)
        return self._search_once(expression)

    def _search_once(self, expression: str) -> dict:
        text = self._client.call(
            "esearch", term=expression, usehistory="y", retmax=self.max_results
        )
        try:
            root = ElementTree.fromstring(text)
            response = {element.tag: element.text for element in root}
            session = {"query_key": response["QueryKey"], "WebEnv": response["WebEnv"]}
            fingerprint = _digest([pmid.text for pmid in root.iterfind("IdList/Id")])
            return {
                "count": int(response["Count"]),
                "session": session,
                "identity": fingerprint,
            }
        except (ElementTree.ParseError, KeyError, TypeError, ValueError):
            raise self._client.error(f"The search was answered with {text!r}") from None


@dataclass(frozen=True)
class _Client:
    transport: Transport
    slot_seconds: float
    api_key: str | None = field(repr=False)

    def call(self, endpoint: str, tasks: int = 1, **parameters: str | int) -> str:
        """Send a request in this task's next time slot. ``tasks`` is the number of tasks sharing the rate limit."""
        fields = {
            "db": DATABASE,
            **{name: str(value) for name, value in parameters.items()},
        }
        if self.api_key:
            fields["api_key"] = self.api_key
        slot_offset = (
            TaskContext.get().partitionId() * self.slot_seconds
            if TaskContext.get()
            else 0
        )
        time.sleep((slot_offset - time.time()) % (tasks * self.slot_seconds))
        try:
            return self._without_key(
                self.transport(f"{BASE_URL}/{endpoint}.fcgi", fields).decode()
            )
        except (OSError, HTTPException, UnicodeDecodeError) as cause:
            error = self.error(f"{endpoint} failed with {cause!r}")
            error.http_status = cause.code if isinstance(cause, HTTPError) else None
            raise error from None

    def error(self, message: str) -> ServiceError:
        return ServiceError(self._without_key(message))

    def _without_key(self, text: str) -> str:
        is_page = f"<{PAGE_TAG}" in text[:1000]
        return (
            text.replace(self.api_key, "(API key)")
            if self.api_key and not is_page
            else text
        )


def _build_or_clause(terms: Terms) -> str:
    if isinstance(terms, DataFrame):
        non_empty_terms = terms.select(trimmed("term").alias("term")).filter(
            col("term") != ""
        )
        terms = sorted(non_empty_terms.distinct().toArrow()["term"].to_pylist())
    return "(" + " OR ".join(f"({term})" for term in terms) + ")" if terms else ""


def _iter_page_requests(
    result: SearchResult, page: int, max_results: int
) -> Iterator[dict]:
    """Yield efetch parameters for each part of the search result that overlaps the page."""
    offset = page * result.page_size
    for part in result.handle["parts"]:
        start = max(offset, 0)
        end = min(offset + result.page_size, max_results)
        if start < min(end, part["count"]):
            yield {"retstart": start, "retmax": end - start, **part["session"]}
        offset -= part["count"]


def _merge_pages(texts: list[str]) -> str:
    """Concatenate XML pages under a single root element. If any page is malformed, so is the result."""
    boundary_pattern = (
        rf"(?s)</{PAGE_TAG}>\s*\x00(?:<[?!][^<>]*>|\s)*<{PAGE_TAG}[^<>]*>"
    )
    return re.sub(boundary_pattern, "", "\x00".join(texts))


def _bisect_range(values: range) -> list[range]:
    return (
        [values[: len(values) // 2], values[len(values) // 2 :]]
        if len(values) > 1
        else []
    )


def _format_date_range(start_date: date, end_date: date) -> str:
    return f"{start_date:%Y/%m/%d}:{end_date:%Y/%m/%d}"


def _digest(values: list) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]
