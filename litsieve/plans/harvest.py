"""Bulk download of a table of searches. Each attempt runs as one Spark job over all pending requests."""

import time
from collections.abc import Callable
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    format_string,
    get,
    lit,
    when,
    xxhash64,
)

from litsieve.functions.xml import element_text, with_parsed_xml
from litsieve.operators import paging
from litsieve.operators.batches import audit_pages
from litsieve.sources import scratch
from litsieve.sources.pages import split_page_rows, write_pages
from litsieve.sources.store import Store

# Name of the table that records the outcome of each search.
SEARCHES = "searches"

# Maximum attempts per request within a session, and maximum sessions per search.
MAX_ATTEMPTS = 4
MAX_SESSIONS = 3

_OUTCOME_SCHEMA = "search_id bigint, outcome string, sessions int, record_count bigint, pages bigint, folder string"


class Service(Protocol):
    """Interface for sending a DataFrame of requests and returning the responses."""

    # Initial retry delay in seconds. Doubles with each retry (exponential backoff).
    retry_pause: float

    def send(self, requests: DataFrame) -> DataFrame:
        """Send the requests and add ``http_status`` and the response body as ``file_text``, both null on timeout.

        ``request_kind`` is "search" to run an ``expression``, or "fetch" to get ``page_size`` records at offset
        ``retstart`` from the session identified by ``web_env`` and ``query_key``. ``attempt`` is the number of
        previous attempts for the request.
        """


@scratch.scope()
def harvest_searches(
    service: Service, searches: DataFrame, output_folder: str
) -> Store:
    """Download each ``search_id`` using its ``terms`` and ``page_size``, and publish the outcomes as a table.

    A page is stored if it is well-formed and has exactly the expected record count. When a session expires, its
    search restarts in a new ``folder``, since the new session may return different records. The ``outcome`` is
    "complete", "no_session", "expired" or "pages_missing". Reruns skip completed searches.
    """
    store = Store(searches.sparkSession, output_folder)
    if SEARCHES not in store.latest().folders:
        store.publish(SEARCHES, store.spark.read.schema(_OUTCOME_SCHEMA).parquet())
    completed = store.read(SEARCHES).filter("outcome = 'complete'")
    expression = (
        "array_join(transform(terms, term -> '(' || term || ')'), ' OR ') AS expression"
    )
    pending = searches.join(completed, "search_id", "left_anti").selectExpr(
        "search_id", "page_size", expression
    )
    pending, pending_count = scratch.stage_and_count(
        pending.withColumn("attempt", lit(0))
    )

    for session in range(1, MAX_SESSIONS + 1):
        if not pending_count:
            break
        results = scratch.stage(
            _run_sessions(service, pending, store.path).withColumn(
                "sessions", lit(session)
            )
        )
        unchanged = store.read(SEARCHES).join(results, "search_id", "left_anti")
        store.publish(SEARCHES, unchanged.union(results.select(unchanged.columns)))
        pending, pending_count = scratch.stage_and_count(
            results.filter("outcome = 'expired'").select(pending.columns)
        )
    return store


def _run_sessions(
    service: Service, searches: DataFrame, output_folder: str
) -> DataFrame:
    requests = searches.selectExpr(
        "*",
        "'search' AS request_kind",
        "string(NULL) AS web_env",
        "int(NULL) AS retstart",
    )
    sessions = _send_with_retries(service, requests, _parse_session_responses)
    active = sessions.filter("verdict = 'good'").withColumns(
        {"web_env": col("session"), "attempt": lit(0)}
    )
    pages = paging.explode_required_pages(
        active.drop("expression", "verdict").withColumn("request_kind", lit("fetch"))
    )
    pages = pages.withColumns(
        {
            "retstart": expr("page * page_size"),
            "file_name": paging.page_file_name("page"),
        }
    )
    fetched = _send_with_retries(
        service, pages, partial(_store_pages, output_folder=output_folder)
    )
    page_verdicts = fetched.groupBy("search_id").agg(
        collect_set("verdict").alias("verdicts")
    )
    outcome_sql = """CASE
        WHEN verdict != 'good' THEN 'no_session'
        WHEN array_contains(verdicts, 'expired') THEN 'expired'
        WHEN array_contains(verdicts, 'failed') THEN 'pages_missing'
        ELSE 'complete' END"""
    return sessions.join(page_verdicts, "search_id", "left").withColumn(
        "outcome", expr(outcome_sql)
    )


def _send_with_retries(
    service: Service, requests: DataFrame, validate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each request's final ``verdict``. Responses are staged so that recomputation never resends a request."""
    results = []
    for attempt in range(MAX_ATTEMPTS):
        time.sleep(service.retry_pause * (2**attempt // 2))
        responses = scratch.stage(service.send(requests))
        validated = scratch.stage(
            validate(responses).withColumn("attempt", expr("attempt + 1"))
        )
        failed = validated.filter("verdict = 'failed'")
        results.append(validated.filter("verdict != 'failed'"))
        requests = failed.select(requests.columns)
        if requests.isEmpty():
            break
    return reduce(DataFrame.union, [*results, failed])


def _parse_session_responses(answers: DataFrame) -> DataFrame:
    parsed = with_parsed_xml(
        answers, "file_text", "QueryKey array<string>, WebEnv array<string>"
    )
    query_key, session = (
        element_text(get(f"body.{tag}", 0)) for tag in ("QueryKey", "WebEnv")
    )
    sessions = parsed.withColumns({"query_key": query_key, "session": session}).drop(
        "root", "body"
    )
    with_counts = paging.with_reported_count(
        sessions.withColumnRenamed("file_text", "response_xml")
    )
    is_valid = expr("http_status = 200 AND pages IS NOT NULL AND session != ''")
    folder_name = format_string("search-%d-%016x", "search_id", xxhash64("session"))
    verdict = when(is_valid, "good").otherwise("failed")
    folder = when(is_valid & (col("pages") > 0), folder_name)
    return with_counts.withColumns({"verdict": verdict, "folder": folder}).drop(
        "http_status"
    )


def _store_pages(answers: DataFrame, output_folder: str) -> DataFrame:
    join_keys = ["search_id", "file_name"]
    audited = audit_pages(
        split_page_rows(
            answers.filter("http_status = 200").select(*join_keys, "file_text")
        )
    )
    verdict_sql = """CASE
        WHEN records + books = expected THEN 'good'
        WHEN http_status = 400 OR file_status = 'wrong_root' AND contains(file_text, '<eFetchResult') THEN 'expired'
        ELSE 'failed' END"""
    validated = answers.join(scratch.stage(audited), join_keys, "left").select(
        *answers.columns, expr(f"{verdict_sql} AS verdict")
    )
    write_pages(validated.filter("verdict = 'good'"), output_folder, col("folder"))
    return validated.drop("http_status", "file_text")
