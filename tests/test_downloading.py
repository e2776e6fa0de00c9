"""Tests for downloads from a catalogue mirror and a fake service, and the end-to-end jobs that use them."""

import re
import time
import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from litsieve import plans
from litsieve.operators.dates import DateWindow, RunRefusedError
from litsieve.operators.paging import page_count
from litsieve.plans.download import IncompleteDownloadError
from litsieve.sources import service
from litsieve.sources.catalogue import CatalogueSource
from litsieve.sources.paged import SearchRequest
from litsieve.sources.store import CHANGES, Store
from litsieve.sources.tables import SCHEMAS
from tests import brute_force as brute
from tests.support import (
    article,
    book_xml,
    make_dataframe,
    page_xml,
    make_title_classifier,
    collect_titles,
    values,
)

DAY = date(2024, 1, 20)
NEXT_WEEK = date(2024, 1, 27)

# Dummy API key, used only in tests.
API_KEY = "not-a-real-key"

# SQL predicates that simulate page failures by filtering the fetched page fragments.
MISSING_PAGE_FILTER = "false"
TRUNCATED_PAGE_FILTER = "NOT contains(file_text, '</PubmedArticleSet>')"
SHORT_PAGE_FILTER = "contains(file_text, 'PubmedArticleSet')"


def catalogue(spark, rows):
    """Build a catalogue DataFrame from (pmid, title, modified_date) tuples. Every abstract is "gene"."""
    entered_date = date(2020, 1, 1)
    records = (
        {
            "pmid": pmid,
            "entered_date": entered_date,
            "modified_date": day,
            "record_xml": article(pmid, title, "gene"),
        }
        for pmid, title, day in rows
    )
    return make_dataframe(spark, records, SCHEMAS["source_catalogue"])


class FlakySource(CatalogueSource):
    """Source with ten records in four pages that injects one queued failure into page 1 per fetch."""

    def __init__(self, spark, failures=()):
        super().__init__(
            catalogue(spark, [(pmid, "keep", None) for pmid in range(10)]), page_size=3
        )
        self.failures = list(failures)
        self.fetches = []
        self.searches = 0

    def search(self, request, folder):
        self.searches += 1
        return super().search(request, folder)

    def fetch(self, result, pages_df):
        self.fetches.append([page for (page,) in values(pages_df, "page")])
        fetched_df = super().fetch(result, pages_df)
        return (
            fetched_df.filter(f"page != 1 OR {self.failures.pop(0)}")
            if self.failures
            else fetched_df
        )


def read_saved_pages(download):
    return {
        path.name: [
            int(element.text)
            for element in brute.parse_xml(path.read_text()).iter("PMID")
        ]
        for path in Path(download.folder).iterdir()
    }


def test_page_count_excludes_empty_pages(spark):
    counts_df = make_dataframe(
        spark,
        [{"count": count} for count in (0, 1, 9_999, 10_000, 10_001, 25_000)],
        "count bigint",
    )
    assert [
        pages for (pages,) in values(counts_df, page_count(col("count"), 10_000))
    ] == [0, 1, 1, 1, 2, 3]


@pytest.mark.parametrize(
    "count, page_size, sizes", [(0, 7, []), (14, 7, [7, 7]), (100, 7, [7] * 14 + [2])]
)
def test_paginates_records_into_full_pages(spark, tmp_path, count, page_size, sizes):
    pmids = [i**3 - 50 for i in range(count)]
    source = CatalogueSource(
        catalogue(spark, [(pmid, "a", None) for pmid in pmids]), page_size
    )
    download = plans.download_search(source, ["gene"], str(tmp_path), DAY)

    pages = read_saved_pages(download)
    assert {name: len(pages[name]) for name in pages} == {
        f"results{n}.xml": size for n, size in enumerate(sizes)
    }
    assignments = [
        (pmid, f"results{page}.xml")
        for pmid, page in values(source.records(download.result), "pmid", "page")
    ]
    assert assignments == sorted((pmid, name) for name in pages for pmid in pages[name])
    assert [pmid for pmid, _ in assignments] == pmids
    assert Store(spark, str(tmp_path)).latest().run_date == DAY


def test_retries_missing_truncated_or_short_page(spark, tmp_path):
    source = FlakySource(
        spark, failures=[MISSING_PAGE_FILTER, TRUNCATED_PAGE_FILTER, SHORT_PAGE_FILTER]
    )
    download = plans.download_search(source, ["gene"], str(tmp_path), DAY)
    assert source.fetches == [[0, 1, 2, 3], [1], [1], [1]]
    assert sorted(
        pmid for pmids in read_saved_pages(download).values() for pmid in pmids
    ) == list(range(10))


def test_failed_download_preserves_run_date_and_resumes_missing_pages(spark, tmp_path):
    with pytest.raises(IncompleteDownloadError):
        plans.download_search(
            FlakySource(spark, failures=[MISSING_PAGE_FILTER] * 4),
            ["gene"],
            str(tmp_path),
            DAY,
        )
    assert Store(spark, str(tmp_path)).latest().run_date is None

    source = FlakySource(spark)
    plans.download_search(source, ["gene"], str(tmp_path), DAY)
    assert (source.searches, source.fetches) == (0, [[1]])
    assert Store(spark, str(tmp_path)).latest().run_date == DAY


def test_incremental_download_uses_new_folder_and_advances_run_date(spark, tmp_path):
    source = CatalogueSource(
        catalogue(spark, [(day, "a", date(2024, 1, day)) for day in (18, 19, 27, 28)])
    )
    with pytest.raises(RunRefusedError):
        plans.download_changes(source, ["gene"], str(tmp_path), DAY)
    assert list(tmp_path.iterdir()) == []

    initial = plans.download_search(source, ["gene"], str(tmp_path), DAY)
    incremental = plans.download_changes(source, ["gene"], str(tmp_path), NEXT_WEEK)
    assert (read_saved_pages(initial), read_saved_pages(incremental)) == (
        {"results0.xml": [18, 19, 27, 28]},
        {"results0.xml": [19, 27]},
    )
    with pytest.raises(RunRefusedError):
        plans.download_changes(source, ["gene"], str(tmp_path), NEXT_WEEK)


def test_setup_retry_reuses_downloaded_pages(spark, tmp_path):
    source = FlakySource(spark, failures=[MISSING_PAGE_FILTER])
    paths = (str(tmp_path / "corpus"), str(tmp_path / "downloads"))
    with pytest.raises(Exception, match="the model broke"):
        plans.setup_from_search(
            source, ["gene"], make_title_classifier(fail_on="keep"), *paths, DAY
        )
    assert Store(spark, paths[0]).history() == []

    store = plans.setup_from_search(
        source, ["gene"], make_title_classifier(), *paths, DAY
    )
    assert (source.searches, source.fetches) == (1, [[0, 1, 2, 3], [1]])
    assert (store.read().count(), store.latest().run_date) == (10, DAY)


def test_refresh_commits_run_date_and_tables_atomically(spark, tmp_path):
    paths = str(tmp_path / "corpus"), str(tmp_path / "downloads")
    initial_source = CatalogueSource(
        catalogue(spark, [(1, "keep", None), (2, "keep", None)])
    )
    updated_source = CatalogueSource(
        catalogue(
            spark, [(1, "drop", NEXT_WEEK), (2, "drop", None), (3, "keep", NEXT_WEEK)]
        )
    )
    store = plans.setup_from_search(
        initial_source, ["gene"], make_title_classifier(), *paths, DAY
    )

    with pytest.raises(Exception, match="the model broke"):
        plans.refresh_from_search(
            updated_source,
            ["gene"],
            make_title_classifier(fail_on="drop"),
            *paths,
            NEXT_WEEK,
        )
    assert (collect_titles(store.read()), store.latest().run_date) == (
        [(1, "keep"), (2, "keep")],
        DAY,
    )

    plans.refresh_from_search(
        updated_source, ["gene"], make_title_classifier(), *paths, NEXT_WEEK
    )
    assert (collect_titles(store.read()), collect_titles(store.read(CHANGES))) == (
        [(2, "keep"), (3, "keep")],
        [(3, "keep")],
    )
    with pytest.raises(RunRefusedError):
        plans.refresh_from_search(
            updated_source, ["gene"], make_title_classifier(), *paths, NEXT_WEEK
        )
    assert [(run.job, run.run_date) for run in store.history()] == [
        ("setup", DAY),
        ("refresh", NEXT_WEEK),
    ]


def test_backfill_is_idempotent_and_preserves_run_date(spark, tmp_path):
    paths = str(tmp_path / "corpus"), str(tmp_path / "downloads")
    source = CatalogueSource(
        catalogue(
            spark, [(1, "keep old", None), (2, "keep new", None), (3, "keep", None)]
        )
    )
    store = plans.setup_from_search(
        source, ["old"], make_title_classifier(), *paths, DAY
    )
    for _ in range(2):
        plans.backfill(
            source, ["old", "new"], ["old"], make_title_classifier(), *paths, NEXT_WEEK
        )
    assert (store.read().count(), collect_titles(store.read(CHANGES))) == (
        2,
        [(2, "keep new")],
    )
    assert [(run.job, run.run_date) for run in store.history()] == [
        ("setup", DAY),
        ("backfill", DAY),
    ]


def make_fake_transport(log_dir: Path, elements: list[str], page_size: int):
    """Build a transport that logs page requests to `log_dir` and fails the first request for the second page."""
    pages = {
        offset: page_xml(*elements[offset : offset + page_size])
        for offset in range(0, len(elements), page_size)
    }
    log_dir.mkdir()

    def transport(url, params):
        if (params["db"], params["api_key"]) != ("pubmed", API_KEY) or API_KEY in url:
            raise ValueError("wrong request")
        if url.endswith("/esearch.fcgi"):
            session_xml = "<QueryKey>1</QueryKey><WebEnv>W</WebEnv><TermSet><Count>99</Count></TermSet>"
            return f"<eSearchResult><Count>{len(elements)}</Count>{session_xml}</eSearchResult>".encode()
        if (params["query_key"], params["WebEnv"], params["retmax"]) != (
            "1",
            "W",
            str(page_size),
        ):
            raise ValueError("wrong request")
        offset = int(params["retstart"])
        (log_dir / f"{offset}-{uuid.uuid4()}").write_text(str(time.time()))
        if offset == page_size and len(list(log_dir.glob(f"{offset}-*"))) == 1:
            raise OSError("429 Too Many Requests")
        return pages[offset].encode()

    return transport


def test_parallel_fetch_respects_service_rate_limit(spark, tmp_path):
    elements = [book_xml(99), *(article(pmid, "keep") for pmid in range(22))]
    transport = make_fake_transport(tmp_path / "log", elements, page_size=2)
    source = service.ServiceSource(
        spark, API_KEY, page_size=2, connections=4, retry_pause=0, transport=transport
    )
    paths = str(tmp_path / "corpus"), str(tmp_path / "downloads")
    store = plans.setup_from_search(
        source, ["gene"], make_title_classifier(), *paths, DAY
    )

    assert collect_titles(store.read()) == [(pmid, "keep") for pmid in range(22)]
    request_logs = list((tmp_path / "log").iterdir())
    assert Counter(int(path.name.split("-")[0]) for path in request_logs) == Counter(
        [*range(0, 23, 2), 2]
    )
    start_times = sorted(float(path.read_text()) for path in request_logs)
    assert all(
        sixth - first > 0.9 for first, sixth in zip(start_times, start_times[5:])
    )
    assert not any(
        API_KEY.encode() in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def make_limited_service(
    spark,
    entered_dates: dict[int, str],
    session_id: str,
    down_from: int = 99,
    up_from: int = 0,
):
    """Build a fake service capped at four records per search.

    Fetches succeed only for `session_id` and for offsets in [up_from, down_from).
    """

    def find_matching_pmids(term: str) -> list[int]:
        min_date, max_date = (
            re.findall(r"([\d/]+):([\d/]+)\[edat]", term) or [("0", "9")]
        )[0]
        min_id, max_id = map(
            int, (re.findall(r"(\d+):(\d+)\[uid]", term) or [(0, 99)])[0]
        )
        return [
            pmid
            for pmid, day in entered_dates.items()
            if min_date <= day <= max_date and min_id <= pmid <= max_id
        ]

    def transport(url, params):
        if "term" in params:
            pmids = find_matching_pmids(params["term"])
            ids_xml = "".join(f"<Id>{pmid}</Id>" for pmid in pmids[:4])
            session_xml = f"<QueryKey>{params['term']}</QueryKey><WebEnv>{session_id}</WebEnv><IdList>{ids_xml}</IdList>"
            return f"<eSearchResult><Count>{len(pmids)}</Count>{session_xml}</eSearchResult>".encode()
        start = int(params["retstart"])
        end = int(params["retstart"]) + int(params["retmax"])
        if (
            params["WebEnv"] != session_id
            or end > 4
            or not up_from <= start < down_from
        ):
            return b"<eFetchResult><ERROR>Unable to obtain query</ERROR></eFetchResult>"
        return template.format(
            "".join(
                records[pmid]
                for pmid in find_matching_pmids(params["query_key"])[start:end]
            )
        ).encode()

    template = page_xml("{}")
    records = {pmid: article(pmid) for pmid in entered_dates}
    limits = {
        "page_size": 3,
        "max_results": 4,
        "requests_per_second": 10_000,
        "retry_pause": 0,
    }
    return service.ServiceSource(spark, transport=transport, **limits)


def test_search_over_result_limit_is_split_and_still_yields_full_pages(spark, tmp_path):
    entered_dates = {pmid: f"2020/01/{min(pmid, 8):02}" for pmid in range(1, 15)}
    pages = read_saved_pages(
        plans.download_search(
            make_limited_service(spark, entered_dates, "A"),
            ["gene"],
            str(tmp_path),
            DAY,
        )
    )
    assert pages == {
        f"results{page}.xml": list(entered_dates)[3 * page : 3 * page + 3]
        for page in range(5)
    }


@pytest.mark.parametrize(
    "later, up_from",
    [([1, 2, 3, 4], 3), ([5, 2, 3, 4], 0)],
    ids=["same result", "other result"],
)
def test_resume_after_session_expiry_reuses_pages_only_if_result_is_unchanged(
    spark, tmp_path, later, up_from
):
    failing_source = make_limited_service(
        spark, dict.fromkeys([1, 2, 3, 4], "2020"), "A", down_from=3
    )
    with pytest.raises(IncompleteDownloadError):
        plans.download_search(failing_source, ["gene"], str(tmp_path), DAY)
    recovered_source = make_limited_service(
        spark, dict.fromkeys(later, "2020"), "B", up_from=up_from
    )
    pages = read_saved_pages(
        plans.download_search(recovered_source, ["gene"], str(tmp_path), DAY)
    )
    assert pages == {"results0.xml": later[:3], "results1.xml": [4]}


@pytest.mark.parametrize(
    "answer",
    [None, f'{{"error": "{API_KEY}?"}}', "<eSearchResult><ERROR/></eSearchResult>"],
)
def test_failing_search_is_attempted_four_times_without_leaking_api_key(
    spark, monkeypatch, caplog, answer
):
    sent_keys = []

    def transport(url, params):
        sent_keys.append(params["api_key"])
        if answer is None:
            raise OSError(f"cannot send {params}")
        return answer.encode()

    monkeypatch.setenv(service.API_KEY_ENV_VAR, API_KEY)
    source = service.ServiceSource(spark, retry_pause=0, transport=transport)
    with pytest.raises(service.ServiceError) as exc_info:
        source.search(SearchRequest(["gene"]), "unused")
    assert sent_keys == [API_KEY] * 4
    assert API_KEY not in f"{exc_info.value} {caplog.text} {vars(source)}"


def test_search_expression_groups_terms_before_date_filters_and_exclusions():
    request = SearchRequest(
        ["a AND b", "c"], DateWindow(DAY, NEXT_WEEK), excluding=["d"]
    )
    date_range = "2024/01/20:2024/01/27"
    assert (
        service.build_search_expression(request)
        == f"((a AND b) OR (c)) AND ({date_range}[edat] OR {date_range}[mdat]) NOT ((d))"
    )
