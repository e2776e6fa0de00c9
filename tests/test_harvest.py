"""Tests for bulk search downloads, using recorded responses and the real service client."""

from collections import defaultdict
from urllib.error import HTTPError

from litsieve import plans
from litsieve.plans.harvest import SEARCHES, MAX_SESSIONS, MAX_ATTEMPTS
from litsieve.queries import downloads
from litsieve.sources.service import ServiceSource
from litsieve.sources.tables import SCHEMAS
from tests import brute_force as brute
from tests.support import (
    article,
    make_dataframe,
    page_xml,
    collect_rows,
    read_table_rows,
    values,
)


def replay_download(search: dict, responses: dict) -> tuple[str, int, dict]:
    """Replay one search sequentially and return its outcome, session count and the last session's pages."""

    def iter_attempts(*request_key):
        for _ in range(MAX_ATTEMPTS):
            response = (responses[(search["search_id"], *request_key)] or [{}]).pop(0)
            yield response.get("http_status"), brute.parse_xml(
                response.get("body")
            ), response.get("body")

    for session_count in range(1, MAX_SESSIONS + 1):
        roots = (
            root
            for status, root, _ in iter_attempts(None, None)
            if status == 200 and root is not None
        )
        valid_roots = (
            root
            for root in roots
            if root.findtext("Count", "").isdigit() and root.findtext("WebEnv")
        )
        search_result = next(valid_roots, None)
        if search_result is None:
            return "no_session", session_count, {}
        count = int(search_result.findtext("Count"))
        page_size = search["page_size"]
        pages = {}
        has_expired = False
        for offset in range(0, count, page_size):
            for status, root, body in iter_attempts(
                search_result.findtext("WebEnv"), offset
            ):
                tag = None if root is None else root.tag
                if status == 400 or (status, tag) == (200, "eFetchResult"):
                    has_expired = True
                    break
                if (status, tag) == (200, "PubmedArticleSet"):
                    if sum(child.tag != "DeleteCitation" for child in root) == min(
                        page_size, count - offset
                    ):
                        pages[f"results{offset // page_size}.xml"] = body
                        break
        if not has_expired:
            return (
                (
                    "complete"
                    if len(pages) == len(range(0, count, page_size))
                    else "pages_missing"
                ),
                session_count,
                pages,
            )
    return "expired", MAX_SESSIONS, pages


def test_recorded_searches_match_sequential_replay(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.1")
    responses = defaultdict(list)
    for response in sorted(
        read_table_rows(data_dir, "service_answers"),
        key=lambda response: response["answer_id"],
    ):
        responses[
            response["search_id"], response["web_env"], response["retstart"]
        ].append(response)
    expected = {
        search["search_id"]: replay_download(search, responses)
        for search in read_table_rows(data_dir, "service_searches")
    }

    actual = collect_rows(
        downloads.live_service_download(spark, data_dir, output=str(tmp_path))
    )
    assert sorted(row["search_id"] for row in actual) == sorted(expected)
    for row in actual:
        pages = {
            path.name: path.read_bytes().decode()
            for path in tmp_path.glob(f"downloads/{row['folder']}/*")
        }
        assert (row["outcome"], row["sessions"], pages) == expected[row["search_id"]]


def test_rerun_requests_only_incomplete_searches(spark, tmp_path):
    # The API key and the service are both fakes.
    api_key = "not-a-real-key"
    body = page_xml(article(1))

    def make_service(allowed_term: str) -> ServiceSource:
        def transport(url, params):
            if (
                params.get("term", allowed_term) != allowed_term
                or params["api_key"] != api_key
            ):
                raise HTTPError(url, 429, "too many requests", None, None)
            search_xml = "<eSearchResult><Count>2</Count><QueryKey>7</QueryKey><WebEnv>W</WebEnv></eSearchResult>"
            return (body if params.get("query_key") == "7" else search_xml).encode()

        return ServiceSource(
            spark,
            api_key,
            connections=2,
            requests_per_second=99,
            retry_pause=0,
            transport=transport,
        )

    rows = [
        {"search_id": 1, "terms": ["a", "b"], "page_size": 1},
        {"search_id": 2, "terms": ["c"], "page_size": 1},
    ]
    for term, expected_outcome in (("(a) OR (b)", "no_session"), ("(c)", "complete")):
        store = plans.harvest_searches(
            make_service(term),
            make_dataframe(spark, rows, SCHEMAS["service_searches"]),
            str(tmp_path),
        )
        assert values(store.read(SEARCHES), "search_id", "outcome") == [
            (1, "complete"),
            (2, expected_outcome),
        ]
    assert [path.read_text() for path in tmp_path.glob("*/results[01].xml")] == [
        body
    ] * 4
