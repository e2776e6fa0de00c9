"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from litsieve import streaming
from litsieve.queries import sql, streams
from litsieve.queries.inputs import QueryInputs
from litsieve.schema import CITATION_COLUMNS, TEXT_COLUMNS
from litsieve.sources.store import QUARANTINE, Store
from litsieve.sources.tables import SCHEMAS, stream_table
from litsieve.streaming.monitors import ALERTS, COMPLETE_DOWNLOADS, COUNTS, VERSIONS
from tests import brute_force as brute
from tests.support import (
    make_arrow_table,
    article,
    assert_same_rows,
    corpus_store,
    page_xml,
    collect_rows,
    run_sql,
    select,
    read_table_rows,
    make_title_classifier,
    collect_titles,
    values,
    write_files,
)


@pytest.fixture
def inputs(spark, odd_dir):
    return QueryInputs(spark, odd_dir)


@pytest.fixture
def feed(spark, tmp_path):
    return QueryInputs(spark, str(tmp_path))


@pytest.fixture
def run_with_stops(odd_dir, tmp_path, monkeypatch):
    """Stream each table as three files of randomly ordered rows, each with an mtime 45 days before the previous one.

    The stream is restarted after two injected failures: one before a commit and one just after.
    """
    original_draft = Store.draft

    @contextmanager
    def fail_before_commit(store, job):
        with original_draft(store, job) as draft:
            yield draft
            raise InterruptedError

    @contextmanager
    def fail_after_commit(store, job):
        with original_draft(store, job) as draft:
            yield draft
        raise InterruptedError

    def run(start_query, tables=("parsed_citations",)):
        for part, failing_draft in enumerate(
            [fail_before_commit, fail_after_commit, None]
        ):
            for name in tables:
                rows = read_table_rows(odd_dir, name)
                random.Random(name).shuffle(rows)
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                path = tmp_path / f"{name}.parquet/{part}.parquet"
                pq.write_table(make_arrow_table(rows[part::3], SCHEMAS[name]), path)
                os.utime(path, (time.time() - part * 45 * 86_400,) * 2)
            if failing_draft:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(Store, "draft", failing_draft)
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run


def assert_one_row_per_key(actual, candidates, key_columns):
    """Assert that each candidate key occurs exactly once and that its row is one of the candidates."""
    rows = collect_rows(actual)
    assert all(row in candidates for row in rows)
    assert values(actual, *key_columns) == sorted(
        {tuple(row[name] for name in key_columns) for row in candidates}
    )


def assert_alerts(actual, data_dir):
    candidates_sql = """
        SELECT search_name, pmid, record_id FROM term_hits JOIN scored USING (record_id)
        WHERE pmid IS NOT NULL AND prediction = 'Relevant'
    """
    assert_one_row_per_key(
        actual, select(data_dir, candidates_sql), ["search_name", "pmid"]
    )


def assert_archive(actual, data_dir):
    text_exprs = ", ".join(f"coalesce({name}, '') AS {name}" for name in TEXT_COLUMNS)
    versions = select(
        data_dir,
        f"SELECT pmid, {text_exprs}, record_id FROM deliveries WHERE pmid IS NOT NULL",
    )
    assert_one_row_per_key(actual, versions, CITATION_COLUMNS)


def test_stream_search_alerts(spark, data_dir):
    assert_alerts(streams.stream_search_alerts(spark, data_dir), data_dir)


def test_stream_version_archive(spark, data_dir):
    assert_archive(streams.stream_version_archive(spark, data_dir), data_dir)


def test_upsert_rewrites_only_files_containing_batch_keys(spark, feed, tmp_path):
    store = corpus_store(
        spark, tmp_path / "my corpus 100%", [(1, "keep stored"), (2, "keep stored")]
    )
    stored_file = store.read().inputFiles()[0]
    source_dir = tmp_path / "parsed_citations.parquet"
    source_dir.mkdir()

    def upsert_and_list_files(pmid):
        rows = [{"run_id": 1, "pmid": pmid, "title": "keep new"}]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["parsed_citations"]),
            source_dir / f"{pmid}.parquet",
        )
        streaming.stream_update(
            store, feed.delivery_stream(), make_title_classifier()
        ).awaitTermination()
        return store.read().inputFiles()

    assert stored_file in upsert_and_list_files("3")
    assert store.unused_folders() == []
    assert stored_file not in upsert_and_list_files("2")
    assert collect_titles(store.read()) == [
        (1, "keep stored"),
        (2, "keep new"),
        (3, "keep new"),
    ]


def test_alerts_are_emitted_exactly_once(inputs, feed, run_with_stops):
    store = inputs.new_store("alerts")
    run_with_stops(
        lambda: streaming.stream_alerts(
            store, feed.delivery_stream(), inputs.searches(), inputs.model()
        )
    )
    assert_alerts(store.read(ALERTS), inputs.data_dir)


def test_versions_are_archived_exactly_once(inputs, feed, run_with_stops):
    store = inputs.new_store("archive")
    run_with_stops(lambda: streaming.stream_archive(store, feed.delivery_stream()))
    assert_archive(store.read(VERSIONS).drop("digest"), inputs.data_dir)


def test_rows_are_counted_exactly_once(inputs, feed, run_with_stops):
    store = inputs.new_store("counts")
    run_with_stops(
        lambda: streaming.stream_counts(store, feed.delivery_stream(), inputs.model())
    )
    assert_same_rows(
        store.read(COUNTS),
        run_sql(
            inputs.data_dir, sql.build_statement("stream_delivery_counts")
        ).to_pylist(),
    )


def test_page_and_request_state_persists_until_download_completes(
    spark, inputs, feed, run_with_stops
):
    store = inputs.new_store("completion")
    tables = ("downloads", "xml_files")

    def start_query():
        return streaming.stream_completion(
            store, *(stream_table(spark, feed.data_dir, name) for name in tables)
        )

    run_with_stops(start_query, tables)
    expected = brute.find_complete_downloads(
        *(read_table_rows(inputs.data_dir, name) for name in tables)
    )
    assert_same_rows(store.read(COMPLETE_DOWNLOADS), expected)


def test_pages_are_ingested_once_and_invalid_pages_are_quarantined(spark, tmp_path):
    store = Store(spark, str(tmp_path / "corpus"))
    file_batches = [
        {
            "a.xml": page_xml(article(1, "keep"), *[article(2, "drop")] * 10_000),
            "nothing.xml": "",
        },
        {
            "again.xml": page_xml(article(1, "keep")),
            "error.xml": "<ERROR/>",
            "notes.txt": page_xml(article(3, "keep")),
        },
        {
            "_late.xml": page_xml(article(4, "keep")),
            ".late.xml": page_xml(article(5, "keep")),
        },
        {},
    ]
    for new_files in file_batches:
        folder = write_files(tmp_path / "xml", new_files)
        streaming.stream_build(
            store, folder, make_title_classifier(), files_per_batch=1
        ).awaitTermination()
    assert collect_titles(store.read()) == [
        (1, "keep"),
        (1, "keep"),
        (4, "keep"),
        (5, "keep"),
    ]
    assert values(store.read(QUARANTINE), "*") == [
        ("error.xml", "wrong_root"),
        ("nothing.xml", "empty"),
    ]


def test_stream_fails_when_checkpoint_is_older_than_tables(inputs):
    store = inputs.new_store("archive")
    with store.draft("stream") as draft:
        draft.remember(stream_batch=5)
    with pytest.raises(StreamingQueryException, match="checkpoint is older"):
        streaming.stream_archive(store, inputs.delivery_stream()).awaitTermination()
