"""End-to-end tests for job sequences with custom paths, columns and classifier files."""

import json
import math
import re
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from litsieve.operators.dates import RunRefusedError
from litsieve.queries import content, corpus, downloads, ingest, scoring
from litsieve.sources.catalogue import CatalogueSource
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_rows, select, read_table_rows


def load_classifier(data_dir: str, name: str) -> dict:
    [text] = (
        row["file_text"]
        for row in read_table_rows(data_dir, "classifier_files")
        if row["model_name"] == name
    )
    return json.loads(text)


def probability(row: dict, model: dict) -> float:
    features = {}
    for name, block in model["blocks"].items():
        tokens = [
            token.lower()
            for field in block["fields"]
            for token in re.findall("[A-Za-z0-9]+", row[field] or "")
        ]
        tokens = [token for token in tokens if token not in model["stop_words"]]
        ngram_sizes = range(1, block["max_ngram"] + 1)
        counts = Counter(
            " ".join(tokens[i : i + size])
            for size in ngram_sizes
            for i in range(len(tokens) - size + 1)
        )
        tfidf = {
            term: count * block["idf"][term]
            for term, count in counts.items()
            if term in block["idf"]
        }
        features[name] = {
            term: weight / math.hypot(*tfidf.values()) for term, weight in tfidf.items()
        }
    margin = model["intercept"]
    for node in model["trees"]:
        while "leaf" not in node:
            node = node[
                (
                    "above"
                    if features[node["block"]].get(node["term"], 0) > node["threshold"]
                    else "below"
                )
            ]
        margin += node["leaf"]
    return 1 / (1 + math.exp(-margin))


def merge_rows(
    target: list[dict], batch: list[dict], inserts: list[dict], merge_key: str
) -> list[dict]:
    batch_keys = {row[merge_key] for row in batch} - {None}
    unchanged_rows = [
        row | {"in_changes": False}
        for row in target
        if row[merge_key] not in batch_keys
    ]
    return unchanged_rows + [row | {"in_changes": True} for row in inserts]


def assert_output_tables(output_dir, expected: list[dict]) -> None:
    for name, rows in (
        ("corpus", expected),
        ("changes", [row for row in expected if row["in_changes"]]),
    ):
        expected_rows = [
            {column: value for column, value in row.items() if column != "in_changes"}
            for row in rows
        ]
        assert_same_rows(pq.read_table(output_dir / name).to_pylist(), expected_rows)


def test_pretrained_model_scores_match_row_by_row_tree_evaluation(spark, data_dir):
    model = load_classifier(data_dir, "screening")
    expected = []
    for row in select(data_dir, "FROM deliveries"):
        prob = probability(row, model)
        label = "Relevant" if prob >= model["cutoff"] else "Other"
        expected.append(
            dict(
                record_id=row["record_id"],
                pmid=row["pmid"],
                probability=prob,
                prediction=label,
            )
        )
    assert {row["prediction"] for row in expected} == {"Relevant", "Other"}
    assert_same_rows(scoring.pretrained_model_score(spark, data_dir), expected)


def test_corpus_supports_custom_columns_key_and_label(spark, data_dir, tmp_path):
    model = load_classifier(data_dir, "triage")

    def parse_papers(records: list) -> list[dict]:
        return [
            {
                "paper_key": row["doi"].lower() or None,
                "pmid": row["pmid"],
                "body": f"{row['title']} {row['abstract']}",
            }
            | {"keywords": row["keywords"], "mesh_terms": row["mesh_terms"]}
            for row in (brute.citation(record) for _, record in records)
        ]

    def filter_included(rows: list[dict]) -> list[dict]:
        return [
            row | {"prediction": "include"}
            for row in rows
            if probability(row, model) >= model["cutoff"]
        ]

    batch = parse_papers(brute.downloaded_records(data_dir))
    expected = merge_rows(
        filter_included(parse_papers(brute.catalogue_records(data_dir))),
        batch,
        filter_included(batch),
        "paper_key",
    )
    assert_same_rows(
        corpus.custom_corpus_run(spark, data_dir, output=str(tmp_path)), expected
    )
    assert_output_tables(tmp_path, expected)


def test_download_build_and_two_refreshes_write_plain_parquet_tables(
    spark, data_dir, tmp_path
):
    matches = brute.matches(data_dir)
    expected = []
    last_run_date = None
    for run_date in corpus.LIFECYCLE_DAYS:
        window_start = last_run_date - timedelta(days=1) if last_run_date else date.min
        batch = [
            brute.citation(record)
            for row, record in matches
            if row["entered_date"] <= run_date
            and any(
                dt and window_start <= dt <= run_date
                for dt in (row["entered_date"], row["modified_date"])
            )
        ]
        expected = merge_rows(expected, batch, brute.relevant(data_dir, batch), "pmid")
        last_run_date = run_date
    assert_same_rows(
        corpus.corpus_lifecycle(spark, data_dir, parallelism=3, output=str(tmp_path)),
        expected,
    )
    assert_output_tables(tmp_path, expected)


def test_incremental_extract_resumes_from_saved_watermark(spark, odd_dir, tmp_path):
    def extract_pmids(today: date) -> set[int]:
        df = downloads.incremental_extract(
            spark, odd_dir, today=today, output=str(tmp_path)
        )
        return {row["pmid"] for row in collect_rows(df)}

    initial_pmids = extract_pmids(date(2024, 6, 30))
    with pytest.raises(RunRefusedError):
        extract_pmids(date(2024, 6, 30))
    dates = {
        row["pmid"]: (row["entered_date"], row["modified_date"])
        for row, _ in brute.matches(odd_dir)
    }
    recent_pmids = {
        pmid
        for pmid in dates
        if any(brute.in_window(day, date(2024, 6, 29)) for day in dates[pmid])
    }
    assert (
        extract_pmids(date(2024, 7, 1)) == recent_pmids != recent_pmids | initial_pmids
    )


def test_paged_source_retries_missing_page(spark, odd_dir, monkeypatch):
    original_fetch = CatalogueSource.fetch
    filters = iter(["false"])
    monkeypatch.setattr(
        CatalogueSource,
        "fetch",
        lambda *args: original_fetch(*args).filter(next(filters, "true")),
    )
    assert downloads.paged_source(spark, odd_dir).count() == len(brute.matches(odd_dir))


def test_quarantine_and_term_tables_are_readable(spark, odd_dir, tmp_path):
    def read_output(path: str) -> list[dict]:
        return pq.read_table(tmp_path / path).to_pylist()

    statuses = {
        file["file_id"]: brute.file_status(file)
        for file in read_table_rows(odd_dir, "xml_files")
    }
    invalid_files = sorted(
        (file_id, status)
        for file_id, status in statuses.items()
        if status not in ("good", "ignored")
    )
    ingest.xml_scan(spark, odd_dir, output=str(tmp_path))
    ingest.xml_file_audit(spark, odd_dir, output=str(tmp_path))
    assert (
        sorted(
            (int(row["file_name"][:-4]), row["file_status"])
            for row in read_output("scan/_tables/quarantine")
        )
        == invalid_files
    )
    assert (
        sorted(
            (row["file_id"], row["file_status"])
            for row in read_output("audit/_tables/quarantine")
        )
        == invalid_files
    )

    terms_df = content.citation_terms(spark, odd_dir, output=str(tmp_path))
    assert_same_rows(
        terms_df.filter("kind = 'chemical'"),
        read_output("terms/_tables/terms-chemical"),
    )
