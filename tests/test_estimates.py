"""Tests for the error bounds of approximate reports, including inputs large enough to make the sketches lossy."""

from collections import Counter, defaultdict

import pytest

from litsieve.queries import scoring
from tests import brute_force as brute
from tests.support import collect_rows, select, read_table_rows, values, write_tables


@pytest.fixture(scope="module", params=["sf0.1", "odd rows"])
def data_dir(request, test_data, odd_dir):
    return odd_dir if request.param == "odd rows" else str(test_data / request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_run = defaultdict(list)
    for row in read_table_rows(data_dir, "parsed_citations"):
        rows_by_run[row["run_id"]].append(row)
    coverage = values(scoring.approx_run_coverage(spark, data_dir), "*")
    assert [row[:2] for row in coverage] == [
        (run_id, len(rows_by_run[run_id])) for run_id in sorted(rows_by_run)
    ]

    seen_pmids, seen_authors = set(), set()
    for run_id, _, *estimates in coverage:
        pmids = {brute.key(row["pmid"]) for row in rows_by_run[run_id]} - {None}
        authors = set().union(
            *(brute.items(row["authors"]) for row in rows_by_run[run_id])
        )
        seen_pmids = seen_pmids | pmids
        seen_authors = seen_authors | authors
        assert estimates == pytest.approx(
            [len(pmids), len(authors), len(seen_pmids), len(seen_authors)],
            rel=0.05,
            abs=2,
        )


def test_score_quantiles_are_within_one_percentage_point(spark, data_dir):
    runs = select(
        data_dir, "SELECT run_id, list(score) AS scores FROM scored GROUP BY ALL"
    )
    scores = {run["run_id"]: run["scores"] for run in runs}
    quantiles = values(scoring.approx_score_quantiles(spark, data_dir), "*")
    assert [row[:2] for row in quantiles] == [
        (run_id, pct) for run_id in sorted(scores) for pct in (5, 25, 50, 75, 95)
    ]
    for run_id, percentile, record_count, score in quantiles:
        assert record_count == len(scores[run_id]) and score in scores[run_id]
        assert (
            100 * sum(value < score for value in scores[run_id])
            <= (percentile + 1) * record_count
        )
        assert (
            100 * sum(value <= score for value in scores[run_id])
            >= (percentile - 1) * record_count
        )


def assert_frequent_keywords(spark, data_dir):
    rows = read_table_rows(data_dir, "parsed_citations")
    counts = Counter(
        keyword
        for row in rows
        for keyword in brute.items((row["keywords"] or "").lower())
    )
    total = counts.total()
    actual = collect_rows(scoring.approx_frequent_keywords(spark, data_dir))
    assert {keyword for keyword in counts if counts[keyword] >= 0.002 * total} <= {
        row["keyword"] for row in actual
    }
    for row in actual:
        assert row["total"] == total
        assert (
            counts[row["keyword"]]
            >= 0.001 * total
            >= abs(row["est_count"] - counts[row["keyword"]])
        )


def test_frequent_keywords(spark, data_dir):
    assert_frequent_keywords(spark, data_dir)


def test_finds_frequent_keywords_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    rows = [
        {"keywords": f"rare {i}; scarce {i}; Common {int(i**0.35)}"}
        for i in range(40_000)
    ]
    assert_frequent_keywords(spark, write_tables(tmp_path, parsed_citations=rows))
