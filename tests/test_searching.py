"""Tests for term matching, incremental update windows and search yield estimates."""

import random
from datetime import date

import pytest

from litsieve.operators import search, search_reports
from litsieve.operators.dates import DateWindow, RunRefusedError, change_window
from litsieve.queries import searches
from litsieve.queries.inputs import QueryInputs
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_table_rows,
    values,
    write_tables,
)


@pytest.fixture(params=[1_000, 5], ids=["one pass", "several passes"])
def any_number_of_terms(request, monkeypatch):
    monkeypatch.setattr(search, "TERMS_PER_PASS", request.param)


def test_search_accepts_large_table_of_overlapping_terms(spark):
    terms_df = spark.range(110_000).selectExpr("concat('g', id) AS term")
    citations_df = make_dataframe(
        spark, [{"title": "G109999 g7"}], "title string, abstract string"
    )
    matched_terms = values(
        search.Searches.of(spark, {"many": terms_df}).hit_rows(citations_df), "terms"
    )
    assert matched_terms == [
        (["g1", "g10", "g109", "g1099", "g10999", "g109999", "g7"],)
    ]


def test_all_matching_strategies_agree_with_brute_force(
    spark, odd_dir, any_number_of_terms
):
    inputs = QueryInputs(spark, odd_dir)
    expected = [
        (row["record_id"], name, sorted(matched_terms))
        for name, terms in brute.searches(odd_dir).items()
        for row in read_table_rows(odd_dir, "parsed_citations")
        if (matched_terms := brute.find_matching_terms(row, terms))
    ]
    assert values(
        inputs.searches().hit_rows(inputs.deliveries(), "record_id"), "*"
    ) == sorted(expected)


def test_terms_are_literal_and_never_span_title_and_abstract(
    spark, any_number_of_terms
):
    texts = [
        ("REGENERATE", None),
        ("tumour", "cell"),
        (None, "x" * 50_000 + " tumour cell"),
        ("abc", "eclat"),
        ("a.c", "gene"),
        ("𝛼z", None),
    ]
    rows = (
        {"id": row_id, "title": title, "abstract": abstract}
        for row_id, (title, abstract) in enumerate(texts)
    )
    term_searches = search.Searches.of(
        spark, {"one": ["Gene", "tumour cell", "a.c", "éclat", "?z"], "two": ["gene"]}
    )
    matches = term_searches.matching(
        make_dataframe(spark, rows, "id int, title string, abstract string")
    )
    assert values(matches, "id") == [(0,), (2,), (4,)]


@pytest.mark.parametrize("today", [date(2024, 1, 21), date(2024, 1, 27)])
def test_change_window_starts_day_before_last_run(today):
    assert change_window(date(2024, 1, 20), today) == DateWindow(
        date(2024, 1, 19), today
    )


@pytest.mark.parametrize("last_run", [None, date(2024, 1, 20), date(2024, 1, 21)])
def test_update_requires_last_run_at_least_one_day_earlier(last_run):
    with pytest.raises(RunRefusedError):
        change_window(last_run, date(2024, 1, 20))


def test_sampled_yield_estimate_is_within_two_percent(spark, test_data):
    inputs = QueryInputs(spark, str(test_data / "sf0.1"))
    exact, estimated = (
        values(
            search_reports.estimate_yield(
                inputs.catalogue(), inputs.searches(), inputs.model(), sample_size
            ),
            "*",
        )
        for sample_size in (10**9, 5_000)
    )
    assert exact != estimated
    for (name, rows, matches, relevant), (
        est_name,
        est_rows,
        est_matches,
        est_relevant,
    ) in zip(exact, estimated):
        assert (name, rows) == (est_name, est_rows)
        assert 0 <= est_relevant <= est_matches <= (rows if matches else 0)
        assert (
            max(abs(est_matches - matches), abs(est_relevant - relevant)) <= 0.02 * rows
        )


def compute_greedy_selection(data_dir):
    pmids_by_term = {
        term: set() for terms in brute.searches(data_dir).values() for term in terms
    }
    for row in read_table_rows(data_dir, "stored_corpus"):
        for term in brute.find_matching_terms(row, pmids_by_term):
            pmids_by_term[term] |= {row["pmid"]} - {None}
    coverable, covered, selected = set().union(*pmids_by_term.values()), set(), []
    while len(covered) * 100 < 95 * len(coverable):
        neg_gain, term = min(
            (-len(pmids - covered), term) for term, pmids in pmids_by_term.items()
        )
        covered |= pmids_by_term[term]
        selected.append(
            {
                "pick_order": len(selected) + 1,
                "term": term,
                "gained": -neg_gain,
                "covered": len(covered),
            }
        )
    return selected


def test_term_selection_is_greedy(spark, data_dir):
    assert_same_rows(
        searches.search_term_selection(spark, data_dir),
        compute_greedy_selection(data_dir),
    )


def test_term_selection_is_greedy_with_many_ties(spark, tmp_path):
    rng = random.Random(3)
    terms = [f"{letter}{number:02d}" for letter in "aｚ𝛼" for number in range(15)]
    data_dir = write_tables(
        tmp_path,
        stored_corpus=[
            {"pmid": pmid, "title": " ".join(rng.sample(terms, 2))}
            for pmid in range(70)
        ],
        search_terms=[{"search_name": "all", "term": term} for term in terms],
    )
    assert_same_rows(
        searches.search_term_selection(spark, data_dir),
        compute_greedy_selection(data_dir),
    )
