"""Tests for record linkage, subject rollups and the co-authorship network on pathological graphs."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import Window

from litsieve.queries import content, sql
from litsieve.sources import scratch
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def consortia_dir(tmp_path_factory):
    """Write a skewed corpus: two overlapping consortia, an author on a third of the papers, and an isolated pair."""
    rng = random.Random(5)
    authors = [f"Author {i}" for i in range(300)]
    author_lists = [authors[:150], authors[100:240], *[["Duo A", "Duo B"]] * 30]
    author_lists += [
        [*rng.sample(authors, 2), *(["Common Name"] if i < 30 else [])]
        for i in range(60)
    ]
    corpus = [
        {"pmid": pmid, "author": "; ".join(author_list)}
        for pmid, author_list in enumerate(author_lists)
    ]
    return write_tables(tmp_path_factory.mktemp("consortia"), stored_corpus=corpus)


def assert_ranks_match_exact_solution(spark, data_dir):
    authors_by_pmid = defaultdict(set)
    edges = defaultdict(Counter)
    for row in read_table_rows(data_dir, "stored_corpus"):
        if row["pmid"] is not None:
            authors_by_pmid[row["pmid"]] |= brute.items(row["author"])
    for authors in authors_by_pmid.values():
        for author, coauthor in permutations(authors, 2):
            edges[author][coauthor] += 1 / (len(authors) - 1)
    expected = dict.fromkeys(edges, 1.0)
    for _ in range(100):
        contribs = {
            author: expected[author] / edges[author].total() for author in edges
        }
        expected = {
            a: 0.15 + 0.85 * sum(contribs[b] * weight for b, weight in edges[a].items())
            for a in edges
        }

    actual = collect_rows(content.author_rank(spark, data_dir))
    assert sorted((row["author"], row["coauthors"]) for row in actual) == sorted(
        (a, len(edges[a])) for a in edges
    )
    assert {row["author"]: row["centrality"] for row in actual} == pytest.approx(
        expected, rel=0.01
    )


def test_author_rank(spark, data_dir):
    assert_ranks_match_exact_solution(spark, data_dir)


def test_author_rank_handles_skewed_author_lists_without_window_functions(
    spark, consortia_dir, monkeypatch
):
    monkeypatch.delattr(Window, "partitionBy")
    assert_ranks_match_exact_solution(spark, consortia_dir)


def test_author_rank_iterations_do_not_broadcast(spark, tmp_path, monkeypatch, capsys):
    original_stage = scratch.stage

    def explain_and_stage(df):
        if "centrality" in df.columns:
            df.collect()
            df.explain()
        return original_stage(df)

    monkeypatch.setattr(scratch, "stage", explain_and_stage)
    corpus = [
        {"pmid": pmid, "author": authors}
        for pmid, authors in enumerate(["A; B; C", "A; B; C", "A; B"])
    ]
    assert_ranks_match_exact_solution(
        spark, write_tables(tmp_path, stored_corpus=corpus)
    )
    physical_plans = capsys.readouterr().out
    assert "isFinalPlan=true" in physical_plans
    assert physical_plans.count("BroadcastExchange") == 0


def test_long_author_lists_yield_each_pair_once(spark, consortia_dir):
    expected = run_sql(consortia_dir, sql.build_statement("coauthor_pairs")).to_pylist()
    assert_same_rows(content.coauthor_pairs(spark, consortia_dir), expected)


def test_long_chain_and_shared_doi_each_form_one_connected_component(spark, tmp_path):
    chain = [
        {"pmid": pmid, "doi": f"d{pmid // 2}", "pmc": f"p{(pmid + 1) // 2}"}
        for pmid in range(1, 601)
    ]
    shared_doi = [
        {"pmid": pmid, "doi": "HOT" if pmid < 1100 else " hot"}
        for pmid in range(1001, 1301)
    ]
    unlinked = [
        {"pmid": 2000, "pmc": "hot"},
        {"pmid": 2001, "doi": " "},
        {"pmid": None, "doi": "hot", "pmc": "p1"},
    ]
    groups_df = content.linked_record_groups(
        spark, write_tables(tmp_path, stored_corpus=chain + shared_doi + unlinked)
    )
    member_counts = Counter(values(groups_df, "group_id", "group_size"))
    assert member_counts == {
        (1, 600): 600,
        (1001, 300): 300,
        (2000, 1): 1,
        (2001, 1): 1,
    }


def test_subject_rollup_handles_deep_hierarchies_and_cycles(spark, tmp_path):
    path = [(f"P{depth}", f"P{depth - 1}" if depth else "C0") for depth in range(70)]
    cycle = [(f"C{i}", f"C{(i + 1) % 9}") for i in range(9)]
    data_dir = write_tables(
        tmp_path,
        subject_tree=[
            {"subject_id": child, "parent_id": parent}
            for child, parent in [*path, *cycle, ("P40", "P30")]
        ],
        stored_corpus=[
            {"pmid": 1, "mesh_terms": "P69:a; P3:b"},
            {"pmid": 2, "mesh_terms": "C4"},
        ],
    )
    expected = run_sql(data_dir, sql.build_statement("subject_rollup")).to_pylist()
    assert_same_rows(content.subject_rollup(spark, data_dir), expected)
