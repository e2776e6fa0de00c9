"""Query plans scale, and the code paths for large or skewed input produce the same results as the default ones."""

from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, shiftright

from litsieve.operators import batches, dates, merge, scaling, versions
from litsieve.operators.classify import select_relevant
from litsieve.queries import corpus, ingest, scoring, searches
from litsieve.queries.inputs import QueryInputs
from litsieve.session import temporary_settings
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    make_title_classifier,
    values,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable all small-table optimizations."""
    monkeypatch.setattr("litsieve.sources.tables._SMALL_TABLE_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with temporary_settings(spark, settings):
        yield


def parsed_pages(spark, data_dir):
    return batches.parse_pages(QueryInputs(spark, data_dir).pages()).filter(
        "file_status = 'good'"
    )


@pytest.mark.parametrize(
    "query, parses, python_steps",
    [
        (parsed_pages, 1, 0),
        (ingest.citation_authors, 1, 0),
        (ingest.citation_normalize, 0, 0),
        (searches.search_any, 1, 0),
        (scoring.relevance_filter, 0, 1),
    ],
)
def test_narrow_transformations_run_once_without_shuffle(
    spark, data_dir, as_if_large, plan_of, query, parses, python_steps
):
    plan = plan_of(query(spark, data_dir))
    assert (
        plan.count("from_xml("),
        plan.count("EvalPython"),
        plan.count("Exchange"),
    ) == (parses, python_steps, 0)


def test_custom_model_runs_once_when_filtering_on_its_label(spark, odd_dir, plan_of):
    assert (
        plan_of(
            select_relevant(
                QueryInputs(spark, odd_dir).deliveries(), make_title_classifier()
            )
        ).count("ArrowEvalPython")
        == 1
    )


def test_key_intersect_reads_only_key_columns(spark, odd_dir, plan_of):
    plan = plan_of(corpus.key_intersect(spark, odd_dir))
    assert (
        "ReadSchema: struct<pmid:bigint>" in plan
        and "ReadSchema: struct<pmid:string>" in plan
    )
    assert plan.count("Exchange") == 1


def test_date_window_filters_are_pushed_down(spark, odd_dir, as_if_large, plan_of):
    window = dates.DateWindow(date(2024, 1, 19), date(2024, 1, 27))
    pushed_filters = plan_of(
        dates.changed_in(QueryInputs(spark, odd_dir).catalogue(), window)
    ).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(entered_date,2024-01-19)" in pushed_filters
    assert "LessThanOrEqual(modified_date,2024-01-27)" in pushed_filters


@pytest.mark.parametrize(
    "keys, stride, is_broadcast",
    [(90, 10**6, True), (2_000, 3, True), (2_000, 10**6, False)],
)
def test_batch_keys_are_broadcast_only_if_they_are_few_or_dense(
    spark, as_if_large, plan_of, monkeypatch, keys, stride, is_broadcast
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 100)
    batch_keys = {
        *range(-keys // 2 * stride, keys // 2 * stride, stride),
        2_000_000_000,
    }
    stored_keys = [None, *range(-4_000, 4_000), 10**6, 2**40]
    join_sides = (
        make_dataframe(spark, [{"pmid": key} for key in side], "pmid bigint")
        for side in (stored_keys, batch_keys)
    )
    retained_df = merge.drop_superseded(*join_sides)
    assert ("BroadcastHashJoin" in plan_of(retained_df)) == is_broadcast
    assert values(retained_df, "pmid") == [
        (key,) for key in stored_keys if key not in batch_keys
    ]


def test_merge_uses_skew_join_for_hot_key(spark, as_if_large, plan_of):
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS pmid", "id % 2 AS run_id", "sha(string(id))"
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with temporary_settings(spark, skew_settings):
        latest_df = merge.drop_outdated(skewed_df, merge.get_latest_runs(skewed_df))
        assert latest_df.toArrow().num_rows == 75_000
        assert "skew=true" in plan_of(latest_df)


@pytest.mark.parametrize("id_stride", [1, 10_000, 2**33])
def test_splitting_hot_key_across_tasks_preserves_revisions(
    spark, odd_dir, monkeypatch, id_stride
):
    skewed_columns = {
        "pmid": expr("IF(record_id % 3 = 0, 7, pmid)"),
        "record_id": (col("record_id") - 60) * id_stride,
    }
    deliveries = QueryInputs(spark, odd_dir).deliveries().withColumns(skewed_columns)
    single_window_rows = collect_rows(versions.detect_revisions(deliveries))
    monkeypatch.setattr(scaling, "HOT_KEY_ROWS", 3)
    assert_same_rows(versions.detect_revisions(deliveries), single_window_rows)


def test_running_totals_span_blocks_and_reset_per_group(spark):
    df = spark.range(-20, 20).selectExpr("explode(array('a', 'b')) AS name", "id")
    totals_df = scaling.with_running_totals(
        df, shiftright("id", 3), [col("id")], {"total": col("id")}, ["name"]
    )
    expected_totals = list(zip(range(-20, 20), accumulate(range(-20, 20))))
    assert values(totals_df, "name", "id", "total") == [
        (name, *total) for name in "ab" for total in expected_totals
    ]
