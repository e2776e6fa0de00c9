"""Corpus change history, computed for all runs at once instead of replaying each run.

``labelled`` contains the deliveries with ``run_id``, ``pmid`` and ``prediction``. They are aggregated by key and run
before windowing, so each window partition has one row per run regardless of duplicate deliveries.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, lag, lit, when

from litsieve.operators.classify import Classifier, select_relevant
from litsieve.operators.merge import drop_outdated, get_latest_runs, semi_join_on_key
from litsieve.schema import CITATION_COLUMNS, RELEVANT


def merge_outcomes(corpus: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the merge outcome (inserted, replaced, removed or ignored) for each run and delivered pmid."""
    was_present = col("rows_before") > 0
    is_present = col("rows_after") > 0
    outcome = (
        when(was_present & is_present, "replaced")
        .when(is_present, "inserted")
        .when(was_present, "removed")
        .otherwise("ignored")
    )
    delivered = _key_counts_by_run(corpus, labelled).filter(
        "pmid IS NOT NULL AND run_id IS NOT NULL"
    )
    return delivered.select(
        "run_id", "pmid", outcome.alias("outcome"), "rows_before", "rows_after"
    )


def run_totals(corpus: DataFrame, labelled: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return each run's delivered, added and removed row counts and the resulting corpus size."""
    totals = (
        _key_counts_by_run(corpus, labelled)
        .groupBy("run_id")
        .agg(
            F.sum("delivered").alias("delivered"),
            F.sum("rows_after").alias("added"),
            F.sum(when(col("pmid").isNotNull(), col("rows_before"))).alias("removed"),
        )
    )
    runs = run_log.select("run_id", "as_of", "run_status").join(
        totals, "run_id", "full"
    )
    corpus_rows = F.sum(col("added") - col("removed")).over(
        Window.orderBy(asc_nulls_first("run_id"))
    )
    with_corpus_size = runs.fillna(0, ["delivered", "added", "removed"]).withColumn(
        "corpus_rows", corpus_rows
    )
    return with_corpus_size.filter("run_id IS NOT NULL")


def membership_intervals(corpus: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return one row per continuous interval that a citation was in the corpus, with its start and end runs."""
    was_present = col("rows_before") > 0
    is_present = col("rows_after") > 0
    return (
        _key_counts_by_run(corpus, labelled)
        .filter(col("pmid").isNotNull() & (was_present | is_present))
        .withColumn(
            "stay", count_if(~was_present).over(_run_order_window()).cast("int")
        )
        .groupBy("pmid", "stay")
        .agg(
            F.max(when(~was_present, col("run_id"))).alias("from_run"),
            F.max(when(~is_present, col("run_id"))).alias("to_run"),
            count_if(was_present & is_present).alias("replacements"),
        )
    )


def net_changes(
    corpus: DataFrame, deliveries: DataFrame, model: Classifier
) -> DataFrame:
    """Return each distinct row whose count is changed by the runs, with the net change as ``delta``.

    Corpus rows whose key was not delivered cannot change and are filtered out before the comparison.
    """
    latest_runs = get_latest_runs(deliveries)
    added = select_relevant(drop_outdated(deliveries, latest_runs), model).select(
        *CITATION_COLUMNS, lit(1).alias("delta")
    )
    removed = semi_join_on_key(corpus, deliveries).select(
        *CITATION_COLUMNS, lit(-1).alias("delta")
    )
    return (
        added.unionByName(removed)
        .groupBy(*CITATION_COLUMNS)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta != 0")
    )


def _run_order_window() -> WindowSpec:
    return Window.partitionBy("pmid").orderBy(asc_nulls_first("run_id"))


def _key_counts_by_run(corpus: DataFrame, labelled: DataFrame) -> DataFrame:
    """Count each key's corpus rows before and after each run. Stored rows act as an initial run with a null id."""
    stored = corpus.selectExpr(
        "pmid", "CAST(NULL AS bigint) AS run_id", "true AS is_kept"
    )
    delivered = labelled.select(
        "pmid", "run_id", (col("prediction") == RELEVANT).alias("is_kept")
    )
    return (
        stored.unionByName(delivered)
        .groupBy("pmid", "run_id")
        .agg(count("*").alias("delivered"), count_if("is_kept").alias("rows_after"))
        .withColumn("rows_before", lag("rows_after", 1, 0).over(_run_order_window()))
    )
