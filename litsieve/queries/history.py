"""Queries for corpus change history and reconciliation against the source."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.operators import history, quality
from litsieve.queries.inputs import QueryInputs


def update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge outcome per run and delivered citation: inserted, replaced, removed or ignored."""
    inputs = QueryInputs(spark, data_dir)
    return history.merge_outcomes(
        inputs.table("stored_corpus"), inputs.scored_deliveries()
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered, added and removed row counts for each run, and the resulting corpus size."""
    inputs = QueryInputs(spark, data_dir)
    return history.run_totals(
        inputs.table("stored_corpus"),
        inputs.scored_deliveries(),
        inputs.table("run_log"),
    )


def corpus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each citation's corpus membership intervals, with their start and end runs."""
    inputs = QueryInputs(spark, data_dir)
    return history.membership_intervals(
        inputs.table("stored_corpus"), inputs.scored_deliveries()
    )


def corpus_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of inserts and deletes needed to bring a copy of the stored corpus up to date."""
    inputs = QueryInputs(spark, data_dir)
    return history.net_changes(
        inputs.table("stored_corpus"), inputs.deliveries(), inputs.model()
    )


def corpus_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored citations that are stale or no longer in the source."""
    inputs = QueryInputs(spark, data_dir)
    return quality.reconcile(inputs.table("stored_corpus"), inputs.catalogue())
