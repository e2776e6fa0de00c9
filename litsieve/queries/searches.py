"""Queries that run the saved searches and evaluate their results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from litsieve.operators import dates, evaluation, search_reports, versions
from litsieve.operators.search import prepare_searchable_records
from litsieve.queries.inputs import TODAY, QueryInputs


def search_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source records that match each saved search, with the number of matching terms."""
    inputs = QueryInputs(spark, data_dir)
    hits = inputs.searches().hit_rows(
        prepare_searchable_records(inputs.catalogue()), "pmid"
    )
    return hits.select("search_name", "pmid", size("terms").alias("terms_matched"))


def match_count(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Count the records and pages in a full and an incremental download of each saved search."""
    inputs = QueryInputs(spark, data_dir)
    try:
        window = dates.change_window(inputs.last_run_date(), today)
    except dates.RunRefusedError:
        window = None
    return search_reports.compute_download_sizes(
        inputs.catalogue(), inputs.searches(), window
    )


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between saved searches to identify those that could share a download."""
    inputs = QueryInputs(spark, data_dir)
    return search_reports.compute_overlap(
        prepare_searchable_records(inputs.catalogue()), inputs.searches()
    )


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search term's matches among the latest deliveries and how many are relevant."""
    inputs = QueryInputs(spark, data_dir)
    searches = inputs.searches()
    predictions = inputs.model().transform(inputs.deliveries(spread=True))
    return search_reports.compute_term_yield(
        versions.latest(searches.with_hits(predictions), ("hits", "prediction")),
        searches,
    )


def search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many reviewer-confirmed citations are missed by each search and by the classifier."""
    inputs = QueryInputs(spark, data_dir)
    examples = evaluation.select_labelled_examples(
        inputs.deliveries(), inputs.table("review_labels")
    )
    return search_reports.compute_recall(
        inputs.model().transform(examples), inputs.searches()
    )


def search_term_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small subset of the saved search terms that covers nearly all of the stored corpus."""
    inputs = QueryInputs(spark, data_dir)
    return search_reports.select_terms(
        inputs.table("stored_corpus"), inputs.table("search_terms")
    )


def approx_search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from a sample how many records each search would download and the classifier would keep."""
    inputs = QueryInputs(spark, data_dir)
    return search_reports.estimate_yield(
        inputs.table("source_catalogue"), inputs.searches(), inputs.model()
    )
