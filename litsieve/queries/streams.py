"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from litsieve import streaming
from litsieve.queries.inputs import QueryInputs
from litsieve.schema import CORPUS_COLUMNS, CORPUS_WITH_RUN_ID_SCHEMA
from litsieve.sources.pages import archived_file_id
from litsieve.sources.tables import stream_table
from litsieve.streaming.monitors import ALERTS, COMPLETE_DOWNLOADS, COUNTS, VERSIONS


def stream_corpus_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Classify the downloaded pages as they land in a folder, and append the relevant records to a table."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("corpus")
    model = inputs.model()
    with inputs.page_folder() as folder:
        streaming.stream_build(store, folder, model).awaitTermination()
    return store.read().select(
        archived_file_id("file_name").alias("file_id"), *CORPUS_COLUMNS
    )


def stream_corpus_update(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update the stored corpus from the delivery stream, regardless of how late rows arrive."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.corpus_store()
    streaming.stream_update(
        store, inputs.delivery_stream(), inputs.model()
    ).awaitTermination()
    return store.read(schema=CORPUS_WITH_RUN_ID_SCHEMA)


def stream_search_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit one alert per saved search for each relevant citation that matches it."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("alerts")
    streaming.stream_alerts(
        store, inputs.delivery_stream(), inputs.searches(), inputs.model()
    ).awaitTermination()
    return store.read(ALERTS)


def stream_delivery_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count delivered, relevant and missing-key rows per run and hour as they arrive."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("counts")
    streaming.stream_counts(
        store, inputs.delivery_stream(), inputs.model()
    ).awaitTermination()
    return store.read(COUNTS)


def stream_download_completion(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Mark downloads complete once all their pages arrive intact, so updates never start on a partial batch."""
    store = QueryInputs(spark, data_dir, output).new_store("completion")
    downloads, xml_files = (
        stream_table(spark, data_dir, name) for name in ("downloads", "xml_files")
    )
    streaming.stream_completion(store, downloads, xml_files).awaitTermination()
    return store.read(COMPLETE_DOWNLOADS)


def stream_version_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the delivery stream and archive each distinct version of each citation."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("archive")
    streaming.stream_archive(store, inputs.delivery_stream()).awaitTermination()
    return store.read(VERSIONS).drop("digest")
