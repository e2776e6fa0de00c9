"""Schemas and readers for the service's input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.schema import CORPUS_SCHEMA, PARSER_COLUMNS, string_columns_ddl
from litsieve.sources import files

SCHEMAS = {
    # Downloaded files and the search requests that produced them.
    "xml_files": (
        "file_id bigint, download_id bigint, run_id bigint, file_name string, fetched_at timestamp, file_text string"
    ),
    "downloads": "download_id bigint, run_id bigint, requested_at timestamp, page_size int, response_xml string",
    # Parsed deliveries and the corpus they have yet to be merged into.
    "parsed_citations": (
        "record_id bigint, run_id bigint, parsed_at timestamp, file_name string, "
        f"{string_columns_ddl(PARSER_COLUMNS)}, journal string, issn_linking string"
    ),
    "stored_corpus": CORPUS_SCHEMA,
    # Mirror of the remote service, with the current version of each record.
    "source_catalogue": "pmid bigint, entered_date date, modified_date date, record_xml string",
    # Manual review labels for delivered records.
    "review_labels": "record_id bigint, verdict string",
    "run_log": "run_id bigint, as_of date, run_kind string, run_status string, snapshot_name string",
    "search_terms": "search_name string, term string",
    "model_weights": "model_name string, feature string, token string, weight int",
    "classifier_files": "model_name string, file_name string, file_text string",
    # Searches against the remote service and the recorded response to each request attempt.
    "service_searches": "search_id bigint, terms array<string>, page_size int",
    "service_answers": (
        "answer_id bigint, search_id bigint, request_kind string, web_env string, retstart int, "
        "http_status int, body string"
    ),
    "subject_tree": "subject_id string, subject_name string, parent_id string",
}

# A table below this size yields only a few input splits, or just one if it has a single row group.
_SMALL_TABLE_BYTES = 32 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for expensive per-row work. Only small tables are repartitioned, to use all cores."""
    df = read_table(spark, data_dir, name)
    entries = files.list_folder(files.qualify_path(spark, table_path(data_dir, name)))
    if (
        all(entry.is_file for entry in entries)
        and sum(entry.size for entry in entries) < _SMALL_TABLE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream that picks up newly added files."""
    # By default Spark skips files a week older than the newest, and a late-arriving file may keep its old timestamp.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only via a glob, so wrap the name in braces.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
