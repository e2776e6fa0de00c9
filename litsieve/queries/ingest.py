"""Ingestion of XML files and parser output into citations, with data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from litsieve.operators import batches, normalize, quality, records, versions
from litsieve.queries.inputs import QueryInputs
from litsieve.schema import PARSER_COLUMNS
from litsieve.sources import scratch
from litsieve.sources.pages import archived_file_id, read_pages
from litsieve.sources.store import QUARANTINE


def xml_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    fail_on_bad_pages: bool = False,
    output: str | None = None
) -> DataFrame:
    """Parse the downloaded pages into typed records with array columns, and quarantine invalid pages."""
    inputs = QueryInputs(spark, data_dir, output)
    with inputs.page_folder() as folder:
        batch = batches.stage_batch(
            read_pages(spark, folder), records.outline, fail_on_bad_pages
        )
    inputs.new_store("scan").publish(QUARANTINE, batch.bad_pages())
    parsed = (
        batch.records()
        .withColumn("file_id", archived_file_id("file_name"))
        .drop("file_name")
    )
    return (
        inputs.table("xml_files").select("file_id", "file_name").join(parsed, "file_id")
    )


def source_file_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each downloaded record with its source file."""
    tagged = batches.extract_page_records(
        QueryInputs(spark, data_dir).pages(), records.KEY_ONLY
    )
    return records.flatten(tagged, ["pmid"]).select("file_id", "file_name", "pmid")


def citation_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each downloaded record into the string columns used by the classifier and the corpus."""
    return (
        batches.stage_citations(QueryInputs(spark, data_dir).pages())
        .records()
        .select("file_id", *PARSER_COLUMNS)
    )


def citation_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the authors of each source record with their positions and affiliations."""
    return records.explode_authors(
        records.parse_valid_records(
            QueryInputs(spark, data_dir).catalogue(), records.AUTHORS
        )
    )


def xml_file_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report the status and content counts of each downloaded file, and quarantine invalid files."""
    inputs = QueryInputs(spark, data_dir, output)
    audit = scratch.stage(
        batches.audit_pages(inputs.pages().select("file_id", "file_name", "file_text"))
    )
    bad_files = batches.bad_pages(audit).select("file_id", "file_name", "file_status")
    inputs.new_store("audit").publish(QUARANTINE, bad_files)
    return audit


def citation_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 16 citation columns from the parser output, in corpus schema order."""
    return normalize.select_citation_fields(
        QueryInputs(spark, data_dir).table("parsed_citations"), keep=["record_id"]
    )


def citation_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the parser output columns to match the corpus schema."""
    return normalize.rename_fields(citation_project(spark, data_dir))


def key_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered pmid as raw text and as a number, which is null if it cannot be parsed."""
    parsed = QueryInputs(spark, data_dir).table("parsed_citations")
    return normalize.cast_key(
        parsed.selectExpr("record_id", "pmid AS pmid_text", "pmid")
    )


def citation_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the parser output to the corpus schema, with a numeric key."""
    return normalize.normalize(
        QueryInputs(spark, data_dir).table("parsed_citations"), keep=["record_id"]
    )


def batch_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine deliveries with an invalid or duplicate key, no text or no valid year, and list the failed checks."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("validation")
    quarantined = store.publish(
        QUARANTINE, quality.find_invalid_deliveries(inputs.table("parsed_citations"))
    )
    return quarantined.select(
        "record_id", explode("problems").alias("problem"), "run_id"
    )


def latest_citations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the deliveries to the latest row per citation, so they can be reclassified without another download."""
    inputs = QueryInputs(spark, data_dir, output)
    return inputs.new_store("compacted").publish(
        "latest", versions.latest(inputs.deliveries())
    )


def field_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that changed in each redelivery of a citation, to distinguish revisions from duplicates."""
    return versions.detect_revisions(QueryInputs(spark, data_dir).deliveries())
