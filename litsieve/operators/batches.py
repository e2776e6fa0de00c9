"""Parse XML pages into records and a validation status.

A page is one or more rows with a ``file_name`` and an XML chunk in ``file_text``; all their other columns are equal.
Validation is per page: if any chunk is invalid, all records of that page are dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    every,
    explode,
    expr,
    is_valid_utf8,
    lit,
    posexplode_outer,
    when,
    xxhash64,
)

from litsieve.functions.text import parse_pmid, is_blank, null_to_empty
from litsieve.functions.xml import flatten_children, element_text, with_parsed_xml
from litsieve.operators.normalize import normalize
from litsieve.operators.records import ALL_FIELDS, KEY_ONLY, RecordProjection, flatten
from litsieve.operators.scaling import prepare_lookup_join
from litsieve.schema import PAGE_TAG, RECORD_TAG
from litsieve.sources import scratch
from litsieve.sources.pages import is_page_name, read_pages

# Statuses of invalid files. Any other file is either "good" or "ignored" because of its name.
BAD_STATUSES = ("empty", "malformed", "wrong_root")


class BadPagesError(ValueError):
    """Raised when a batch contains invalid pages and ``fail_on_bad_pages`` is set."""


@dataclass(frozen=True)
class Batch:
    """Pages parsed once into a staged table, with one row per record and one per chunk that has no records."""

    rows: DataFrame
    bad_pieces: int

    def records(self) -> DataFrame:
        """Return the records from valid pages, each with its source file name."""
        return (
            self._good_rows()
            .filter("is_record")
            .drop("is_record", "file_status", "books", "page_key")
        )

    def citations(self) -> DataFrame:
        """Return the records normalized to the corpus schema. The batch must come from :func:`stage_citations`."""
        return normalize(self.records())

    def count_with_books(self) -> int:
        """Count both records and books on valid pages, matching how search results are counted."""
        return (
            self._good_rows()
            .selectExpr("count_if(is_record) + coalesce(sum(books), 0)")
            .first()[0]
        )

    def bad_pages(self) -> DataFrame:
        """Return the file name and status of each page rejected as invalid."""
        bad_chunks = bad_pages(self.rows) if self.bad_pieces else self.rows.limit(0)
        return (
            bad_chunks.groupBy("page_key", "file_name")
            .agg(_page_status())
            .drop("page_key")
        )

    def _good_rows(self) -> DataFrame:
        return _drop_bad_pages(self.rows, self.bad_pieces)


def parse_pages(pages: DataFrame, layout: RecordProjection = ALL_FIELDS) -> DataFrame:
    """Replace ``file_text`` with ``file_status`` and the parsed ``content``, which is null unless the status is good."""
    schema = (
        f"{RECORD_TAG} array<struct<{layout.fields}>>, "
        "PubmedBookArticle array<struct<BookDocument: struct<PMID: string>>>, "
        "DeleteCitation array<struct<PMID: array<string>>>"
    )
    prevalidated = pages.withColumn("file_status", _pre_parse_status())
    parsed = with_parsed_xml(
        prevalidated, "file_text", schema, layout.attributed_elements
    )
    root_status = f"CASE WHEN root IS NULL THEN 'malformed' WHEN root = '{PAGE_TAG}' THEN 'good' ELSE 'wrong_root' END"
    status = f"coalesce(file_status, {root_status})"
    return parsed.selectExpr(
        "* EXCEPT (file_text, file_status, root, body)",
        f"{status} AS file_status",
        f"IF({status} = 'good', body, NULL) AS content",
    )


def extract_page_records(
    pages: DataFrame, layout: RecordProjection = ALL_FIELDS
) -> DataFrame:
    """Return one row per ``record`` from the valid pages."""
    return stage_batch(pages, lambda records: records, layout=layout).records()


def stage_batch(
    pages: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    fail_on_bad_pages: bool = False,
    layout: RecordProjection = ALL_FIELDS,
) -> Batch:
    """Apply ``transform`` to the ``record`` rows and stage them with each chunk's status, so a job parses only once."""
    parsed = parse_pages(_with_page_key(pages), layout).withColumn(
        "books", array_size("content.PubmedBookArticle")
    )
    exploded = parsed.select(
        "*", posexplode_outer(f"content.{RECORD_TAG}").alias("position", "record")
    )
    rows = exploded.withColumns(
        {
            "is_record": col("position").isNotNull(),
            "books": expr("IF(position > 0, NULL, books)"),
        }
    )
    batch = Batch(*_stage_chunks(transform(rows.drop("content", "position"))))
    if fail_on_bad_pages and (bad_page := batch.bad_pages().first()):
        raise BadPagesError(
            f"The batch has bad pages, such as {bad_page.file_name} ({bad_page.file_status})"
        )
    return batch


def stage_citations(pages: DataFrame, fail_on_bad_pages: bool = False) -> Batch:
    """Parse and flatten pages into a staged batch."""
    return stage_batch(pages, flatten, fail_on_bad_pages)


def stage_folder(
    spark: SparkSession,
    xml_folder: str,
    parallelism: int | None = None,
    fail_on_bad_pages: bool = False,
) -> Batch:
    """Read the pages in a folder and stage them with :func:`stage_citations`."""
    return stage_citations(
        read_pages(spark, xml_folder, parallelism), fail_on_bad_pages
    )


def audit_chunks(pages: DataFrame) -> DataFrame:
    """Replace each chunk's ``file_text`` with its status and its record, book and deletion counts."""
    elements = {
        "records": col(f"content.{RECORD_TAG}"),
        "books": col("content.PubmedBookArticle"),
        "deletions": flatten_children("content.DeleteCitation.PMID"),
    }
    counts = {
        name: coalesce(array_size(column), lit(0)) for name, column in elements.items()
    }
    return parse_pages(pages, KEY_ONLY).withColumns(counts).drop("content")


def aggregate_chunk_audits(chunk_audits: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`audit_chunks` to one row per page. Counts are null unless the page is valid."""
    count_cols = ("records", "books", "deletions")
    is_valid = every(col("file_status") == "good")
    sums = (when(is_valid, F.sum(name)).cast("int").alias(name) for name in count_cols)
    return chunk_audits.groupBy(
        chunk_audits.drop("file_status", *count_cols).columns
    ).agg(_page_status(), *sums)


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's status and, for valid pages, the record, book and deletion counts."""
    return aggregate_chunk_audits(audit_chunks(pages))


def bad_pages(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``file_status`` requires quarantine."""
    return df.filter(col("file_status").isin(*BAD_STATUSES))


def extract_deleted_keys(pages: DataFrame) -> DataFrame:
    """Return each parseable ``pmid`` listed in a deletion notice on a valid page."""
    keys = F.transform(
        flatten_children("content.DeleteCitation.PMID"),
        lambda notice: parse_pmid(element_text(notice)),
    )
    chunks = parse_pages(_with_page_key(pages), KEY_ONLY).select(
        "page_key", "file_status", keys.alias("keys")
    )
    return (
        _drop_bad_pages(*_stage_chunks(chunks))
        .select(explode("keys").alias("pmid"))
        .filter("pmid IS NOT NULL")
    )


def _with_page_key(pages: DataFrame) -> DataFrame:
    return pages.withColumn("page_key", xxhash64(*pages.drop("file_text").columns))


def _stage_chunks(parsed: DataFrame) -> tuple[DataFrame, int]:
    """Stage parsed rows and count the invalid chunks."""
    # An Observation would save the second job, but then Spark 4.1 cannot serialize the session's MLlib models.
    staged = scratch.stage(parsed)
    return staged, bad_pages(staged).count()


def _drop_bad_pages(df: DataFrame, bad_chunk_count: int) -> DataFrame:
    if not bad_chunk_count:
        return df
    return df.join(
        prepare_lookup_join(bad_pages(df).select("page_key"), bad_chunk_count),
        "page_key",
        "left_anti",
    )


def _page_status() -> Column:
    """Aggregate chunk statuses per page. Chunks share a root element, so they differ only if some are malformed."""
    return expr(
        "IF(any(file_status = 'malformed'), 'malformed', max(file_status)) AS file_status"
    )


@cache
def _pre_parse_status() -> Column:
    """Return the file status if it can be determined without parsing, otherwise null."""
    text = null_to_empty("file_text")
    return (
        when(~is_page_name(col("file_name")), "ignored")
        .when(~text.startswith("<") & is_blank(text), "empty")
        .when(~is_valid_utf8(text), "malformed")
    )
