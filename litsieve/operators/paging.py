"""Search result pagination: assign records to pages and check downloaded pages for completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    explode_outer,
    expr,
    format_string,
    get,
    least,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from litsieve.functions.xml import element_text, with_parsed_xml, strip_prolog
from litsieve.operators.batches import audit_chunks, aggregate_chunk_audits
from litsieve.operators.scaling import with_running_totals
from litsieve.schema import PAGE_TAG

PAGE_SIZE = 10_000


def page_count(record_count: Column, page_size: Column | int) -> Column:
    """Return the number of pages needed for ``record_count`` records."""
    return call_function("div", record_count + page_size - 1, lit(page_size))


def records_on_page(
    page: Column, record_count: Column | int, page_size: Column | int
) -> Column:
    """Return a page's expected record count: ``page_size``, or the remainder for the last page."""
    return least(lit(page_size), record_count - page.cast("bigint") * page_size).cast(
        "int"
    )


def page_file_name(page: Column | str) -> Column:
    """Return the file name for a page."""
    return format_string("results%d.xml", page)


def page_number(file_name: Column | str) -> Column:
    """Parse the page number from a :func:`page_file_name`. Return null for any other name."""
    return regexp_extract(file_name, r"\Aresults(0|[1-9][0-9]*)\.xml\z", 1).try_cast(
        "int"
    )


def page_spans(keys: DataFrame, num_pages: int, page_size: int) -> DataFrame:
    """Split distinct ``pmid`` values into full pages and return their key ranges, about two rows per page.

    Keys are hashed into ``num_pages`` buckets and numbered consecutively across buckets. Each row maps the keys
    from ``lowest`` to ``highest`` in a ``bucket`` to a ``page``. This lets :func:`assign_pages` label records
    in their current partitions, so they only need to be shuffled once, by page.
    """
    bucketed = keys.select("pmid", _hash_bucket(num_pages).alias("bucket"))
    numbered = with_running_totals(
        bucketed, col("bucket"), [col("pmid")], {"number": lit(1)}
    )
    page = (page_count(col("number"), page_size) - 1).cast("int").alias("page")
    return numbered.groupBy("bucket", page).agg(
        F.min("pmid").alias("lowest"), F.max("pmid").alias("highest")
    )


def assign_pages(records: DataFrame, spans: DataFrame, num_pages: int) -> DataFrame:
    """Add each record's ``page`` using the key ranges from :func:`page_spans`."""
    joined = records.withColumn("bucket", _hash_bucket(num_pages)).join(spans, "bucket")
    return joined.filter("pmid BETWEEN lowest AND highest").drop(
        "bucket", "lowest", "highest"
    )


def render_pages(records: DataFrame, pages: DataFrame, tasks: int) -> DataFrame:
    """Render each ``page`` as consecutive ``file_text`` rows: XML header, records sorted by ``pmid``, and footer."""
    header = f'<?xml version="1.0" encoding="UTF-8"?>\n<{PAGE_TAG}>\n'
    footer = f"</{PAGE_TAG}>\n"
    header_and_footer = explode(
        create_map(lit(0), lit(header), lit(2), lit(footer))
    ).alias("section", "file_text")
    line = concat(strip_prolog(col("record_xml")), lit("\n")).alias("file_text")
    record_lines = records.select("page", lit(1).alias("section"), "pmid", line)
    fragments = record_lines.unionByName(
        pages.select("page", header_and_footer), allowMissingColumns=True
    )
    sorted_fragments = fragments.repartitionById(tasks, "page").sortWithinPartitions(
        "page", "section", "pmid"
    )
    return sorted_fragments.select("page", "file_text")


def with_reported_count(downloads: DataFrame) -> DataFrame:
    """Replace ``response_xml`` with its reported ``record_count`` and the number of ``pages`` needed.

    Both are null if the response has no valid count or the download has no positive ``page_size``.
    """
    count_text = element_text(get("body.Count", 0))
    is_valid = (
        (col("root") == "eSearchResult")
        & count_text.rlike(r"\A0*[0-9]{1,18}\z")
        & (col("page_size") > 0)
    )
    return (
        with_parsed_xml(downloads, "response_xml", "Count array<string>")
        .withColumn("record_count", when(is_valid, count_text.try_cast("bigint")))
        .withColumn(
            "pages",
            when(
                col("page_size") > 0, page_count(col("record_count"), col("page_size"))
            ),
        )
        .drop("response_xml", "root", "body")
    )


def audit_page_chunks(files: DataFrame) -> DataFrame:
    """Audit the chunks of files with a valid page file name. Unlike the aggregation step, this supports streaming."""
    return audit_chunks(
        files.withColumn("page", page_number("file_name")).filter("page IS NOT NULL")
    )


def aggregate_page_counts(chunk_audits: DataFrame) -> DataFrame:
    """Aggregate :func:`audit_page_chunks` output into the records and books ``found`` per file (null if invalid)."""
    file_totals = aggregate_chunk_audits(chunk_audits).withColumn(
        "found", col("records") + col("books")
    )
    return file_totals.drop("file_status", "records", "books", "deletions")


def build_retry_plan(requests: DataFrame, page_counts: DataFrame) -> DataFrame:
    """List the pages that have no complete copy. Downloads with an unknown record count are listed as page -1.

    ``requests`` comes from :func:`with_reported_count` and ``page_counts`` from :func:`aggregate_page_counts`.
    """
    max_counts = page_counts.groupBy("download_id", "page").agg(
        F.max("found").alias("found"), count("*").alias("files")
    )
    reason = (
        when(col("pages").isNull(), "no_count")
        .when(col("files").isNull(), "missing")
        .when(col("found").isNull(), "bad")
        .when(col("found") < col("expected"), "short")
    )
    joined = explode_required_pages(requests).join(
        max_counts, ["download_id", "page"], "left"
    )
    return joined.select(
        "download_id", "page", reason.alias("reason"), "expected", "found"
    ).dropna(subset="reason")


def find_complete_downloads(requests: DataFrame, page_counts: DataFrame) -> DataFrame:
    """List the downloads that have a complete copy of every page, with their completion time."""
    first_fetches = page_counts.groupBy("download_id", "page", "found").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    progress = (
        first_fetches.join(requests, "download_id")
        .filter(
            (col("page") < col("pages")) & (col("found") >= _expected_record_count())
        )
        .groupBy("download_id", "page")
        .agg(F.min("fetched_at").alias("filled_at"))
        .groupBy("download_id")
        .agg(count("*").alias("filled"), F.max("filled_at").alias("filled_at"))
    )
    complete = requests.join(progress, "download_id", "left").filter(
        "pages = coalesce(filled, 0)"
    )
    return complete.selectExpr(
        "download_id",
        "run_id",
        "CAST(pages AS int) AS pages",
        "coalesce(filled_at, requested_at) AS completed_at",
    )


def explode_required_pages(requests: DataFrame) -> DataFrame:
    """Return one row per required page, exploding in two steps to avoid oversized arrays for large downloads."""
    stride = 10_000
    start_pages = explode_outer(expr(f"sequence(0, pages - 1, {stride})"))
    pages = explode_outer(expr(f"sequence(start, least(start + {stride}, pages) - 1)"))
    required = (
        requests.filter("pages IS DISTINCT FROM 0")
        .withColumn("start", start_pages)
        .withColumn("page", pages)
    )
    return required.withColumn(
        "page", coalesce("page", lit(-1)).cast("int")
    ).withColumn("expected", _expected_record_count())


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("pmid"), lit(num_buckets))


def _expected_record_count() -> Column:
    page = col("page")
    return when(
        page < col("pages"),
        records_on_page(page, col("record_count"), col("page_size")),
    )
