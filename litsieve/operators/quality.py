"""Data quality checks for incoming deliveries and the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    bool_or,
    col,
    count,
    struct,
    when,
)

from litsieve.functions.text import parse_pmid, is_blank, parse_publication_year
from litsieve.operators.merge import merge_batch, semi_join_on_key
from litsieve.operators.normalize import rename_fields
from litsieve.operators.records import flatten, parse_records
from litsieve.operators.scaling import prepare_lookup_join
from litsieve.operators.versions import field_diff_bitmask, decode_field_bitmask
from litsieve.schema import PARSER_COLUMNS, TEXT_COLUMNS


def find_invalid_deliveries(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that fail validation, unchanged, with their failed checks in ``problems``."""
    keyed = parsed.withColumn("key", parse_pmid("pmid"))
    duplicate_keys = (
        keyed.filter("key IS NOT NULL")
        .groupBy("run_id", "key")
        .count()
        .filter("count > 1")
    )
    checks = {
        "bad_key": col("key").isNull(),
        "repeated_key": col("count").isNotNull(),
        "no_text": is_blank("title") & is_blank("abstract"),
        "bad_year": parse_publication_year("pubdate").isNull(),
    }
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    joined = keyed.join(prepare_lookup_join(duplicate_keys), ["run_id", "key"], "left")
    return joined.select(*parsed.columns, problems.alias("problems")).filter(
        "size(problems) > 0"
    )


def find_duplicate_keys(corpus: DataFrame) -> DataFrame:
    """Return each non-null ``pmid`` that appears in more than one row."""
    return (
        corpus.filter("pmid IS NOT NULL")
        .groupBy("pmid")
        .count()
        .filter("count > 1")
        .select("pmid")
    )


def deduplicate_with_counts(corpus: DataFrame) -> DataFrame:
    """Deduplicate identical rows, recording each row's original count in ``copies``."""
    return corpus.groupBy(*corpus.columns).agg(count("*").alias("copies"))


def with_copy_and_version_counts(
    deduplicated: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Add counts of each row's original ``copies`` and its pmid's remaining ``versions`` to a deduplicated corpus.

    ``duplicate_counts`` is :func:`deduplicate_with_counts` applied to all rows with a key in :func:`find_duplicate_keys`.
    """
    version_counts = duplicate_counts.groupBy("pmid").agg(count("*").alias("versions"))
    with_defaults = deduplicated.selectExpr("*", "1L AS copies", "1L AS versions")
    return merge_batch(
        with_defaults,
        duplicate_counts,
        duplicate_counts.join(prepare_lookup_join(version_counts), "pmid"),
    )


def reconcile(corpus: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compare each stored pmid with the source and label it ``current``, ``stale``, ``unreadable`` or ``gone``.

    Only source records that match a stored citation are parsed.
    """
    stored = corpus.filter("pmid IS NOT NULL")
    matched = semi_join_on_key(catalogue.select("pmid", "record_xml"), stored)
    parsed = parse_records(matched).withColumn("is_readable", col("record").isNotNull())
    flattened = rename_fields(
        flatten(parsed, [name for name in PARSER_COLUMNS if name != "pmid"])
    )
    source = flattened.select(
        "pmid", "is_readable", struct(*TEXT_COLUMNS).alias("source")
    )
    diff_bitmask = when(col("is_readable"), field_diff_bitmask("source")).otherwise(0)
    status = (
        when(col("is_readable").isNull(), "gone")
        .when(~col("is_readable"), "unreadable")
        .when(col("differences") != 0, "stale")
        .otherwise("current")
    )
    return (
        stored.join(prepare_lookup_join(source), "pmid", "left")
        .groupBy("pmid")
        .agg(
            bool_or("is_readable").alias("is_readable"),
            bit_or(diff_bitmask).alias("differences"),
        )
        .select(
            "pmid",
            status.alias("finding"),
            decode_field_bitmask("differences").alias("stale_fields"),
        )
    )
