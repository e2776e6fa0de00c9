"""Citation version history. Deliveries are ordered by ``run_id`` and then ``record_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    expr,
    max_by,
    shiftright,
    struct,
)

from litsieve.operators.scaling import with_previous_value
from litsieve.schema import CITATION_COLUMNS, TEXT_COLUMNS


def latest(deliveries: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Return the ``columns`` of the latest delivery for each pmid, with its ``deliveries`` count and ``first_run``.

    Only the given columns are shuffled, so reduce large text columns to the values you need first.
    """
    latest_record = max_by(
        struct(*columns, "record_id", "run_id"), struct("run_id", "record_id")
    )
    return (
        deliveries.filter("pmid IS NOT NULL")
        .groupBy("pmid")
        .agg(
            latest_record.alias("last"),
            count("*").alias("deliveries"),
            F.min("run_id").alias("first_run"),
        )
        .select("pmid", "last.*", "deliveries", "first_run")
    )


def detect_revisions(deliveries: DataFrame) -> DataFrame:
    """List the fields that changed between each delivery and the previous one for the same pmid."""
    # Record ids are unique, so bucketing by id range limits how many rows of a hot key one task sorts.
    bucket = struct("run_id", shiftright("record_id", 18))
    version = struct("record_id", *TEXT_COLUMNS)
    lagged = with_previous_value(
        deliveries.filter("pmid IS NOT NULL"),
        "pmid",
        ("run_id", "record_id"),
        bucket,
        version,
    )
    diffs = lagged.filter("previous IS NOT NULL").withColumn(
        "differences", field_diff_bitmask("previous")
    )
    return diffs.select(
        "record_id",
        "pmid",
        "run_id",
        col("previous.record_id").alias("previous_record_id"),
        decode_field_bitmask("differences").alias("changed_fields"),
    )


def deduplicate_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by pmid and content, keeping the lowest ``record_id``. Null text is replaced with ''."""
    filled = deliveries.filter("pmid IS NOT NULL").fillna("", list(TEXT_COLUMNS))
    return filled.groupBy(*CITATION_COLUMNS).agg(F.min("record_id").alias("record_id"))


def field_diff_bitmask(struct_column: str) -> Column:
    """Return a bitmask of the text fields that differ between the row and ``struct_column``, treating null as ''."""
    bit_exprs = (
        f"IF(coalesce({name}, '') = coalesce({struct_column}.{name}, ''), 0, {1 << bit})"
        for bit, name in enumerate(TEXT_COLUMNS)
    )
    return expr(" + ".join(bit_exprs))


def decode_field_bitmask(mask_column: str) -> Column:
    """Decode a :func:`field_diff_bitmask` column into an array of field names, in schema order."""
    name_exprs = (
        f"IF(bit_get({mask_column}, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(TEXT_COLUMNS)
    )
    return array_compact(expr(f"array({', '.join(name_exprs)})"))
