"""Term extraction from the corpus's list fields. All rows with the same non-null pmid count as one citation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from litsieve.functions.text import item_id, item_name, trimmed
from litsieve.operators.scaling import repartition_for_explode, prepare_lookup_join

# Source column for each kind of term. Items of the first three kinds have the format ``id:name``.
TERM_COLUMNS_BY_KIND = {
    "subject": "mesh_terms",
    "chemical": "chemical_list",
    "type": "publication_types",
    "keyword": "keywords",
    "author": "author",
}

# Target number of a citation's left-side terms per salt bucket when pairing terms.
_TERMS_PER_SLICE = 64


def explode_terms(corpus: DataFrame, *kinds: str) -> DataFrame:
    """Return ``pmid``, ``kind``, ``term`` and ``term_name`` for every item of the given kinds, including duplicates."""
    term_lists = corpus.filter("pmid IS NOT NULL").selectExpr(
        "pmid", *(f"{TERM_COLUMNS_BY_KIND[kind]} AS {kind}" for kind in kinds)
    )
    exploded = term_lists.unpivot("pmid", list(kinds), "kind", "text").withColumn(
        "item", explode(split("text", ";"))
    )
    items = exploded.withColumn("item", trimmed("item")).filter("item != ''")
    has_id = col("kind").isin("subject", "chemical", "type")
    term = (
        when(has_id, item_id("item"))
        .when(col("kind") == "keyword", lower("item"))
        .otherwise(col("item"))
    )
    return items.select(
        "pmid",
        "kind",
        term.alias("term"),
        when(has_id, item_name("item")).alias("term_name"),
    )


def build_term_index(corpus: DataFrame) -> DataFrame:
    """Return one row per ``pmid``, ``kind`` and ``term``, with the ``term_name`` that sorts first."""
    mentions = explode_terms(corpus, *TERM_COLUMNS_BY_KIND)
    return mentions.groupBy("pmid", "kind", "term").agg(
        F.min("term_name").alias("term_name")
    )


def get_distinct_terms(corpus: DataFrame, kind: str, output_column: str) -> DataFrame:
    """Return the distinct pairs of ``pmid`` and term for one kind, with the term in ``output_column``."""
    return (
        explode_terms(corpus, kind)
        .select("pmid", col("term").alias(output_column))
        .distinct()
    )


def pair_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of left and right terms per ``pmid``, with the left-side term count as ``left_terms``.

    The join is salted to avoid skew: long left-side lists are split into buckets that spread across tasks, and
    the right side is replicated for each bucket.
    """
    left_counts = prepare_lookup_join(
        left.groupBy("pmid").agg(count("*").alias("left_terms"))
    )
    bucket_count = ceil(col("left_terms") / _TERMS_PER_SLICE)
    salted_left = left.join(left_counts, "pmid").withColumn(
        "slice", pmod(xxhash64(*left.columns), bucket_count)
    )
    all_salts = explode(sequence(lit(0), bucket_count - 1)).alias("slice")
    replicated_right = right.join(left_counts, "pmid").select(*right.columns, all_salts)
    return (
        repartition_for_explode(salted_left, "pmid", "slice")
        .join(
            repartition_for_explode(replicated_right, "pmid", "slice"),
            ["pmid", "slice"],
        )
        .drop("slice")
    )
