"""Subject analytics: yearly trends, enrichment by label, chemical associations and hierarchy rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
)

from litsieve.functions.text import item_ids, parse_publication_year
from litsieve.operators.scaling import prepare_lookup_join
from litsieve.operators.terms import get_distinct_terms, pair_terms, explode_terms
from litsieve.operators.versions import latest
from litsieve.schema import OTHER, RELEVANT
from litsieve.sources import scratch


def compute_trends(corpus: DataFrame) -> DataFrame:
    """Count citations per subject and year, with their share of the yearly total and year-over-year change."""
    dated = corpus.select(
        "pmid", parse_publication_year("pubdate").alias("pub_year")
    ).dropna()
    citation_years = dated.groupBy("pmid").agg(F.max("pub_year").alias("pub_year"))
    year_totals = citation_years.groupBy("pub_year").agg(count("*").alias("year_total"))
    counts = (
        get_distinct_terms(corpus, "subject", "subject_id")
        .join(prepare_lookup_join(citation_years), "pmid")
        .groupBy("subject_id", "pub_year")
        .agg(count("*").alias("citations"))
    )
    prior_year_count = F.sum("citations").over(
        Window.partitionBy("subject_id").orderBy("pub_year").rangeBetween(-1, -1)
    )
    # Years have four digits, so year_totals has at most 10,000 rows.
    return counts.join(
        prepare_lookup_join(year_totals, row_bound=10_000), "pub_year"
    ).select(
        *counts.columns,
        expr("citations / year_total AS year_share"),
        (col("citations") - coalesce(prior_year_count, lit(0))).alias("growth"),
    )


def compute_enrichment(labelled: DataFrame) -> DataFrame:
    """Count each subject's citations by the label of their latest delivery, with the smoothed odds ratio."""
    # Append a null subject to every citation so that the null group holds the grand totals.
    subjects = explode(array_append(item_ids("mesh_terms"), lit(None).cast("string")))
    counts = scratch.stage(
        latest(labelled, ("mesh_terms", "prediction"))
        .select("prediction", subjects.alias("subject_id"))
        .groupBy("subject_id")
        .agg(
            count_if(col("prediction") == RELEVANT).alias("relevant"),
            count_if(col("prediction") == OTHER).alias("rejected"),
        )
    )
    totals = (
        counts.filter("subject_id IS NULL")
        .select(struct("relevant", "rejected"))
        .scalar()
    )
    relevant_odds, rejected_odds = (
        (col(name) + 0.5) / (totals[name] - col(name) + 0.5)
        for name in ("relevant", "rejected")
    )
    return counts.filter("subject_id IS NOT NULL").withColumn(
        "odds_ratio", relevant_odds / rejected_odds
    )


def compute_chemical_associations(corpus: DataFrame) -> DataFrame:
    """Compute the citation co-occurrence count and lift for each chemical and subject pair."""
    mentions = explode_terms(corpus, "chemical", "subject").drop("term_name")
    terms = scratch.stage(mentions.distinct())
    chemicals, subjects = (
        terms.filter(col("kind") == kind).selectExpr("pmid", f"term AS {kind}_id")
        for kind in ("chemical", "subject")
    )
    chemical_counts = chemicals.groupBy("chemical_id").agg(
        count("*").alias("chemical_citations")
    )
    subject_counts = subjects.groupBy("subject_id").agg(
        count("*").alias("subject_citations")
    )
    total_citations = corpus.agg(count_distinct("pmid").cast("double")).scalar()
    lift = (
        col("together")
        * total_citations
        / expr("double(chemical_citations) * subject_citations")
    )
    return (
        pair_terms(chemicals, subjects)
        .groupBy("chemical_id", "subject_id")
        .agg(count("*").alias("together"))
        .join(prepare_lookup_join(chemical_counts), "chemical_id")
        .join(prepare_lookup_join(subject_counts), "subject_id")
        .select(
            "chemical_id",
            "subject_id",
            "together",
            "chemical_citations",
            "subject_citations",
            lift.alias("lift"),
        )
    )


def build_ancestor_closure(tree: DataFrame) -> DataFrame:
    """Build the transitive closure, pairing each ``subject_id`` with itself and every ``ancestor``. Allows cycles.

    Each iteration joins only the paths at the current maximum depth to all known paths, doubling the depth
    covered. Iteration stops when no shortest path reaches that depth.
    """
    self_paths = tree.selectExpr("subject_id", "subject_id AS ancestor", "0 AS steps")
    parent_paths = tree.filter("parent_id IS NOT NULL").selectExpr(
        "subject_id", "parent_id AS ancestor", "1 AS steps"
    )
    paths = self_paths.unionByName(parent_paths)
    max_depth = 1
    while True:
        frontier = paths.filter(col("steps") == max_depth).selectExpr(
            "subject_id", "ancestor AS via"
        )
        extensions = paths.selectExpr(
            "subject_id AS via", "ancestor", f"steps + {max_depth} AS steps"
        )
        extended_paths = paths.unionByName(frontier.join(extensions, "via").drop("via"))
        paths = scratch.stage(
            extended_paths.groupBy("subject_id", "ancestor").agg(
                F.min("steps").alias("steps")
            )
        )
        max_depth *= 2
        if paths.filter(col("steps") == max_depth).isEmpty():
            return paths.drop("steps")


def roll_up_subjects(corpus: DataFrame, tree: DataFrame) -> DataFrame:
    """Count the descendants and the distinct direct and total citations of each subject in the tree."""
    closure = build_ancestor_closure(tree)
    descendant_counts = closure.groupBy("ancestor").agg(
        count_if(expr("subject_id != ancestor")).alias("narrower"),
        bool_or(expr("subject_id = ancestor")).alias("is_in_tree"),
    )
    citation_counts = (
        explode_terms(corpus, "subject")
        .join(closure, col("term") == col("subject_id"))
        .groupBy("ancestor", "pmid")
        .agg(bool_or(expr("subject_id = ancestor")).alias("is_direct"))
        .groupBy("ancestor")
        .agg(
            count_if("is_direct").alias("direct_citations"),
            count("*").alias("total_citations"),
        )
    )
    rollup = (
        descendant_counts.filter("is_in_tree")
        .drop("is_in_tree")
        .join(citation_counts, "ancestor", "left")
    )
    return rollup.fillna(0).withColumnRenamed("ancestor", "subject_id")
