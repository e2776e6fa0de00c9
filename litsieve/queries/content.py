"""Corpus content analysis: terms, subjects, authors and duplicate papers."""

from pyspark.sql import DataFrame, SparkSession

from litsieve.operators import coauthors, linking, subjects, terms
from litsieve.queries.inputs import QueryInputs


def citation_terms(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Explode the corpus list fields into a lookup table, partitioned by term ``kind``."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("terms")
    with store.draft("terms") as draft:
        draft.replace_each(
            "terms",
            terms.build_term_index(inputs.table("stored_corpus")),
            "kind",
            terms.TERM_COLUMNS_BY_KIND,
        )
    return store.read("terms")


def subject_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's citation count and share by publication year."""
    return subjects.compute_trends(QueryInputs(spark, data_dir).table("stored_corpus"))


def subject_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which subjects are over- or underrepresented in the records that the current model labels relevant."""
    return subjects.compute_enrichment(QueryInputs(spark, data_dir).scored_deliveries())


def subject_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations for each subject, including its descendants in the subject hierarchy."""
    inputs = QueryInputs(spark, data_dir)
    return subjects.roll_up_subjects(
        inputs.table("stored_corpus"), inputs.table("subject_tree")
    )


def chemical_subject_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring chemicals and subjects, and compute the lift of each pair."""
    return subjects.compute_chemical_associations(
        QueryInputs(spark, data_dir).table("stored_corpus")
    )


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-authorship graph of the corpus."""
    return coauthors.links(QueryInputs(spark, data_dir).table("stored_corpus"))


def author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by centrality in the co-authorship graph."""
    return coauthors.rank_authors(QueryInputs(spark, data_dir).table("stored_corpus"))


def linked_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and delivered pmids that refer to the same paper. A key-based merge misses these duplicates."""
    inputs = QueryInputs(spark, data_dir)
    stored = inputs.table("stored_corpus").select("pmid", "doi", "pmc")
    delivered = inputs.deliveries().select(*stored.columns)
    return linking.find_linked_groups(stored.unionByName(delivered))
