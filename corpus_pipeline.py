"""Corpus pipeline: filter out low-quality, toxic, duplicate and contaminated documents, then tokenize the rest.

Each stage takes ``(spark, docs, sf_dir)``. ``sf_dir`` is the input table directory, which holds the classifier
training data and the benchmark. Filter stages preserve all columns. Every stage accepts nulls, duplicate rows and
empty input; see the operators in :mod:`litsieve.llm` for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession

from litsieve.llm import decontaminate, minhash, queries
from litsieve.llm.tables import read_table
from litsieve.sources import scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return docs.filter(
        queries.fit_quality_model(spark, sf_dir).score("text") >= queries.MIN_QUALITY
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Null and blank texts are kept."""
    return docs.filter(
        queries.fit_toxicity_chain(spark, sf_dir).probabilities("text")["toxic"]
        <= queries.MAX_TOXICITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Null and blank texts are never deduplicated."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts are kept."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and digests for each row. Null or empty text produces no tokens."""
    return queries.token_digests(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with scratch.scope() as materialize_result:
        for stage_fn in filter_stages:
            with scratch.scope() as materialize_stage:
                docs = materialize_stage(stage_fn(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
