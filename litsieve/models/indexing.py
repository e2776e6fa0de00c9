"""Subject suggestions for unindexed citations, using word-to-subject rules learned from indexed citations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from litsieve.functions.text import words
from litsieve.operators.scaling import prepare_lookup_join

TEXT_FIELDS = ("title", "abstract", "keywords")

# Pseudocount added to each word's document frequency, so that rare words get low confidence.
_SMOOTHING = 4

# A rule is kept only if at least this (smoothed) fraction of the word's citations have the subject.
_MIN_CONFIDENCE = 0.1


def learn_rules(training: DataFrame) -> DataFrame:
    """Learn ``word`` to ``subject_id`` association rules and their ``confidence`` from citations with ``subjects``."""
    occurrences = training.select("subjects", explode(_extract_words()).alias("word"))
    # Append a null subject to every occurrence, so that the null group holds the word's total count.
    subjects = explode(array_append("subjects", lit(None).cast("string")))
    counts = (
        occurrences.select("word", subjects.alias("subject_id"))
        .groupBy("word", "subject_id")
        .count()
    )
    frequent_pairs = counts.filter("count > 1")
    confidence = col("count") / (
        F.max("count").over(Window.partitionBy("word")) + _SMOOTHING
    )
    rules = frequent_pairs.select("word", "subject_id", confidence.alias("confidence"))
    return rules.filter(
        col("subject_id").isNotNull() & (col("confidence") >= _MIN_CONFIDENCE)
    )


def suggest_subjects(
    training: DataFrame, citations: DataFrame, top_k: int = 5
) -> DataFrame:
    """Add ``suggestions``: the ``top_k`` subjects best supported by each citation's words. Requires unique pmids.

    The text fields are dropped. Short suggestion lists are padded with the most frequent subjects in the training data.
    """
    subject_counts = (
        training.select(explode("subjects").alias("subject_id"))
        .groupBy("subject_id")
        .count()
    )
    most_frequent = [
        row.subject_id
        for row in subject_counts.orderBy(desc("count"), "subject_id").take(top_k)
    ]

    rules = prepare_lookup_join(learn_rules(training))
    matches = citations.select("pmid", explode(_extract_words()).alias("word")).join(
        rules, "word"
    )
    # The large exponent lets one high-confidence word outweigh many low-confidence words.
    scores = matches.groupBy("pmid", "subject_id").agg(
        F.sum(F.pow("confidence", 6)).alias("support")
    )
    rank = row_number().over(
        Window.partitionBy("pmid").orderBy(desc("support"), "subject_id")
    )
    top_ranked = scores.withColumn("rank", rank).filter(col("rank") <= top_k)
    best = top_ranked.groupBy("pmid").agg(
        sort_array(collect_list(struct("rank", "subject_id"))).alias("best")
    )

    padded = array_union(
        coalesce("best.subject_id", array()), lit(most_frequent).cast("array<string>")
    )
    joined = citations.drop(*TEXT_FIELDS).join(best, "pmid", "left")
    return joined.withColumn("suggestions", F.slice(padded, 1, top_k)).drop("best")


def _extract_words() -> Column:
    return words(concat_ws(" ", *TEXT_FIELDS))
