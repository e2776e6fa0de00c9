"""Evaluate classifiers against human-labelled deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    shiftright,
    try_divide,
    when,
)

from litsieve.models.words import explode_feature_words
from litsieve.operators.scaling import with_running_totals
from litsieve.operators.versions import latest
from litsieve.schema import OTHER, RELEVANT
from litsieve.sources import scratch


def agreed_verdicts(labels: DataFrame) -> DataFrame:
    """Return the consensus ``verdict`` for each ``record_id`` that has valid labels, all of which agree."""
    is_relevant = col("verdict") == RELEVANT
    agg_exprs = bool_and(is_relevant).alias("all"), bool_or(is_relevant).alias("any")
    votes = _filter_valid_labels(labels).groupBy("record_id").agg(*agg_exprs)
    verdict = when(col("all"), RELEVANT).otherwise(OTHER)
    return votes.filter(col("all") == col("any")).select(
        "record_id", verdict.alias("verdict")
    )


def select_labelled_examples(deliveries: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the deliveries that have a consensus label, adding it as ``verdict``."""
    return deliveries.join(agreed_verdicts(labels), "record_id")


def with_verdict(deliveries: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the consensus ``verdict`` to all deliveries, or null where there is none."""
    return deliveries.join(agreed_verdicts(labels), "record_id", "left")


def score_histogram(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute and stage the counts of all ``records`` and of ``positive`` and ``negative`` examples per ``score``."""
    counts = scored.groupBy(*group_cols, "score").agg(
        count("*").alias("records"),
        count_if(col("verdict") == RELEVANT).alias("positive"),
        count_if(col("verdict") == OTHER).alias("negative"),
    )
    return scratch.stage(counts)


def model_metrics(scored_examples: DataFrame, model_names: DataFrame) -> DataFrame:
    """Return the confusion matrix, precision, recall, F1 and ROC AUC for each ``model_name``.

    AUC is computed as a rank statistic from the score histogram, which avoids comparing examples pairwise.
    """
    histogram = score_histogram(scored_examples, "model_name")
    score = col("score")
    totals = {"negative_so_far": col("negative")}
    cumulative = with_running_totals(
        histogram, _score_bucket(score), [score], totals, within=["model_name"]
    )
    counts = cumulative.groupBy("model_name").agg(
        expr("sum(positive) FILTER (WHERE score > 0) AS true_pos"),
        expr("sum(negative) FILTER (WHERE score > 0) AS false_pos"),
        expr("sum(positive) FILTER (WHERE score <= 0) AS false_neg"),
        expr("sum(negative) FILTER (WHERE score <= 0) AS true_neg"),
        expr("sum(positive * (negative_so_far - negative / 2)) AS wins"),
    )
    return (
        model_names.join(counts, "model_name", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (wins)",
            "try_divide(true_pos, true_pos + false_pos) AS precision_rate",
            "try_divide(true_pos, true_pos + false_neg) AS recall_rate",
            "try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg) AS f1",
            "try_divide(wins, double(true_pos + false_neg) * (false_pos + true_neg)) AS auc",
        )
    )


def threshold_curve(histogram: DataFrame) -> DataFrame:
    """Return the corpus size, precision and recall using each distinct score of a labelled example as the threshold."""
    totals = {
        "rows_kept": col("records"),
        "examples_kept": col("positive") + col("negative"),
        "true_pos": col("positive"),
    }
    cumulative = with_running_totals(
        histogram, _score_bucket(-col("score")), [desc("score")], totals
    )
    return cumulative.filter("positive + negative > 0").select(
        col("score").alias("threshold"),
        *totals,
        expr("true_pos / examples_kept AS precision_rate"),
        try_divide("true_pos", histogram.agg(F.sum("positive")).scalar()).alias(
            "recall_rate"
        ),
    )


def rank_by_uncertainty(scored: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Rank the ``limit`` citations whose latest score is nearest 0, among those with no valid label on any delivery."""
    labelled = scored.select("record_id", "pmid").join(
        _filter_valid_labels(labels).select("record_id").distinct(), "record_id"
    )
    unlabelled = latest(scored, ("title", "score")).join(
        labelled.select("pmid").distinct(), "pmid", "left_anti"
    )
    sort_keys = (F.abs("score"), col("pmid"))
    rank = row_number().over(Window.orderBy(*sort_keys)).alias("queue_rank")
    return (
        unlabelled.orderBy(*sort_keys)
        .limit(limit)
        .select(rank, "pmid", "record_id", "title", "score")
    )


def word_likelihood_ratios(examples: DataFrame) -> DataFrame:
    """Return the per-class example counts and the smoothed likelihood ratio for each feature and token."""
    labelled = examples.withColumn("is_relevant", col("verdict") == RELEVANT)
    counts = count_if("is_relevant").alias("relevant"), count_if(
        ~col("is_relevant")
    ).alias("rejected")
    totals = labelled.agg(*counts).first()
    ratio = ((col("relevant") + 1) / (totals.relevant + 2)) / (
        (col("rejected") + 1) / (totals.rejected + 2)
    )
    token_counts = (
        explode_feature_words(labelled, "is_relevant")
        .groupBy("feature", "token")
        .agg(*counts)
    )
    return token_counts.withColumn("likelihood_ratio", ratio)


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(col("verdict").isin(RELEVANT, OTHER))


def _score_bucket(score: Column) -> Column:
    """Assign scores to buckets of at most 4,096 consecutive values."""
    return shiftright(score, 12)
