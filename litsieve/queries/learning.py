"""Queries that train models on review labels and citation data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from litsieve.functions.text import item_ids
from litsieve.models import calibration, indexing, relevance, topics
from litsieve.operators import evaluation, versions
from litsieve.queries.inputs import QueryInputs
from litsieve.sources import scratch


def relevance_model_train(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Train a classifier on 80% of the labelled examples, save it, and score all deliveries with the saved model."""
    inputs = QueryInputs(spark, data_dir)
    model_path = model_path or inputs.new_folder("model")
    deliveries = inputs.deliveries(spread=True)
    labels = inputs.table("review_labels")
    train_df = relevance.with_role(
        evaluation.select_labelled_examples(deliveries, labels)
    ).filter("row_role = 'train'")
    relevance.RelevanceModel.train(train_df).save(model_path)
    predictions = relevance.RelevanceModel.load(model_path).transform(deliveries)
    labelled_df = relevance.with_role(evaluation.with_verdict(predictions, labels))
    return labelled_df.select(
        "record_id", "row_role", "verdict", "probability", "prediction"
    )


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold predictions for labelled citations and flag likely labelling errors."""
    inputs = QueryInputs(spark, data_dir)
    deliveries = inputs.deliveries(spread=True)
    return relevance.cross_validate(
        evaluation.select_labelled_examples(deliveries, inputs.table("review_labels"))
    )


def word_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-word likelihood ratios from the review labels to inform new weights and search terms."""
    inputs = QueryInputs(spark, data_dir)
    deliveries = inputs.deliveries(spread=True)
    return evaluation.word_likelihood_ratios(
        evaluation.select_labelled_examples(deliveries, inputs.table("review_labels"))
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the current model's scores to relevance probabilities using the review labels."""
    inputs = QueryInputs(spark, data_dir)
    labelled_df = evaluation.with_verdict(
        inputs.scored_deliveries(), inputs.table("review_labels")
    )
    return calibration.calibrate(evaluation.score_histogram(labelled_df))


def subject_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five MeSH subjects for each unindexed citation and for a 20% holdout of indexed citations."""
    latest_df = versions.latest(
        QueryInputs(spark, data_dir).deliveries(), (*indexing.TEXT_FIELDS, "mesh_terms")
    )
    citations = scratch.stage(
        relevance.with_fold(latest_df).withColumn("subjects", item_ids("mesh_terms"))
    )
    is_indexed = size("subjects") > 0
    is_training = is_indexed & (col("fold") > 0)
    suggestions = indexing.suggest_subjects(
        citations.filter(is_training), citations.filter(~is_training)
    )
    return suggestions.select("pmid", is_indexed.alias("is_indexed"), "suggestions")


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the corpus and return each topic's top words and each citation's topic distribution."""
    return topics.discover_topics(
        QueryInputs(spark, data_dir).table("stored_corpus", spread=True)
    )
