"""Queries for model scoring, evaluation and input monitoring."""

from pyspark.sql import DataFrame, SparkSession

from litsieve import plans
from litsieve.models.words import WordModels
from litsieve.models.saved import load_classifier
from litsieve.operators import evaluation, monitoring
from litsieve.operators.classify import select_relevant
from litsieve.plans.backlog import SKETCHES
from litsieve.queries.inputs import CANDIDATE_MODEL, CURRENT_MODEL, QueryInputs


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every delivery with the current model."""
    return (
        QueryInputs(spark, data_dir)
        .scored_deliveries()
        .select("record_id", "pmid", "score", "prediction")
    )


def pretrained_model_score(
    spark: SparkSession, data_dir: str, *, model_name: str = "screening"
) -> DataFrame:
    """Classify every delivery with a pretrained model file that includes its own text preprocessing."""
    inputs = QueryInputs(spark, data_dir)
    with inputs.classifier_file(model_name) as path:
        model = load_classifier(spark, path)
    return model.transform(inputs.deliveries(spread=True)).select(
        "record_id", "pmid", "probability", "prediction"
    )


def relevance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that the current model classifies as relevant."""
    inputs = QueryInputs(spark, data_dir)
    return select_relevant(inputs.deliveries(), inputs.model())


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disagreements between the current and candidate models by journal."""
    inputs = QueryInputs(spark, data_dir)
    models = WordModels(inputs.table("model_weights"), [CURRENT_MODEL, CANDIDATE_MODEL])
    return monitoring.model_agreement(inputs.deliveries(), models)


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every model against the human review labels."""
    inputs = QueryInputs(spark, data_dir)
    weights = inputs.table("model_weights")
    examples = evaluation.select_labelled_examples(
        inputs.deliveries(), inputs.table("review_labels")
    )
    return evaluation.model_metrics(
        WordModels(weights).score_each(examples),
        weights.select("model_name").distinct(),
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus size, precision and recall at each score threshold of the current model."""
    inputs = QueryInputs(spark, data_dir)
    labelled_df = evaluation.with_verdict(
        inputs.scored_deliveries(), inputs.table("review_labels")
    )
    return evaluation.threshold_curve(evaluation.score_histogram(labelled_df))


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three words that increase each relevant citation's score the most."""
    inputs = QueryInputs(spark, data_dir)
    return monitoring.top_contributing_words(inputs.deliveries(), inputs.model())


def review_queue(spark: SparkSession, data_dir: str, *, size: int = 200) -> DataFrame:
    """Select the unlabelled citations with the most uncertain predictions for manual review."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.rank_by_uncertainty(
        inputs.scored_deliveries(), inputs.table("review_labels"), size
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank values and the current model's vocabulary coverage by run and feature."""
    inputs = QueryInputs(spark, data_dir)
    return monitoring.feature_coverage(
        inputs.deliveries(spread=True), inputs.model().word_weights
    )


def journal_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank journals by relevant citation count to show how concentrated the corpus is."""
    return monitoring.journal_ranking(QueryInputs(spark, data_dir).scored_deliveries())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per run to monitor model and data drift."""
    return monitoring.score_quantiles(QueryInputs(spark, data_dir).scored_deliveries())


def approx_run_coverage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store a sketch for each run and estimate per-run and cumulative distinct counts of citations and authors."""
    inputs = QueryInputs(spark, data_dir, output)
    store = inputs.new_store("coverage")
    plans.sketch_new_runs(store, inputs.deliveries())
    return monitoring.coverage_estimates(store.read(SKETCHES))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent keywords across all deliveries as candidates for new search terms."""
    return monitoring.frequent_keywords(
        QueryInputs(spark, data_dir).table("parsed_citations")
    )
