"""Train the relevance classifier on human labels: logistic regression on hashed tokens from the nine features."""

import math
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, when

from litsieve.functions.text import words
from litsieve.schema import FEATURES, OTHER, RELEVANT
from litsieve.sources import scratch

# Number of hashed features. This fixes the model size regardless of the vocabulary size.
DIMENSIONS = 2**17

# The L2 penalty, relative to the loss of one example.
_REG_PARAM = 0.1

# Convergence tolerance: training stops once the gradient, relative to the loss, falls below this value.
_TOLERANCE = 1e-4

# Up to this many examples, shuffling a second gradient would cost more than a second task can save.
_SINGLE_TASK_EXAMPLES = 25_000

# A label is flagged as suspect if its out-of-fold probability is below this threshold.
_SUSPECT_THRESHOLD = 0.1


class RelevanceModel(Transformer):
    """A trained classifier. ``transform`` adds the ``probability`` of relevance and the ``prediction``."""

    def __init__(self, regression: LogisticRegressionModel):
        super().__init__()
        self.regression = regression

    @classmethod
    def train(
        cls, examples: DataFrame, dimensions: int = DIMENSIONS
    ) -> "RelevanceModel":
        """Train a model on rows with the nine feature columns and a ``verdict`` label."""
        with scratch.scope():
            vectors = scratch.stage(
                _with_feature_vector(examples, dimensions).select("verdict", "vector")
            )
            return cls(_fit(vectors, dimensions))

    @classmethod
    def load(cls, path: str) -> "RelevanceModel":
        """Load a model written by :meth:`save`."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new folder."""
        self.regression.save(path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = _with_probability(
            _with_feature_vector(dataset, self.regression.numFeatures), self.regression
        )
        return scored.withColumn(
            "prediction", when(col("probability") > 0.5, RELEVANT).otherwise(OTHER)
        )


def with_fold(df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Assign rows to folds by ``pmid``, so that no version of a held-out citation leaks into training."""
    return df.withColumn("fold", pmod("pmid", lit(num_folds)).cast("int"))


def with_role(deliveries: DataFrame) -> DataFrame:
    """Add ``row_role``: unlabelled without a ``verdict``, test for fold 0 or a null key, and train otherwise."""
    role = (
        when(col("verdict").isNull(), "unlabelled")
        .when(col("fold") > 0, "train")
        .otherwise("test")
    )
    return with_fold(deliveries).withColumn("row_role", role).drop("fold")


def cross_validate(
    examples: DataFrame, num_folds: int = 5, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compute the out-of-fold probability for each example with a non-null key, and flag ``suspect`` labels."""
    examples_with_fold = with_fold(examples.filter("pmid IS NOT NULL"), num_folds)
    vectors = scratch.stage(
        _with_feature_vector(examples_with_fold, dimensions).select(
            "record_id", "fold", "verdict", "vector"
        )
    )

    @inheritable_thread_target(examples.sparkSession)
    def predict_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return _with_probability(
            vectors.filter(is_held_out), _fit(vectors.filter(~is_held_out), dimensions)
        )

    with ThreadPoolExecutor(num_folds) as pool:
        predictions = reduce(
            DataFrame.unionByName, pool.map(predict_fold, range(num_folds))
        )
    probability = col("probability")
    is_low = probability < _SUSPECT_THRESHOLD
    is_high = probability > 1 - _SUSPECT_THRESHOLD
    is_suspect = when(col("verdict") == RELEVANT, is_low).otherwise(is_high)
    return predictions.withColumn("suspect", is_suspect)


def _with_feature_vector(citations: DataFrame, dimensions: int) -> DataFrame:
    """Count the features containing each token, and L2-normalize so that long abstracts do not dominate."""
    return _vectorize(citations.withColumn("words", _all_words()), dimensions)


@cache
def _all_words() -> Column:
    return concat(*map(words, FEATURES))


def _vectorize(df: DataFrame, dimensions: int) -> DataFrame:
    term_counts = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=dimensions
    ).transform(df)
    return (
        Normalizer(inputCol="counts", outputCol="vector")
        .transform(term_counts)
        .drop("words", "counts")
    )


def _fit(vectors: DataFrame, dimensions: int) -> LogisticRegressionModel:
    labelled = vectors.select(
        (col("verdict") == RELEVANT).cast("double").alias("label"), "vector"
    )
    # One empty example per class smooths the intercept, and keeps it finite if a class is missing.
    prior = vectors.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, CAST(array() AS array<string>) AS words"
    )
    training = labelled.unionByName(_vectorize(prior, dimensions))
    example_count = vectors.count() + 2
    regression = LogisticRegression(
        featuresCol="vector",
        regParam=_REG_PARAM / example_count,
        standardization=False,
        maxIter=2**31 - 1,
        tol=_TOLERANCE,
        family="binomial",
    )
    return regression.fit(training.coalesce(_gradient_task_count(example_count)))


def _gradient_task_count(example_count: int) -> int:
    """Return the number of training partitions. Each task shuffles a full gradient in every iteration.

    More examples also take more iterations, so with fixed-size partitions the shuffle would outgrow the input.
    The square root balances the time to compute one task's gradient against the time to aggregate all gradients.
    """
    return math.ceil(math.sqrt(example_count / _SINGLE_TASK_EXAMPLES))


def _with_probability(
    vectors: DataFrame, regression: LogisticRegressionModel
) -> DataFrame:
    scored = regression.transform(
        vectors, {regression.rawPredictionCol: "", regression.predictionCol: ""}
    )
    return scored.withColumn(
        "probability", vector_to_array(col("probability"))[1]
    ).drop("vector")
