"""Classify citations with a caller-supplied model and filter to the relevant ones."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from litsieve.functions.barrier import pushdown_barrier
from litsieve.models.external import BatchClassifier, Predictor
from litsieve.schema import FEATURES, RELEVANT

# A Spark transformer that adds a ``prediction`` column, or an object that predicts labels for pandas DataFrames.
Classifier = Transformer | Predictor


def classify(
    citations: DataFrame, model: Classifier, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the model's ``prediction`` as the last column, cast to string. ``features`` is ignored for transformers."""
    transformer = (
        model if isinstance(model, Transformer) else BatchClassifier(model, features)
    )
    unlabelled = citations.drop("prediction")
    labelled = transformer.transform(unlabelled)
    return labelled.select(
        *unlabelled.columns,
        pushdown_barrier(col("prediction").cast("string")).alias("prediction")
    )


def keep_relevant(labelled: DataFrame, label: str = RELEVANT) -> DataFrame:
    """Filter to rows whose prediction exactly matches ``label``."""
    return labelled.where(col("prediction") == label)


def select_relevant(
    citations: DataFrame,
    model: Classifier,
    features: Sequence[str] = FEATURES,
    label: str = RELEVANT,
) -> DataFrame:
    """Classify citations and keep those predicted as ``label``. Numeric labels are compared as strings, e.g. "1"."""
    return keep_relevant(classify(citations, model, features), str(label))
