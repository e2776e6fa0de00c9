"""Load a saved classifier in any supported format."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from litsieve.models.external import PredictorFile
from litsieve.models.relevance import RelevanceModel
from litsieve.models.trees import TreeModel
from litsieve.operators.classify import Classifier
from litsieve.sources import files


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load an MLlib ``PipelineModel``, a saved :class:`RelevanceModel`, a JSON tree ensemble, or a pickle."""
    path = files.qualify_path(spark, path)
    if path.endswith(".json"):
        return TreeModel(files.read_bytes(path))
    if files.exists(f"{path}/stages"):
        return PipelineModel.load(path)
    if files.exists(f"{path}/metadata"):
        return RelevanceModel.load(path)
    return PredictorFile(spark, path)
