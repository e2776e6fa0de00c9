"""Corpus configuration: the columns, key, model features and the predicted label to filter on."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from litsieve.models.saved import load_classifier
from litsieve.operators.batches import Batch
from litsieve.operators.classify import Classifier, select_relevant
from litsieve.operators.normalize import normalize
from litsieve.schema import FEATURES, PARSER_COLUMNS, RELEVANT, string_columns_ddl


class RecipeError(ValueError):
    """Raised when a required column is missing from the preprocessed or stored rows."""


@dataclass(frozen=True)
class Recipe:
    """Corpus configuration. Defaults to the 16 citation columns, the key ``pmid`` and the label ``Relevant``.

    ``preprocess`` takes the flattened records (all string columns) and returns the rows to classify and store.
    """

    preprocess: Callable[[DataFrame], DataFrame] = normalize
    key: str = "pmid"
    features: Sequence[str] = FEATURES
    label: str = RELEVANT

    def check(self, spark: SparkSession) -> None:
        """Fail fast if the preprocessed schema is missing the key or a feature column."""
        columns = self.preprocess(
            spark.read.schema(string_columns_ddl(PARSER_COLUMNS)).parquet()
        ).columns
        if missing := [
            name for name in (self.key, *self.features) if name not in columns
        ]:
            raise RecipeError(f"The preprocessed rows lack {', '.join(missing)}")

    def rows(self, batch: Batch) -> DataFrame:
        """Preprocess all records in a batch."""
        return self.preprocess(batch.records().select(*PARSER_COLUMNS))

    def select(self, df: DataFrame, model: Classifier | str) -> DataFrame:
        """Return the rows predicted as ``label``. ``model`` is a classifier or the path to a saved one."""
        classifier = (
            load_classifier(df.sparkSession, model) if isinstance(model, str) else model
        )
        return select_relevant(df, classifier, self.features, self.label)
