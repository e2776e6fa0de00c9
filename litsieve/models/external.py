"""Classifiers trained outside Spark: any object whose ``predict`` labels the rows of a pandas DataFrame."""

import io
from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from litsieve.functions.text import null_to_empty
from litsieve.schema import FEATURES
from litsieve.sources.files import require_existing_path, read_bytes


class Predictor(Protocol):
    """Interface for scikit-learn-style classifiers."""

    def predict(self, features: pd.DataFrame) -> Sequence[str | None]:
        """Give one label per row."""


class BatchClassifier(Transformer):
    """Runs a :class:`Predictor` on Arrow batches. Features are passed as named columns, with nulls replaced by ''."""

    def __init__(self, predictor: Predictor, features: Sequence[str] = FEATURES):
        super().__init__()
        self.predictor = predictor
        self.features = features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictor = self.predictor

        @pandas_udf("string")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            for batch in batches:
                row_count = len(batch)
                labels = np.asarray(predictor.predict(batch), dtype=object)
                if labels.shape != (row_count,):
                    raise ValueError(
                        f"The model must give one label per row, not {labels.shape} for {row_count} rows"
                    )
                yield pd.Series(labels, dtype="string")

        features = struct(*(null_to_empty(name).alias(name) for name in self.features))
        # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each filter on its result.
        return dataset.withColumn("prediction", predict.asNondeterministic()(features))


class PredictorFile:
    """A :class:`Predictor` saved with pickle or joblib on shared storage.

    Only the path is sent to the executors. Each Python worker loads the file on first use and caches the
    model for later tasks. Deserialization can execute arbitrary code, so only load trusted files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = require_existing_path(spark, path)
        # A worker keeps its copy of a broadcast value between tasks, so this empty dict serves as its cache.
        self._cache = spark.sparkContext.broadcast({})

    def predict(self, features: pd.DataFrame) -> Sequence[str | None]:
        """Return the saved model's predicted label for each row."""
        cache = self._cache.value
        if self.path not in cache:
            cache[self.path] = self._load()
        return cache[self.path].predict(features)

    def _load(self) -> Predictor:
        try:
            from joblib import load
        except ImportError:
            from pickle import load
        return load(io.BytesIO(read_bytes(self.path)))
