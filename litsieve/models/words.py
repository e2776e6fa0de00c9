"""Linear bag-of-words models, stored as rows of ``model_name``, ``feature``, ``token`` and ``weight``.

A citation's score is the sum of the weights of the distinct words in each of its features, plus the
weights of the feature ``bias``. It is relevant if its score is above 0.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from litsieve.functions.text import fingerprint, words
from litsieve.operators.scaling import collect_if_small, prepare_lookup_join
from litsieve.schema import FEATURES, OTHER, RELEVANT

BIAS = "bias"

# Up to this many weights are serialized with the UDF to avoid a shuffle. Larger weight tables are joined instead.
MAX_SHIPPED_WEIGHTS = 500_000

# Translation table for UTF-8 bytes: lowercases ASCII letters, keeps digits and maps everything else to a space.
_WORD_BYTES = bytes(
    ord(chr(byte).lower() if byte < 128 and chr(byte).isalnum() else " ")
    for byte in range(256)
)


def label(score: Column) -> Column:
    """Convert a score to a predicted label."""
    return when(score > 0, RELEVANT).otherwise(OTHER)


def explode_feature_texts(citations: DataFrame, *keep: str) -> DataFrame:
    """Unpivot to one row per citation and ``feature``, with its ``text`` and the ``keep`` columns."""
    return citations.unpivot(list(keep), list(FEATURES), "feature", "text")


def explode_feature_words(citations: DataFrame, *keep: str) -> DataFrame:
    """Return one row per citation, ``feature`` and distinct ``token``, with the ``keep`` columns."""
    return explode_feature_texts(citations, *keep).select(
        *keep, "feature", explode(words("text")).alias("token")
    )


def split_ascii_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase ASCII alphanumeric runs. A list may start or end with an empty string."""
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(bytes(data or b"").translate(_WORD_BYTES))
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, normalized], offset=texts.offset
    )
    return pc.ascii_split_whitespace(texts)


class WordModels:
    """Scores citations with several word models in a single pass. ``names`` defaults to all models in the table."""

    def __init__(self, weights: DataFrame, names: Sequence[str] | None = None):
        self.weights = (
            weights if names is None else weights.filter(col("model_name").isin(*names))
        )
        self._shipped = collect_if_small(self.weights, MAX_SHIPPED_WEIGHTS)
        self.names = self._all_names() if names is None else list(names)

    def with_scores(self, citations: DataFrame) -> DataFrame:
        """Add ``scores``, an array with the score of each model in the order of ``names``."""
        if self._shipped is None:
            return self._with_scores_by_join(citations)
        scorer = _BatchScorer(self._shipped, self.names)

        @arrow_udf("array<bigint>")
        def word_scores(features: pa.Array) -> pa.Array:
            return scorer.score(features)

        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
        return citations.withColumn(
            "scores", word_scores.asNondeterministic()(struct(*FEATURES))
        )

    def score_each(self, citations: DataFrame) -> DataFrame:
        """Return one row per citation and model, with ``model_name`` and ``score``."""
        scored = self.with_scores(citations).select(
            "*", posexplode("scores").alias("position", "score")
        )
        names = lit(self.names).cast("array<string>")
        return scored.withColumn("model_name", get(names, col("position"))).drop(
            "scores", "position"
        )

    def _all_names(self) -> list[str]:
        names = (
            self.weights.select("model_name").distinct().toArrow()
            if self._shipped is None
            else self._shipped
        )
        return sorted(names["model_name"].unique().to_pylist())

    def _with_scores_by_join(self, citations: DataFrame) -> DataFrame:
        """Deduplicate by content fingerprint, score by joining tokens to weights, and join the scores back."""
        fingerprinted = citations.withColumn("content", fingerprint(FEATURES))
        contents = fingerprinted.select("content", *FEATURES).distinct()
        bias_rows = contents.select(
            "content", lit(BIAS).alias("feature"), lit("").alias("token")
        )
        weights = self.weights.withColumn(
            "token", when(col("feature") == BIAS, "").otherwise(col("token"))
        )
        weighted = (
            explode_feature_words(contents, "content")
            .unionByName(bias_rows)
            .join(weights, ["feature", "token"], "left")
        )
        sums = [
            F.sum(when(col("model_name") == name, col("weight")).otherwise(0))
            for name in self.names
        ]
        scores = weighted.groupBy("content").agg(array(*sums).alias("scores"))
        return fingerprinted.join(prepare_lookup_join(scores), "content").drop(
            "content"
        )


class WordModel(Transformer):
    """A classifier backed by a single word model. ``transform`` adds ``score`` and ``prediction``."""

    def __init__(self, weights: DataFrame, name: str):
        super().__init__()
        self.name = name
        self._models = WordModels(weights, [name])
        self.word_weights = self._models.weights.filter(col("feature") != BIAS).drop(
            "model_name"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = col("scores")[0]
        scored = self._models.with_scores(dataset)
        return scored.withColumns({"score": score, "prediction": label(score)}).drop(
            "scores"
        )


class _BatchScorer:
    """Scores an Arrow batch with vectorized kernels, several times faster than regex tokenization alone.

    Weights are stored as sparse entries sorted by token, so memory depends on the entry count, not the model count.
    """

    def __init__(self, weights: pa.Table, names: list[str]):
        model_ids = pc.index_in(weights["model_name"], pa.array(names, pa.string()))
        entries = (
            weights.drop_columns("model_name")
            .append_column("model", model_ids)
            .sort_by("token")
        )
        bias = entries.filter(pc.field("feature") == BIAS)
        self._bias = np.zeros(len(names), np.int64)
        np.add.at(self._bias, np.asarray(bias["model"]), np.asarray(bias["weight"]))
        self._features = {}
        for feature in FEATURES:
            feature_rows = entries.filter(
                (pc.field("feature") == feature) & (pc.field("token") != "")
            )
            tokens, counts = feature_rows["token"].value_counts().flatten()
            self._features[feature] = tokens, *map(
                np.asarray, (counts, feature_rows["model"], feature_rows["weight"])
            )

    def score(self, features: pa.StructArray) -> pa.ListArray:
        scores = np.tile(self._bias, len(features))
        model_count = len(self._bias)
        for feature, (tokens, counts, model_ids, weights) in self._features.items():
            rows, token_ids = self._find(tokens, features.field(feature))
            last_entry_ids = np.cumsum(counts) - 1
            for offset in range(counts.max(initial=0)):
                rows = rows[counts[token_ids] > offset]
                token_ids = token_ids[counts[token_ids] > offset]
                entry_ids = last_entry_ids[token_ids] - offset
                np.add.at(
                    scores,
                    rows * model_count + model_ids[entry_ids],
                    weights[entry_ids].astype(np.int64),
                )
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * model_count, scores
        )

    @staticmethod
    def _find(tokens: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, token index) pairs where the token occurs in the text, as two arrays."""
        word_lists = split_ascii_words(texts)
        token_ids = pc.index_in(word_lists.flatten(), tokens).fill_null(-1).to_numpy()
        is_known = token_ids >= 0
        pairs = np.sort(
            pc.list_parent_indices(word_lists).to_numpy()[is_known] * len(tokens)
            + token_ids[is_known]
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(tokens))
