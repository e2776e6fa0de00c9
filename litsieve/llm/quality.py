"""Text quality classifier: a calibrated two-layer network over mean-pooled random-indexing word embeddings.

Random indexing assigns each feature a sparse random index vector and represents words as sums of these. A word
embedding has three parts: the word's own index vector, the sum over its neighbours in the training data, and the sum
over the character bigrams of its shape (``Word!!`` has the shape ``Aaaa!!``), which generalizes to unseen words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from litsieve.llm.arrays import (
    from_binary_array,
    from_list_array,
    hash_values,
    lengths_to_row_indices,
    iter_run_slices,
    to_binary_array,
    to_list_array,
)
from litsieve.llm.fitting import (
    MAX_EXAMPLES,
    fit_in_task,
    log_loss,
    minimize,
    sample_examples,
    sigmoid,
)
from litsieve.llm.staging import workspace
from litsieve.llm.words import map_chunks, iter_chunks, split_words

_DIMENSIONS = 32
_NONZEROS = 6
_INDEX_VECTORS = 8191

# Words are hashed into this many context vectors, which caps the model size at 8 MB.
_CONTEXT_VECTORS = 2**16
_CONTEXT_TASKS = 6

# Features: the mean word embedding, the norm of each of its parts, the type-token ratio and the log word count.
_FEATURES = 3 * _DIMENSIONS + 5
_WORD_BATCH_SIZE = 2**16


class WordSpace(NamedTuple):
    """Embedding tables for hashed words: index vectors and L2-normalized context vectors."""

    index: np.ndarray
    contexts: np.ndarray


class Network(NamedTuple):
    """A feed-forward network with one tanh hidden layer and a linear output."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def activations(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.hidden + self.hidden_bias)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.activations(features) @ self.output + self.output_bias


class QualityModel(NamedTuple):
    """A fitted classifier. It is small enough to serialize with each task, so scoring needs no shuffle."""

    space: WordSpace
    network: Network
    temperature: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null or blank text scores 0."""

        def score_chunk(texts: pa.Array) -> pa.Array:
            features = _pool_features(texts, self.space)
            return pa.array(
                sigmoid(self.network.logits(features) / self.temperature)
                * features.any(axis=1)
            )

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return map_chunks(score_chunk, texts)

        return quality(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    hidden_units: int = 16,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on at most ``max_examples`` labelled documents.

    One fold is held out to calibrate the temperature. Null labels and texts without words are excluded.
    With no training examples, every non-blank text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    with workspace(docs.sparkSession):
        examples = sample_examples(docs, labels, ["quality"], max_examples)
        space = _fit_word_space(examples, rng)

        def featurize_chunk(texts: pa.Array) -> pa.Array:
            return to_list_array(
                _pool_features(texts, space).astype(np.float32).ravel(),
                np.full(len(texts), _FEATURES),
            )

        @arrow_udf("array<float>")
        def features_udf(texts: pa.Array) -> pa.Array:
            return map_chunks(featurize_chunk, texts)

        def fit(table: pa.Table) -> list:
            features = from_list_array(table["features"])[0].reshape(-1, _FEATURES)
            targets = from_list_array(table["targets"])[0]
            calibration_mask = features.any(axis=1) & (np.asarray(table["fold"]) == 0)
            train_mask = features.any(axis=1) & ~calibration_mask
            network = fit_network(
                features[train_mask].astype(float),
                targets[train_mask],
                hidden_units,
                rng,
            )
            return [
                *network,
                fit_temperature(
                    network.logits(features[calibration_mask]),
                    targets[calibration_mask],
                ),
            ]

        *layers, temperature = fit_in_task(
            examples.withColumn("features", features_udf("text")).drop("text"), fit
        )
        return QualityModel(space, Network(*layers), temperature)


def fit_network(
    features: np.ndarray,
    targets: np.ndarray,
    hidden_units: int,
    rng: np.random.Generator,
) -> Network:
    """Train the network by minimizing cross-entropy with a small L2 penalty on all weights."""
    num_features = features.shape[1]
    weight_decay = 0.05

    def unpack(weights: np.ndarray) -> Network:
        hidden, *rest = np.split(
            weights,
            np.cumsum([num_features * hidden_units, hidden_units, hidden_units]),
        )
        return Network(hidden.reshape(num_features, hidden_units), *rest)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        network = unpack(weights)
        activations = network.activations(features)
        loss, errors = log_loss(
            activations @ network.output + network.output_bias, targets
        )
        hidden_errors = np.outer(errors, network.output) * (1 - activations**2)
        gradient = np.concatenate(
            [
                (features.T @ hidden_errors).ravel(),
                hidden_errors.sum(axis=0),
                errors @ activations,
                [errors.sum()],
            ]
        )
        return (
            loss + weight_decay * (weights @ weights) / 2,
            gradient + weight_decay * weights,
        )

    return unpack(
        minimize(
            loss_and_gradient,
            rng.normal(0, 0.3, (num_features + 2) * hidden_units + 1),
            tolerance=5e-3,
        )
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Fit the temperature scaling parameter by minimizing log loss on held-out logits.

    Label smoothing (one pseudo-example per class) and a weak prior centred on 1 prevent overconfidence when
    the calibration set is small and perfectly classified.
    """
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + 2)

    def loss_and_gradient(log_temperature: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_logits = logits / np.exp(log_temperature)
        loss, errors = log_loss(scaled_logits, smoothed_targets)
        return (
            loss + log_temperature @ log_temperature,
            2 * log_temperature - errors @ scaled_logits,
        )

    return float(np.exp(minimize(loss_and_gradient, np.zeros(1), tolerance=1e-8)[0]))


def _fit_word_space(examples: DataFrame, rng: np.random.Generator) -> WordSpace:
    index_vectors = np.zeros((_INDEX_VECTORS, _DIMENSIONS), np.float32)
    index_vectors[:, :_NONZEROS] = rng.choice([-1, 1], (_INDEX_VECTORS, _NONZEROS))
    index_vectors = rng.permuted(index_vectors, axis=1)

    def sum_neighbour_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_DIMENSIONS, _CONTEXT_VECTORS), np.float32)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        ):
            words = split_words(texts)
            index_ids, context_ids = (
                ids[words.numbers] for ids in _embedding_indices(words.vocabulary)
            )
            left = np.flatnonzero(np.diff(lengths_to_row_indices(words.lengths)) == 0)
            centres = context_ids[np.r_[left, left + 1]]
            neighbours = index_ids[np.r_[left + 1, left]]
            for dimension, column in enumerate(index_vectors.T.astype(float)):
                sums[dimension] += np.bincount(
                    centres, column[neighbours], _CONTEXT_VECTORS
                )
        yield pa.record_batch(
            {"dimension": range(_DIMENSIONS), "sums": [row.tobytes() for row in sums]}
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = (
            from_binary_array(partials["sums"], np.float32)[0]
            .reshape(len(partials), -1)
            .sum(axis=0)
        )
        return pa.table(
            {"dimension": partials["dimension"][:1], "sums": [sums.tobytes()]}
        )

    schema = "dimension bigint, sums binary"
    context_vectors = np.zeros((_CONTEXT_VECTORS, _DIMENSIONS), np.float32)
    partial_sums = (
        examples.select("text")
        .coalesce(_CONTEXT_TASKS)
        .mapInArrow(sum_neighbour_vectors, schema)
    )
    for dimension, sums in (
        partial_sums.groupBy("dimension")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        context_vectors[:, dimension] = np.frombuffer(sums, np.float32)
    return WordSpace(_normalize_rows(index_vectors), _normalize_rows(context_vectors))


def _pool_features(texts: pa.Array, space: WordSpace) -> np.ndarray:
    """Return each text's feature vector, all zeros if it has no words. The norms of the means capture repetition."""
    words = split_words(texts)
    text_word_keys, counts = np.unique(
        lengths_to_row_indices(words.lengths) << 32 | words.numbers, return_counts=True
    )
    text_ids = text_word_keys >> 32
    word_ids = text_word_keys & 0xFFFFFFFF
    sums = np.zeros((len(texts), 3 * _DIMENSIONS))
    for start in range(0, len(words.vocabulary), _WORD_BATCH_SIZE):
        vectors = _word_vectors(
            words.vocabulary[start : start + _WORD_BATCH_SIZE], space
        )
        batch_entries = np.flatnonzero(
            (word_ids >= start) & (word_ids < start + len(vectors))
        )
        for text_entries in (
            batch_entries[run] for run in iter_run_slices(text_ids[batch_entries])
        ):
            sums[text_ids[text_entries[0]]] += (
                counts[text_entries] @ vectors[word_ids[text_entries] - start]
            )

    lengths = np.maximum(words.lengths, 1)
    means = sums / lengths[:, None]
    norms = np.linalg.norm(means.reshape(len(texts), 3, _DIMENSIONS), axis=2)
    type_token_ratio = np.bincount(text_ids, minlength=len(texts)) / lengths
    return np.column_stack(
        [means, norms, type_token_ratio, np.log1p(words.lengths) / 5]
    )


def _word_vectors(vocabulary: pa.Array, space: WordSpace) -> np.ndarray:
    index_ids, context_ids = _embedding_indices(vocabulary)
    return np.hstack(
        [
            space.index[index_ids],
            space.contexts[context_ids],
            _shape_vectors(vocabulary, space.index),
        ]
    )


def _embedding_indices(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_values(pc.ascii_lower(vocabulary)).view(np.int64)
    return hashes % _INDEX_VECTORS, hashes % _CONTEXT_VECTORS


def _shape_vectors(vocabulary: pa.Array, index_vectors: np.ndarray) -> np.ndarray:
    shape_table = np.arange(256, dtype=np.uint8)
    for first, last, shape_char in ("aza", "AZA", "090", "\x80\xffa"):
        shape_table[ord(first) : ord(last) + 1] = ord(shape_char)
    word_bytes, lengths = from_binary_array(
        pc.binary_join_element_wise("", vocabulary, "", " ")
    )
    shapes = to_binary_array(shape_table[word_bytes], lengths).dictionary_encode()

    shape_bytes, lengths = from_binary_array(shapes.dictionary)
    bigram_ids = (
        shape_bytes.astype(np.int32) * 131 + np.roll(shape_bytes, 1)
    ) % _INDEX_VECTORS
    shape_bigram_keys, counts = np.unique(
        lengths_to_row_indices(lengths) * _INDEX_VECTORS + bigram_ids,
        return_counts=True,
    )
    shape_ids, bigram_ids = np.divmod(shape_bigram_keys, _INDEX_VECTORS)
    sums = np.column_stack(
        [
            np.bincount(shape_ids, column[bigram_ids] * counts)
            for column in index_vectors.T
        ]
    )
    return _normalize_rows(sums).astype(np.float32)[np.asarray(shapes.indices)]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
