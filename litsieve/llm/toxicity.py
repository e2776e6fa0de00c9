"""Toxicity scoring with a classifier chain (Read et al., 2011): one linear model per category, in a fixed order.

Each model uses the text's terms and the predicted probabilities of the preceding categories as features. Training
uses out-of-fold probabilities, so later models weight them according to how well they generalize to unseen texts.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, make_valid_utf8, sqrt
from pyspark.sql.types import DoubleType, StructField, StructType

from litsieve.llm.arrays import (
    from_list_array,
    hash_values,
    lengths_to_row_indices,
    mix_hashes,
    to_list_array,
)
from litsieve.llm.fitting import (
    FOLDS,
    MAX_EXAMPLES,
    fit_in_task,
    log_loss,
    minimize,
    sample_examples,
    sigmoid,
)
from litsieve.llm.staging import stage, workspace
from litsieve.llm.words import (
    to_code_points,
    build_case_folding_table,
    from_code_points,
    map_chunks,
    split_words,
)

# Each word's prefix of this length is added as a term, which generalizes to other forms of the word.
_STEM_LENGTH = 5

# Term strength is a saturating term frequency in [0, 1). It is 0.5 when the term is this fraction of a text's words.
_HALF_STRENGTH_SHARE = 0.01

_WEIGHT_DECAY = 0.02


class TermMatrix(NamedTuple):
    """A sparse document-term matrix of term strengths in coordinate (COO) format, with ``size`` rows."""

    texts: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray
    size: int


class CategoryModel(NamedTuple):
    """Linear model for one category: term weights, weights for the preceding categories' probabilities, and a bias."""

    of_terms: np.ndarray
    of_earlier: np.ndarray
    bias: np.ndarray

    def logits(self, matrix: TermMatrix, prev_probs: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(
            matrix.texts, matrix.strengths * self.of_terms[matrix.terms], matrix.size
        )
        return term_logits + prev_probs @ self.of_earlier + self.bias


class ToxicityChain(NamedTuple):
    """A fitted classifier chain and its vocabulary of sorted term hashes."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: list[CategoryModel]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities, all 0 if the text is null or has no words."""

        def predict(texts: pa.Array, folding_table: np.ndarray) -> pa.Array:
            matrix, n_words = _extract_terms(texts, folding_table, self.vocabulary)
            return pa.StructArray.from_arrays(
                list(predict_chain(self.links, matrix).T * (n_words > 0)),
                self.categories,
            )

        fields = [StructField(name, DoubleType()) for name in self.categories]
        return _apply_with_case_folding(predict, StructType(fields), text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    terms_per_category: int = 4096,
) -> ToxicityChain:
    """Fit a chain to the label columns ``categories``, in order, using at most ``max_examples`` labelled documents.

    The vocabulary holds the ``terms_per_category`` terms most correlated with each category in the sample. A null
    label excludes an example from that category's model only. A category with no labels predicts a probability of 0.5.
    """
    with workspace(docs.sparkSession):
        examples = sample_examples(docs, labels, categories, max_examples)
        vocabulary = _select_top_terms(examples, len(categories), terms_per_category)

        def fit(table: pa.Table) -> list:
            terms, lengths = from_list_array(table["terms"])
            matrix = TermMatrix(
                lengths_to_row_indices(lengths),
                terms,
                from_list_array(table["strengths"])[0],
                len(table),
            )
            targets = np.array(table["targets"].to_pylist(), float).reshape(
                -1, len(categories)
            )
            return [
                list(model)
                for model in fit_chain(
                    matrix, len(vocabulary), targets, np.asarray(table["fold"])
                )
            ]

        features = _with_terms(examples, vocabulary).withColumn(
            "terms", col("terms").cast("array<int>")
        )
        return ToxicityChain(
            tuple(categories),
            vocabulary,
            [CategoryModel(*params) for params in fit_in_task(features, fit)],
        )


def fit_chain(
    matrix: TermMatrix, n_terms: int, targets: np.ndarray, folds: np.ndarray
) -> list[CategoryModel]:
    """Fit one model per target column, using the preceding columns' out-of-fold probabilities as extra features."""
    models = []
    prev_probs = np.empty((matrix.size, 0))
    for target in targets.T:
        models.append(_fit_category_model(matrix, n_terms, prev_probs, target))
        if len(models) == targets.shape[1]:
            break
        out_of_fold = np.empty(matrix.size)
        for is_held_out in (folds == fold for fold in range(FOLDS)):
            fold_model = _fit_category_model(
                matrix, n_terms, prev_probs, np.where(is_held_out, np.nan, target)
            )
            out_of_fold[is_held_out] = sigmoid(fold_model.logits(matrix, prev_probs))[
                is_held_out
            ]
        prev_probs = np.column_stack([prev_probs, out_of_fold])
    return models


def predict_chain(models: list[CategoryModel], matrix: TermMatrix) -> np.ndarray:
    """Return predicted probabilities, with one column per model in the chain."""
    probs = np.empty((matrix.size, 0))
    for model in models:
        probs = np.column_stack([probs, sigmoid(model.logits(matrix, probs))])
    return probs


def _fit_category_model(
    matrix: TermMatrix, n_terms: int, prev_probs: np.ndarray, targets: np.ndarray
) -> CategoryModel:
    """Fit a logistic regression, ignoring NaN targets.

    Terms more strongly associated with the category are regularized less (following Wang and Manning, 2012).
    With few examples, this concentrates weight on the rare words they share instead of on every word they contain.
    """
    is_labelled = ~np.isnan(targets)
    residuals = np.where(
        is_labelled, targets - targets[is_labelled].sum() / max(1, is_labelled.sum()), 0
    )
    covariance = np.bincount(
        matrix.terms, matrix.strengths * residuals[matrix.texts], n_terms
    )
    sum_squares = np.bincount(
        matrix.terms, matrix.strengths**2 * is_labelled[matrix.texts], n_terms
    )
    scales = np.concatenate(
        [
            np.maximum(covariance, 0) / (sum_squares + 1),
            np.ones(prev_probs.shape[1] + 1),
        ]
    )

    def unpack(weights: np.ndarray) -> CategoryModel:
        return CategoryModel(*np.split(weights * scales, [n_terms, -1]))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        errors = np.zeros(matrix.size)
        loss, errors[is_labelled] = log_loss(
            unpack(weights).logits(matrix, prev_probs)[is_labelled],
            targets[is_labelled],
        )
        term_gradient = np.bincount(
            matrix.terms, matrix.strengths * errors[matrix.texts], n_terms
        )
        gradient = (
            np.concatenate([term_gradient, errors @ prev_probs, [errors.sum()]])
            * scales
        )
        return (
            loss + _WEIGHT_DECAY * (weights @ weights) / 2,
            gradient + _WEIGHT_DECAY * weights,
        )

    return unpack(minimize(loss_and_gradient, np.zeros(len(scales)), tolerance=2e-3))


def _select_top_terms(
    examples: DataFrame, n_categories: int, terms_per_category: int
) -> np.ndarray:
    """Select the terms whose strength is most positively correlated with each category."""
    targets = [col("targets")[i] for i in range(n_categories)]
    means = examples.agg(*map(avg, targets)).first()
    entries = _with_terms(examples, None).selectExpr(
        "targets", "inline(arrays_zip(terms, strengths)) (term, strength)"
    )
    norm = sqrt(F.sum(col("strength") ** 2) + 1)
    correlations = [
        F.sum(col("strength") * (target - (mean or 0))) / norm
        for target, mean in zip(targets, means)
    ]
    scored = stage(
        entries.groupBy("term")
        .agg(array(*correlations).alias("scores"))
        .filter("array_max(scores) > 0")
    )
    rankings = (
        scored.orderBy(-col("scores")[i], "term").filter(f"scores[{i}] > 0")
        for i in range(n_categories)
    )
    return np.unique(
        np.concatenate(
            [
                ranking.limit(terms_per_category).toArrow()["term"]
                for ranking in rankings
            ]
        )
    )


def _with_terms(examples: DataFrame, vocabulary: np.ndarray | None) -> DataFrame:
    """Replace the ``text`` column with the array columns ``terms`` and ``strengths``."""

    def featurize(texts: pa.Array, folding_table: np.ndarray) -> pa.Array:
        matrix = _extract_terms(texts, folding_table, vocabulary)[0]
        lengths = np.bincount(matrix.texts, minlength=matrix.size)
        list_arrays = [
            to_list_array(values, lengths)
            for values in (matrix.terms, matrix.strengths.astype(np.float32))
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "strengths"])

    features = _apply_with_case_folding(
        featurize, "terms array<bigint>, strengths array<float>", "text"
    )
    return examples.withColumn("text", features).select("*", "text.*").drop("text")


def _apply_with_case_folding(
    func: Callable, result_type: StructType | str, text: Column | str
) -> Column:
    """Apply ``func(texts, folding_table)`` as an Arrow UDF, building the case-folding table once per task."""

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        folding_table = build_case_folding_table()
        for texts in batches:
            yield map_chunks(lambda chunk: func(chunk, folding_table), texts)

    return process_batches(make_valid_utf8(text))


def _extract_terms(
    texts: pa.Array, folding_table: np.ndarray, vocabulary: np.ndarray | None
) -> tuple[TermMatrix, np.ndarray]:
    """Return the term matrix and per-text word counts. Terms are vocabulary indices, or hashes without a vocabulary."""
    folded = [
        from_code_points(folding_table.take(to_code_points(text or "")))
        for text in texts.to_pylist()
    ]
    words = split_words(pa.array(folded, pa.string()))
    stems = mix_hashes(
        hash_values(pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH))
    )
    hashes, indices = np.unique(
        np.stack([hash_values(words.vocabulary), stems]).view(np.int64),
        return_inverse=True,
    )

    in_vocab = (
        np.ones(len(hashes), bool)
        if vocabulary is None
        else np.isin(hashes, vocabulary)
    )
    indices = indices.reshape(2, -1)[:, words.numbers]
    packed_keys, counts = np.unique(
        (lengths_to_row_indices(words.lengths) << 32 | indices)[in_vocab[indices]],
        return_counts=True,
    )
    row_indices = packed_keys >> 32
    terms = hashes[packed_keys & 0xFFFFFFFF]
    strengths = counts / (counts + _HALF_STRENGTH_SHARE * words.lengths[row_indices])
    if vocabulary is not None:
        terms = np.searchsorted(vocabulary, terms)
    return TermMatrix(row_indices, terms, strengths, len(texts)), words.lengths
