"""Boosted trees over TF-IDF weights, loaded from an externally trained JSON model that defines its own preprocessing.

Its keys are ``positive_label``, ``negative_label``, ``cutoff``, ``intercept``, ``stop_words``, ``blocks`` and ``trees``.

- A block joins its ``fields`` with spaces, tokenizes them into lowercase ASCII alphanumeric runs and removes stop
  words. Its terms are the n-grams of up to ``max_ngram`` tokens listed in its ``idf``. A term's weight is its count
  times its IDF, and the weights are L2-normalized per block.
- A node is either a ``leaf`` or a split. A split takes the ``above`` branch if the weight of ``term`` in ``block``
  exceeds ``threshold``, and the ``below`` branch otherwise.
- The probability is the sigmoid of the intercept plus the leaf values. The label is positive at or above ``cutoff``.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, exp, struct, when

from litsieve.models.words import split_ascii_words

# Inverted index of one block over a batch: maps each term to its row indices and TF-IDF weights.
Postings = dict[str, tuple[np.ndarray, np.ndarray]]

_EMPTY_POSTING = np.zeros(0, int), np.zeros(0)


class TreeModel(Transformer):
    """A JSON tree ensemble. ``transform`` adds ``probability`` and ``prediction``; null text is treated as empty."""

    def __init__(self, file_text: str | bytes):
        super().__init__()
        self.spec = json.loads(file_text)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec, blocks = self.spec, self.spec["blocks"]

        @arrow_udf("double")
        def margin(texts: pa.Array) -> pa.Array:
            postings = {
                name: _build_tfidf_postings(
                    texts.field(name), block, spec["stop_words"]
                )
                for name, block in blocks.items()
            }
            margins = np.full(len(texts), float(spec["intercept"]))
            for tree in spec["trees"]:
                _accumulate_leaf_values(
                    tree, np.ones(len(texts), bool), postings, margins
                )
            return pa.array(margins)

        texts = struct(
            *(
                concat_ws(" ", *block["fields"]).alias(name)
                for name, block in blocks.items()
            )
        )
        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
        scored = dataset.withColumn(
            "probability", 1 / (1 + exp(-margin.asNondeterministic()(texts)))
        )
        label = when(
            col("probability") >= spec["cutoff"], spec["positive_label"]
        ).otherwise(spec["negative_label"])
        return scored.withColumn("prediction", label)


def _build_tfidf_postings(
    texts: pa.Array, block: dict, stop_words: list[str]
) -> Postings:
    word_lists = split_ascii_words(texts)
    mask = pc.invert(pc.is_in(word_lists.flatten(), pa.array(["", *stop_words])))
    words = word_lists.flatten().filter(mask)
    word_rows = np.asarray(pc.list_parent_indices(word_lists).filter(mask))
    vocabulary = pa.array(block["idf"], pa.string())
    flat_indices = []
    for n in range(1, block["max_ngram"] + 1):
        count = max(len(words) - n + 1, 0)
        ngrams = pc.binary_join_element_wise(
            *(words[start : start + count] for start in range(n)), " "
        )
        term_ids = np.asarray(pc.index_in(ngrams, vocabulary).fill_null(-1), np.int64)
        flat_indices.append(
            (term_ids * len(texts) + word_rows[:count])[
                (term_ids >= 0) & (word_rows[:count] == word_rows[n - 1 :])
            ]
        )

    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    term_ids, rows = np.divmod(flat_indices, len(texts))
    weights = counts * np.array(list(block["idf"].values()), float)[term_ids]
    weights /= np.sqrt(np.bincount(rows, weights**2, len(texts)))[rows]
    offsets = term_ids.searchsorted(np.arange(1, len(vocabulary)))
    return dict(
        zip(block["idf"], zip(np.split(rows, offsets), np.split(weights, offsets)))
    )


def _accumulate_leaf_values(
    node: dict, row_mask: np.ndarray, postings: dict[str, Postings], margins: np.ndarray
) -> None:
    """Traverse the subtree for all rows in ``row_mask`` at once, adding their leaf values to ``margins`` in place."""
    if "leaf" in node:
        margins[row_mask] += node["leaf"]
    elif row_mask.any():
        rows, term_weights = postings[node["block"]].get(node["term"], _EMPTY_POSTING)
        is_above = np.full(len(row_mask), 0 > node["threshold"])
        is_above[rows] = term_weights > node["threshold"]
        _accumulate_leaf_values(node["above"], row_mask & is_above, postings, margins)
        _accumulate_leaf_values(node["below"], row_mask & ~is_above, postings, margins)
