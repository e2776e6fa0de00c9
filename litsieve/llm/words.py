"""Batch tokenization within a task. Words are dictionary-encoded so that each distinct word is processed once."""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from litsieve.llm.arrays import iter_run_slices

# The intermediate arrays for a chunk of this size take tens of megabytes.
PIECE_BYTES = 2 * 1024 * 1024

# Per-row overhead, counted even for empty texts, which bounds the number of rows in a chunk.
_ROW_BYTES = 256

# Unicode has no uppercase letters, whitespace or punctuation at or above this code point.
_END_OF_CASED_PLANES = 0x20000


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, each token's vocabulary index, and each text's word count."""

    vocabulary: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray


def iter_chunks(texts: pa.Array, chunk_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices, each with at most ``chunk_bytes`` of text excluding its last row."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64) + _ROW_BYTES
    return iter_run_slices((np.cumsum(sizes) - sizes) // chunk_bytes)


def map_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to each chunk of a batch and concatenate the results."""
    return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(parts.flatten(), "")
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    row_ids = np.asarray(pc.list_parent_indices(parts).filter(is_word))
    return TokenizedTexts(
        encoded.dictionary,
        np.asarray(encoded.indices),
        np.bincount(row_ids, minlength=len(texts)),
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert Unicode code points to a string. Inverse of :func:`to_code_points`."""
    return code_points.tobytes().decode("utf-32-le", "surrogatepass")


def build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, marks and digits and maps the rest to a space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = from_code_points(table[:_END_OF_CASED_PLANES])
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in characters
    )
    table[:_END_OF_CASED_PLANES] = to_code_points("".join(folded))
    return table
