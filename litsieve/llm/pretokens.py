"""Pre-tokenization for byte-level BPE: split texts into the pre-tokens within which merges are applied."""

import sys

import numpy as np
import pyarrow as pa
import regex

from litsieve.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from litsieve.llm.words import TokenizedTexts, to_code_points, from_code_points

# The pre-tokenization pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = "'(?:s|t|re|ve|m|ll|d)"
_SIGN, _LETTER, _NUMBER, _WHITE = range(4)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table mapping each code point to one of the pattern's four character classes."""
    char_classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    characters = from_code_points(np.arange(len(char_classes), dtype=np.uint32))
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def split_pretokens(texts: pa.Array, char_class_table: np.ndarray) -> TokenizedTexts:
    """Return the matches of :data:`SPLIT_PATTERN` as bytes. Null texts yield no pre-tokens.

    The matches cover a text without gaps, so only their start positions are needed. Computing these for the whole
    batch at once is several times faster than matching one pre-token at a time.
    """
    data, sizes = from_binary_array(texts.fill_null(""))
    joined_text = data.tobytes().decode()
    code_points = to_code_points(joined_text)
    char_classes = char_class_table.take(code_points)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_starts = np.searchsorted(byte_offsets, lengths_to_offsets(sizes))
    is_text_start = np.zeros(len(byte_offsets), bool)
    is_text_start[text_starts] = True

    # A pre-token is a run of one character class. The last whitespace character before a word is attached to it
    # if it is a space, and is a separate pre-token otherwise.
    is_token_start = is_text_start.copy()
    is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    precedes_word = (
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_start[1:-1]
    )
    is_token_start[:-2] |= precedes_word
    is_token_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
    for start, end in (
        match.span() for match in regex.finditer(_CONTRACTION, joined_text)
    ):
        if is_token_start[start] and not is_text_start[start + 1 : end].any():
            is_token_start[start + 1], is_token_start[end] = False, True

    token_starts = np.flatnonzero(is_token_start)
    pretokens = to_binary_array(
        data, np.diff(byte_offsets[token_starts])
    ).dictionary_encode()
    return TokenizedTexts(
        pretokens.dictionary,
        np.asarray(pretokens.indices),
        np.diff(np.searchsorted(token_starts, text_starts)),
    )
