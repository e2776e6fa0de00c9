"""Byte-level BPE in Spark expressions, using higher-order functions to apply ranked merges to each word's bytes.

Merging is expensive, so it runs on distinct words. Common words are encoded once into a bounded lookup table that
each task reads. Other words are encoded once per document that contains them. Documents are never shuffled.
"""

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    shiftleft,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from litsieve.functions.literals import large_literal, let, with_literal_map
from litsieve.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    to_list_array,
)
from litsieve.llm.pretokens import build_char_class_table, split_pretokens
from litsieve.llm.staging import stage, workspace
from litsieve.llm.words import TokenizedTexts, iter_chunks
from litsieve.operators.scaling import repartition_for_explode
from litsieve.sources.files import open_file, read_bytes

# The Spark merge expression is quadratic in word length. Longer words, such as DNA sequences, are merged with a heap.
MAX_FOLDED_BYTES = 200

# This limit keeps each lookup entry (a word and its ids) under 170 bytes, or about 35 for typical text.
_MAX_COMMON_BYTES = 32

# A common-word candidate must occur in at least two chunks of a batch this size. Other words are not shuffled.
_CHUNKS_PER_BATCH = 10

Ranks = dict[bytes, int]


def load_ranks(filename: str, folder: str | None = None) -> Ranks:
    """Load a rank file (one base64 token and its rank per line) from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    lines = read_bytes(
        f"{folder or os.environ['TOKENIZER_DIR']}/{filename}"
    ).splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{filename} is no byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


def encode(docs: DataFrame, ranks: Ranks, common_words: int = 600_000) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without special tokens. Null or empty text produces no tokens.

    Preserves all rows and other columns. ``common_words`` caps the lookup table size and does not affect the ids.
    """
    text = make_valid_utf8("text")
    with workspace(docs.sparkSession) as materialize_result:
        # Encode in a shuffle-free step: after each shuffle, Spark would render the plan again, including all ranks.
        words_df = stage(
            repartition_for_explode(
                _most_common_words(docs.select(text.alias("text")), common_words),
                "word",
            )
        )
        lookup_df = stage(
            words_df.select(
                "word", flatten(encode_words(array("word"), ranks)).alias("ids")
            )
        )
        [lookup_path] = map(
            unquote, materialize_result(lookup_df.coalesce(1)).inputFiles()
        )

    @arrow_udf("runs array<array<int>>, gaps array<int>, words array<binary>")
    def partially_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = build_char_class_table()
        with open_file(lookup_path) as source:
            table = ParquetFile(source).read(use_threads=False)
        common_bytes, common_ids = (column.combine_chunks() for column in table.columns)
        for texts in batches:
            for chunk in iter_chunks(texts):
                yield _encode_common_words(
                    split_pretokens(texts[chunk], char_classes),
                    common_bytes,
                    common_ids,
                    ranks,
                )

    def fill_gaps(encoded_words: Column) -> Column:
        filled = zip_with(
            "ids.runs",
            "ids.gaps",
            lambda run, gap: coalesce(concat(run, encoded_words[gap]), run),
        )
        return flatten(filled)

    partially_encoded_df = docs.withColumn("ids", partially_encode(text))
    return partially_encoded_df.withColumn(
        "ids", let(encode_words(col("ids.words"), ranks), fill_gaps)
    )


def encode_words(words: Column, ranks: Ranks) -> Column:
    """Return the token ids for each word in a binary array. Words must be 1 to :data:`MAX_FOLDED_BYTES` bytes long."""
    # Latin-1 maps each byte to one character, so byte strings can be used as keys in a JSON literal.
    entries = {token.decode("latin-1"): rank for token, rank in ranks.items()}
    decoded = transform(words, lambda word: F.decode(word, "ISO-8859-1"))
    return with_literal_map(
        entries,
        "int",
        lambda get_rank: transform(decoded, lambda word: _bpe_merge(word, get_rank)),
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
    tokens_by_rank = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    tokens = large_literal(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        "array<binary>",
    )
    # array_join only accepts strings. The casts preserve the bytes even if they are not valid UTF-8.
    token_strings = tokens.cast("array<string>")
    return array_join(
        transform(ids, lambda token_id: get(token_strings, token_id)), ""
    ).cast("binary")


def _bpe_merge(word: Column, get_rank: Callable[[Column], Column]) -> Column:
    """BPE-encode a word. The accumulator holds token boundaries; each step removes the one inside the best pair."""

    def get_spans(starts: Column, n_tokens: int) -> Column:
        return transform(
            starts,
            lambda start, i: substring(word, start, get(starts, i + n_tokens) - start),
        )

    def merge_step(starts: Column, expected_size: Column) -> Column:
        # Pack the rank into the high bits and the position into the low bits so ties resolve to the leftmost pair.
        candidates = transform(
            get_spans(starts, 2),
            lambda pair, i: shiftleft(get_rank(pair), 8).bitwiseOR(starts[i + 1]),
        )
        best_boundary = coalesce(array_min(candidates).bitwiseAND(255), lit(0))
        return when(
            size(starts) == expected_size, array_remove(starts, best_boundary)
        ).otherwise(starts)

    end = length(word) + 1
    merged = aggregate(
        sequence(end, lit(3)),
        sequence(lit(1), end),
        merge_step,
        lambda starts: get_spans(starts, 1),
    )
    tokens = when(get_rank(word).isNull(), array_compact(merged)).otherwise(array(word))
    return transform(tokens, get_rank)


def _most_common_words(texts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` words that occur in the most chunks of the corpus."""

    def count_recurring_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        char_classes = build_char_class_table()
        chunks = (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        )
        while vocabs := [
            split_pretokens(chunk, char_classes).vocabulary
            for chunk in islice(chunks, _CHUNKS_PER_BATCH)
        ]:
            words, counts = pa.chunked_array(vocabs).value_counts().flatten()
            yield pa.record_batch({"word": words, "pieces": counts}).filter(
                np.asarray(counts) >= min(2, len(vocabs))
            )

    counts_df = texts_df.mapInArrow(
        count_recurring_words, "word binary, pieces bigint"
    ).filter(length("word") <= _MAX_COMMON_BYTES)
    levels_df = stage(
        counts_df.groupBy("word").agg(floor(4 * log2(F.sum("pieces"))).alias("level"))
    )
    min_level = 1000
    for level, n_words in sorted(
        levels_df.groupBy("level").count().collect(), reverse=True
    ):
        if n_words > limit:
            break
        min_level, limit = level, limit - n_words
    return levels_df.filter(col("level") >= min_level).select("word")


def _encode_common_words(
    words: TokenizedTexts, common_bytes: pa.Array, common_ids: pa.Array, ranks: Ranks
) -> pa.StructArray:
    """Partially encode each text as ``runs`` of known ids, separated by ``gaps`` that index its unencoded ``words``."""
    # Probe with the large lookup table so that the hash table is built on the smaller chunk vocabulary.
    vocab_indices = np.asarray(
        pc.index_in(common_bytes, words.vocabulary).fill_null(-1)
    )
    matched_indices = np.flatnonzero(vocab_indices >= 0)
    long_indices = np.flatnonzero(
        np.asarray(pc.binary_length(words.vocabulary)) > MAX_FOLDED_BYTES
    )
    long_word_ids = [
        _merge_long_word(word, ranks)
        for word in words.vocabulary.take(long_indices).to_pylist()
    ]
    known_ids = pa.concat_arrays(
        [
            common_ids.take(matched_indices),
            pa.array([*long_word_ids, []], common_ids.type),
        ]
    )
    vocab_to_known = np.full(len(words.vocabulary), len(known_ids) - 1)
    vocab_to_known[np.concatenate([vocab_indices[matched_indices], long_indices])] = (
        np.arange(len(known_ids) - 1)
    )
    ids, token_counts = from_list_array(known_ids.take(vocab_to_known[words.numbers]))

    gap_positions = np.flatnonzero(token_counts == 0)
    gap_rows = lengths_to_row_indices(words.lengths)[gap_positions]
    distinct_keys, key_indices = np.unique(
        gap_rows << 32 | words.numbers[gap_positions], return_inverse=True
    )
    n_gaps, n_distinct = (
        np.bincount(rows, minlength=len(words.lengths))
        for rows in (gap_rows, distinct_keys >> 32)
    )
    run_offsets = lengths_to_offsets(token_counts)[
        np.sort(np.concatenate([gap_positions, lengths_to_offsets(words.lengths)]))
    ]
    fields = {
        "runs": to_list_array(to_list_array(ids, np.diff(run_offsets)), n_gaps + 1),
        "gaps": to_list_array(
            (key_indices - lengths_to_offsets(n_distinct)[gap_rows]).astype(np.int32),
            n_gaps,
        ),
        "words": to_list_array(
            words.vocabulary.take(distinct_keys & 0xFFFFFFFF), n_distinct
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _merge_long_word(word: bytes, ranks: Ranks) -> list[int]:
    """Apply the same merges as :func:`_bpe_merge`, using a min-heap to select the best pair."""
    if word in ranks:
        return [ranks[word]]
    next_boundary = {start: start + 1 for start in range(len(word))}
    prev_boundary = {end: start for start, end in next_boundary.items()}
    candidates: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(candidates, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while candidates:
        _, start, end = heapq.heappop(candidates)
        if next_boundary.get(next_boundary.get(start)) == end:
            del next_boundary[next_boundary[start]]
            next_boundary[start], prev_boundary[end] = end, start
            push_candidate(prev_boundary.get(start), end)
            push_candidate(start, next_boundary.get(end))
    return [
        ranks[word[start:end]] for start, end in pairwise([*next_boundary, len(word)])
    ]
