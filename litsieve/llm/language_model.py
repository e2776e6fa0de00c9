"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The estimate for each order is interpolated with the next lower-order model, down to a uniform distribution:

    P(word | context) = weight * count(context, word) / count(context) + (1 - weight) * P(word | shorter context)

There is one weight per order and power-of-two bucket of the context count. Expectation-maximisation fits the weights
to leave-one-out counts: each training text in turn is removed from the counts and predicted from the rest.

The counts are as large as the corpus, so they are never collected. Texts are processed in blocks of a few megabytes.
A block sends each distinct n-gram, as a 64-bit hash, to the shard that aggregates it, and receives the totals back.
Frequent n-grams are hot keys that occur in every block, so for a large corpus the requests from each group of blocks
(a cohort) are first pre-aggregated by intermediate reducers (relays).
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from litsieve.llm.arrays import (
    from_binary_array,
    hash_values,
    lengths_to_offsets,
    lengths_to_row_indices,
    iter_run_slices,
    mix_hashes,
    to_binary_array,
)
from litsieve.llm.staging import ARROW_BATCH_BYTES_KEY, workspace
from litsieve.llm.words import iter_chunks, split_words
from litsieve.operators.scaling import repartition_for_explode
from litsieve.session import temporary_settings
from litsieve.sources.scratch import stage

BLOCK_BYTES = 3 * 1024 * 1024

# Corpus tokens per shard, which bounds the average number of n-grams that a shard aggregates.
SHARD_TOKENS = 500_000

# A cohort holds at most this many shards' worth of tokens, which also keeps its counts within 32 bits.
COHORT_SHARDS = 4096

# Limit rows per file, because Parquet buffers many rows at once regardless of their size.
_BLOCKS_PER_FILE = 8

# Nearly all totals fit in one byte. This sentinel marks a total that is stored separately at full width.
_OVERFLOW_MARKER = 255

# Held-out tokens are binned by log-likelihood ratio, with this many steps per bit.
_STEPS_PER_BIT = 64

# Compute probabilities in chunks of about this many tokens so that the arrays stay in the CPU cache.
_PART_TOKENS = 16_384

_TEXT_METADATA_SCHEMA = (
    "doc_ids array<bigint>, is_training array<boolean>, lengths array<bigint>"
)
_REQUEST_SCHEMA = "shard bigint, asker bigint, hashes binary, counts binary"
_RESPONSE_SCHEMA = (
    "shard bigint, asker bigint, small binary, large binary, n_seen bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, deleted_score double"
)


class TrainingTotals(NamedTuple):
    """Counts of texts, tokens and distinct tokens in the training set."""

    texts: int
    tokens: int
    vocabulary: int


class _GroupIndex(NamedTuple):
    """Array positions ordered by group, and the offsets that delimit the groups."""

    positions: np.ndarray
    offsets: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the values in each group."""
        prefix_sums = np.zeros(len(values) + 1, np.int64)
        prefix_sums[1:] = values.take(self.positions)
        return np.diff(np.cumsum(prefix_sums, out=prefix_sums).take(self.offsets))

    def spread(self, counts: np.ndarray) -> np.ndarray:
        """Scatter each group's count back to the positions of its members."""
        repeated = np.repeat(_downcast(counts), np.diff(self.offsets))
        scattered = np.empty_like(repeated)
        scattered[self.positions] = repeated
        return scattered


class _BlockChunk(NamedTuple):
    """A slice of a block's texts, with per-token arrays for each order: total counts and each text's contribution."""

    is_training: np.ndarray
    lengths: np.ndarray
    counts: list[np.ndarray]
    own: list[np.ndarray]


def score_texts(docs: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row's ``text`` as a log10 probability.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. A null or blank
    text has only that token. Each input row produces one output row, even if its ``doc_id`` is null or duplicated:

    - ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens);
    - ``base_score``, from a unigram model with add-one smoothing;
    - ``score``, from the interpolated model. If the training set is empty, this and the other scores are 0;
    - ``deleted_score``, from that model without the text's own counts, so seen and unseen texts are comparable.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        is_training.eqNullSafe(True).alias("is_training"),
    )
    # Blocks cannot span Arrow batches, and smaller blocks would send their frequent n-grams more often.
    with workspace(docs.sparkSession) as keep_result, temporary_settings(
        docs.sparkSession, {ARROW_BATCH_BYTES_KEY: "16m"}
    ):
        counted_blocks, totals = _count_ngrams(texts, order)
        weights: list[np.ndarray] = []
        for _ in range(order):
            weights.append(_fit_next_weights(counted_blocks, totals, weights))
        return keep_result(
            _map_blocks(
                counted_blocks,
                lambda block: _score_block(block, totals, weights),
                _SCORE_SCHEMA,
            )
        )


def fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the weight of each bucket by expectation-maximisation.

    ``ratios`` are higher-order to lower-order likelihood ratios, and ``counts`` are the held-out token counts for each.
    A pseudocount of one for each order keeps every weight strictly between 0 and 1.
    """
    weights, max_delta = np.full(64, 0.5), 1.0
    bucket_totals = np.bincount(buckets, counts, len(weights))
    while max_delta > 1e-7:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            len(weights),
        )
        new_weights = (expected_counts + 1) / (bucket_totals + 2)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    return weights


def _count_ngrams(texts: DataFrame, order: int) -> tuple[DataFrame, TrainingTotals]:
    """Return blocks annotated with the training counts of the n-grams ending at each token, and the training totals."""
    blocks = texts.mapInArrow(
        _make_blocks, f"{_TEXT_METADATA_SCHEMA}, vocabulary binary, numbers binary"
    )
    blocks = stage(
        blocks.withColumn("block", monotonically_increasing_id()),
        maxRecordsPerFile=_BLOCKS_PER_FILE,
    )
    text_lengths = blocks.select(inline(arrays_zip("is_training", "lengths")))
    corpus_stats = text_lengths.selectExpr(
        "sum(lengths)", "count_if(is_training)", "sum(lengths * int(is_training))"
    ).first()
    total_tokens, train_texts, train_tokens = (total or 0 for total in corpus_stats)
    n_shards = max(1, math.ceil(total_tokens / SHARD_TOKENS))
    responses = [
        stage(_aggregate_counts(blocks, n, n_shards), compression="zstd").withColumn(
            "order", lit(n)
        )
        for n in range(1, order + 1)
    ]
    vocab_size = responses[0].agg(F.sum("n_seen")).first()[0] or 0

    cogrouped = _cogroup_responses(blocks, "block", reduce(DataFrame.union, responses))
    counted_blocks = cogrouped.applyInArrow(
        _attach_token_counts,
        f"{_TEXT_METADATA_SCHEMA}, counts array<binary>, own array<binary>",
    )
    return stage(counted_blocks, maxRecordsPerFile=_BLOCKS_PER_FILE), TrainingTotals(
        train_texts, train_tokens, vocab_size
    )


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], BLOCK_BYTES):
            words = split_words(pc.ascii_lower(batch["text"][chunk]))
            # Words are never empty, so the empty string can represent the end-of-text token.
            vocabulary = np.concatenate(
                [hash_values(pa.array([""])), hash_values(words.vocabulary)]
            )
            block = {
                "doc_ids": pa.array(
                    [batch["doc_id"][chunk].to_pylist()], pa.list_(pa.int64())
                ),
                "is_training": [batch["is_training"][chunk].to_pylist()],
                "lengths": [words.lengths + 1],
                "vocabulary": [vocabulary.tobytes()],
                "numbers": [
                    _compress_ints(
                        np.insert(words.numbers + 1, np.cumsum(words.lengths), 0)
                    )
                ],
            }
            yield pa.record_batch(block)


def _aggregate_counts(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the training counts of each block's distinct n-grams in hash order, one response per block and shard.

    A relay handles one hash range for one cohort. It receives an n-gram once per block in its cohort, and a shard
    receives it once per cohort, so even in 100 TB of text no task sees an n-gram more than a few thousand times.
    """
    n_cohorts = math.ceil(n_shards / COHORT_SHARDS)
    n_ranges = math.ceil(n_shards / n_cohorts)

    def build_block_requests(block: dict) -> dict:
        *_, ngrams = _hash_ngrams(block, order)
        hashes, groups = _group_by_hash(ngrams)
        counts = groups.sums(np.repeat(block["is_training"], block["lengths"]))
        return _build_requests(block["block"], hashes, counts, n_ranges)

    def merge_requests(asked: pa.Table) -> pa.Table:
        hashes, counts, _ = _sum_request_counts(asked)
        return pa.table(
            _build_requests(
                asked["relay"][0].as_py(), hashes, counts, n_ranges * n_cohorts
            )
        )

    requests = _map_blocks(blocks, build_block_requests, _REQUEST_SCHEMA)
    if n_cohorts == 1:
        return requests.groupBy("shard").applyInArrow(
            _build_shard_responses, _RESPONSE_SCHEMA
        )
    relay_requests = requests.withColumn(
        "relay", pmod(xxhash64("asker"), lit(n_cohorts)) * n_ranges + col("shard")
    )
    merged_requests = relay_requests.groupBy("relay").applyInArrow(
        merge_requests, _REQUEST_SCHEMA
    )
    responses = stage(
        merged_requests.groupBy("shard").applyInArrow(
            _build_shard_responses, _RESPONSE_SCHEMA
        ),
        compression="zstd",
    )
    return _cogroup_responses(relay_requests, "relay", responses).applyInArrow(
        _build_relay_responses, _RESPONSE_SCHEMA
    )


def _build_requests(
    asker: int, hashes: np.ndarray, counts: np.ndarray, n_shards: int
) -> dict:
    """Range-partition sorted hashes and their counts into shards with equal-width hash ranges."""
    shard_ids = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    offsets = np.flatnonzero(_run_boundaries(shard_ids))
    target_shards = shard_ids[offsets[:-1]]
    sizes = np.diff(offsets)
    return {
        "shard": target_shards.astype(np.int64),
        "asker": np.full(len(target_shards), asker),
        "hashes": to_binary_array(hashes, sizes),
        "counts": to_binary_array(counts.astype(np.uint32), sizes),
    }


def _sum_request_counts(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, _GroupIndex]:
    """Return the distinct hashes in the requests, their summed counts, and the positions of each hash."""
    hashes, groups = _group_by_hash(from_binary_array(asked["hashes"], np.uint64)[0])
    return hashes, groups.sums(from_binary_array(asked["counts"], np.uint32)[0]), groups


def _build_shard_responses(asked: pa.Table) -> pa.Table:
    """Build the responses to all requests sent to one shard."""
    _, totals, groups = _sum_request_counts(asked)
    return _encode_responses(asked, groups.spread(totals), np.count_nonzero(totals))


def _build_relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """Build the responses to the requests sent to a relay, using the shard responses it received."""
    *_, groups = _sum_request_counts(asked)
    return _encode_responses(
        asked,
        groups.spread(_decode_responses(answers)),
        pc.sum(answers["n_seen"]).as_py(),
    )


def _encode_responses(asked: pa.Table, totals: np.ndarray, n_seen: int) -> pa.Table:
    """Encode one response per request. The first response holds the number of distinct n-grams seen in training."""
    sizes = from_binary_array(asked["counts"], np.uint32)[1]
    overflow_indices = np.flatnonzero(totals >= _OVERFLOW_MARKER)
    responses = {
        "shard": asked["shard"],
        "asker": asked["asker"],
        "small": to_binary_array(
            np.minimum(totals, _OVERFLOW_MARKER).astype(np.uint8), sizes
        ),
        "large": to_binary_array(
            totals[overflow_indices].astype(np.int64),
            np.diff(np.searchsorted(overflow_indices, lengths_to_offsets(sizes))),
        ),
        "n_seen": np.pad([n_seen], (0, len(asked) - 1)),
    }
    return pa.table(responses)


def _decode_responses(answers: pa.Table) -> np.ndarray:
    """Decode the totals returned to one requester, in hash order."""
    answers = answers.sort_by("shard")
    totals = from_binary_array(answers["small"])[0].astype(np.int64)
    totals[totals == _OVERFLOW_MARKER] = from_binary_array(answers["large"], np.int64)[
        0
    ]
    return totals


def _cogroup_responses(
    requesters: DataFrame, key: str, answers: DataFrame
) -> PandasCogroupedOps:
    return (
        repartition_for_explode(requesters, key)
        .groupBy(key)
        .cogroup(repartition_for_explode(answers, "asker").groupBy("asker"))
    )


def _attach_token_counts(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Attach each token's n-gram ``counts`` and the portion contributed by its ``own`` text."""
    [block] = blocks.to_pylist()
    text_indices = _downcast(lengths_to_row_indices(block["lengths"]))
    is_training = np.repeat(block["is_training"], block["lengths"])
    counts, own_counts = [], []
    for order, ngrams in enumerate(
        _hash_ngrams(block, pc.max(answers["order"]).as_py()), start=1
    ):
        _, groups = _group_by_hash(ngrams)
        counts.append(
            _compress_ints(
                groups.spread(
                    _decode_responses(answers.filter(pc.equal(answers["order"], order)))
                )
            )
        )
        # Each n-gram's positions are sorted, so occurrences within the same text are adjacent.
        boundaries = _run_boundaries(text_indices.take(groups.positions))
        boundaries[groups.offsets] = True
        text_groups = _GroupIndex(groups.positions, np.flatnonzero(boundaries))
        own_counts.append(
            _compress_ints(
                text_groups.spread(np.diff(text_groups.offsets)) * is_training
            )
        )
    metadata = blocks.select(["doc_ids", "is_training", "lengths"])
    return metadata.append_column("counts", pa.array([counts])).append_column(
        "own", pa.array([own_counts])
    )


def _fit_next_weights(
    counted_blocks: DataFrame, totals: TrainingTotals, lower_weights: list[np.ndarray]
) -> np.ndarray:
    """Fit the next order's weights. The held-out histogram is bounded by the number of buckets and ratio steps."""

    def compute_bins(chunk: _BlockChunk) -> np.ndarray:
        estimates = _iter_mle_estimates(chunk, totals, deleted=True)
        lower_probability = _interpolate(estimates, lower_weights, totals)
        estimate, context_counts = next(estimates)
        fit_mask = np.repeat(chunk.is_training, chunk.lengths) & (context_counts > 0)
        ratios = np.maximum(estimate / lower_probability, 2.0**-64)
        steps = np.rint(np.log2(ratios) * _STEPS_PER_BIT).astype(np.int32)
        return (steps << 6 | _context_bucket(context_counts))[fit_mask]

    def build_histogram(block: dict) -> dict:
        token_bins = np.concatenate(
            [
                compute_bins(chunk)
                for chunk in _iter_block_chunks(block, len(lower_weights) + 1)
            ]
        )
        bins, token_counts = np.unique(token_bins, return_counts=True)
        bins = bins.astype(np.int64)
        return {"bucket": bins & 63, "step": bins >> 6, "tokens": token_counts}

    block_histograms = _map_blocks(
        counted_blocks, build_histogram, "bucket bigint, step bigint, tokens bigint"
    )
    histogram = (
        block_histograms.groupBy("bucket", "step")
        .sum("tokens")
        .toArrow()
        .sort_by("step")
    )
    buckets, steps, token_counts = map(np.asarray, histogram.columns)
    return fit_interpolation_weights(
        buckets, np.exp2(steps / _STEPS_PER_BIT), token_counts
    )


def _score_block(
    block: dict, totals: TrainingTotals, weights: list[np.ndarray]
) -> dict:
    scored_chunks = [
        _score_chunk(chunk, totals, weights)
        for chunk in _iter_block_chunks(block, len(weights))
    ]
    scores = {
        name: np.concatenate([chunk_scores[name] for chunk_scores in scored_chunks])
        for name in scored_chunks[0]
    }
    return {
        "doc_id": pa.array(block["doc_ids"], pa.int64()),
        "held_out": np.logical_not(block["is_training"]),
        "n_tokens": block["lengths"],
        "n_known": scores.pop("n_known"),
        "train_tokens": np.full(len(block["lengths"]), totals.tokens),
        **scores,
    }


def _score_chunk(
    chunk: _BlockChunk, totals: TrainingTotals, weights: list[np.ndarray]
) -> dict:
    starts = lengths_to_offsets(chunk.lengths)[:-1]
    unigram_counts = chunk.counts[0].astype(np.float64)
    probabilities = {
        "base_score": (unigram_counts + 1) / (totals.tokens + totals.vocabulary + 1),
        "score": _interpolate(
            _iter_mle_estimates(chunk, totals, deleted=False), weights, totals
        ),
        "deleted_score": _interpolate(
            _iter_mle_estimates(chunk, totals, deleted=True), weights, totals
        ),
    }
    return {
        "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
        **{
            name: np.add.reduceat(np.log10(token_probs), starts)
            for name, token_probs in probabilities.items()
        },
    }


def _iter_block_chunks(block: dict, order: int) -> Iterator[_BlockChunk]:
    """Decompress a block's counts up to ``order`` and yield them in chunks aligned to text boundaries."""
    is_training = np.array(block["is_training"])
    lengths = np.array(block["lengths"])
    counts, own_counts = (
        [_decompress_ints(compressed) for compressed in block[name][:order]]
        for name in ("counts", "own")
    )
    offsets = lengths_to_offsets(lengths)
    for text_slice in iter_run_slices(offsets[:-1] // _PART_TOKENS):
        token_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
        yield _BlockChunk(
            is_training[text_slice],
            lengths[text_slice],
            [arr[token_slice] for arr in counts],
            [arr[token_slice] for arr in own_counts],
        )


def _iter_mle_estimates(
    chunk: _BlockChunk, totals: TrainingTotals, deleted: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-token maximum-likelihood estimates and context counts for each order."""
    is_deleted = chunk.is_training & deleted
    starts = lengths_to_offsets(chunk.lengths)[:-1]
    context_counts = np.repeat(
        float(totals.tokens) - chunk.lengths * is_deleted, chunk.lengths
    )
    for counts, own_counts in zip(chunk.counts, chunk.own):
        ngram_counts = (counts - own_counts if deleted else counts).astype(np.float64)
        yield ngram_counts / np.maximum(context_counts, 1), context_counts
        # A context is the n-gram that ends one token earlier. The start-of-text context occurs once per text.
        context_counts = _lag_values(ngram_counts, starts, totals.texts - is_deleted)


def _interpolate(
    estimates: Iterator, weights: list[np.ndarray], totals: TrainingTotals
) -> np.ndarray | float:
    """Interpolate the first ``len(weights)`` orders. Contexts unseen in training back off to the next lower order."""
    probability = 1 / (totals.vocabulary + 1)
    for order_weights, (estimate, context_counts) in zip(weights, estimates):
        weight = order_weights.take(_context_bucket(context_counts)) * (
            context_counts > 0
        )
        probability = weight * estimate + (1 - weight) * probability
    return probability


def _context_bucket(context_counts: np.ndarray) -> np.ndarray:
    return np.frexp(context_counts)[1]


def _hash_ngrams(block: dict, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for each n from 1 to ``order``."""
    starts = lengths_to_offsets(block["lengths"])[:-1]
    ngrams = tokens = np.frombuffer(block["vocabulary"], np.uint64).take(
        _decompress_ints(block["numbers"])
    )
    yield ngrams
    for _ in range(order - 1):
        ngrams = mix_hashes(_lag_values(ngrams, starts, 1)) + tokens
        yield ngrams


def _lag_values(
    values: np.ndarray, starts: np.ndarray, fill_value: np.ndarray | int
) -> np.ndarray:
    shifted = np.empty_like(values)
    shifted[1:] = values[:-1]
    shifted[starts] = fill_value
    return shifted


def _group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, _GroupIndex]:
    """Return the distinct hashes and the positions of each, both in ascending order.

    Sorting values is several times faster than ``argsort``, so the sort key replaces a hash's low bits with its index.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~position_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= position_mask
    positions = keys.view(np.int64)
    sorted_hashes = hashes.take(positions)
    # Hashes that differ only in the low bits can still be out of order. A stable sort is fast on nearly sorted input.
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        sort_indices = np.argsort(sorted_hashes, kind="stable")
        positions = positions.take(sort_indices)
        sorted_hashes = sorted_hashes.take(sort_indices)
    offsets = np.flatnonzero(_run_boundaries(sorted_hashes))
    return sorted_hashes.take(offsets[:-1]), _GroupIndex(positions, offsets)


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values and the position after the last run."""
    boundaries = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=boundaries[1:-1])
    return boundaries


def _map_blocks(
    blocks: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield pa.record_batch(func(block.as_py()))

    return blocks.mapInArrow(map_batches, schema)


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)), copy=False)


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them with zstd. The first output byte stores the integer width."""
    numbers = _downcast(numbers)
    planes = b"".join(
        (numbers >> 8 * byte).astype(np.uint8) for byte in range(numbers.itemsize)
    )
    return bytes([numbers.itemsize]) + zstandard.compress(planes, level=1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    width = compressed[0]
    *lower_planes, highest_plane = np.frombuffer(
        zstandard.decompress(compressed[1:]), np.uint8
    ).reshape(width, -1)
    numbers = highest_plane.astype(f"u{width}")
    for plane in reversed(lower_planes):
        numbers <<= 8
        numbers |= plane
    return numbers
