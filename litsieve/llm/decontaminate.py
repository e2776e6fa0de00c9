"""Benchmark decontamination using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` segments, so any match contains at least one exact segment. A
single scan of a text finds all segments of all items, and Myers' bit-parallel edit distance (1999) verifies the text
around each candidate. Verification starts with two segments and doubles the span at each step, so false positives are
rejected cheaply (Navarro and Baeza-Yates, 1999).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, make_valid_utf8

from litsieve.llm.staging import broadcast_if_small, limit_arrow_batch_size
from litsieve.llm.words import (
    to_code_points,
    build_case_folding_table,
    from_code_points,
    iter_chunks,
)
from litsieve.sources.scratch import stage

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "start", "end")


@dataclass(frozen=True)
class EditMatchConfig:
    """Settings for approximate matching. An item matches with up to ``error_percent`` edits per 100 of its characters.

    Matching is case-insensitive, and each run of whitespace and punctuation is collapsed to one space. Items shorter
    than ``min_chars`` after normalization are skipped because they would match by chance. Items are sent to the tasks
    in blocks of ``block_chars``; a larger benchmark requires one pass over the documents per block.
    """

    error_percent: int = 10
    min_chars: int = 20
    block_chars: int = 2_000_000


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: EditMatchConfig = EditMatchConfig()
) -> DataFrame:
    """Return the best match of each benchmark ``text`` in each row's ``text``.

    Each result row has ``doc_id``, ``item_id``, the edit ``distance``, and the ``start`` and exclusive ``end``
    character offsets in the original text. Ties go to the earliest match. Null and blank texts never match. IDs are
    passed through unchanged, and benchmark rows are deduplicated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    blocks = _split_into_blocks(
        items.filter("text IS NOT NULL").distinct().toLocalIterator(),
        config.block_chars,
    )
    return reduce(
        DataFrame.union,
        (stage(_search_block(texts, block, config)) for block in blocks),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: EditMatchConfig = EditMatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the ``n_items`` matched and their ``least_distance``.

    Rows that share an ID, including a null ID, are treated as one document.
    """
    item_distances = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("least"))
    )
    match_stats = item_distances.groupBy(col("doc_id").alias("found_id")).agg(
        count("*").alias("n_items"), F.min("least").alias("least_distance")
    )
    joined = docs.select("doc_id").join(
        broadcast_if_small(match_stats), expr("doc_id <=> found_id"), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "least_distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: EditMatchConfig = EditMatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        find_benchmark_matches(docs, benchmark, config).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids, docs.doc_id.eqNullSafe(contaminated_ids.doc_id), "left_anti"
    )


def edit_search(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from a pattern to any substring, and the end offset of the first best match."""
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)

    # Bit vectors encode the positive and negative vertical (v) and horizontal (h) deltas of the distance matrix.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, character in enumerate(text, 1):
        match_mask = char_masks[character]
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
    return best


class _Matcher:
    """An Aho-Corasick index over the segments of one block of benchmark items."""

    def __init__(self, items: list[tuple], config: EditMatchConfig):
        self.folding = build_case_folding_table()
        self.ids: dict[str, list] = defaultdict(list)
        for item_id, text in items:
            item = self._normalize(text)[0].strip()
            if len(item) >= max(1, config.min_chars):
                self.ids[item].append(item_id)

        segment_postings = defaultdict(list)
        for item in self.ids:
            n_segments = len(item) * config.error_percent // 100 + 1
            offsets = [len(item) * n // n_segments for n in range(n_segments + 1)]
            for segment, (start, end) in enumerate(pairwise(offsets)):
                segment_postings[item[start:end]].append((item, offsets, segment))
        self.automaton = ahocorasick.Automaton()
        for segment, postings in segment_postings.items():
            self.automaton.add_word(segment, postings)
        self.automaton.make_automaton()

    def find(self, raw_text: str | None) -> Iterator[tuple]:
        """Yield the ID, edit distance, start and end of each matching item."""
        if not raw_text or not self.ids:
            return
        text, positions = self._normalize(raw_text)
        best_matches: dict[str, tuple[int, int]] = {}
        cache: dict[tuple[str, str], tuple[int, int]] = {}
        for last_index, postings in self.automaton.iter(text):
            for item, offsets, segment in postings:
                if match := _verify_candidate(
                    item,
                    offsets,
                    segment,
                    text,
                    last_index + 1 - offsets[segment + 1],
                    cache,
                ):
                    best_matches[item] = min(match, best_matches.get(item, match))
        for item, (distance, end) in best_matches.items():
            length = edit_search(
                item[::-1], text[max(0, end - len(item) - distance) : end][::-1]
            )[1]
            for item_id in self.ids[item]:
                yield item_id, distance, int(positions[end - length]), int(
                    positions[end - 1]
                ) + 1

    def _normalize(self, text: str) -> tuple[str, np.ndarray]:
        """Return the normalized text and the original position of each of its characters."""
        code_points = self.folding.take(to_code_points(text))
        keep_mask = code_points != ord(" ")
        keep_mask[1:] |= keep_mask[:-1].copy()
        positions = np.flatnonzero(keep_mask)
        return from_code_points(code_points.take(positions)), positions


def _verify_candidate(
    item: str,
    offsets: list[int],
    segment: int,
    text: str,
    candidate_start: int,
    cache: dict,
) -> tuple[int, int] | None:
    """Extend an exact segment hit to a full match near ``candidate_start``. Return its distance and end, or None.

    If ``n`` segments match with fewer than ``n`` edits, one of their halves also has fewer edits than segments.
    """
    n_segments, group_size = len(offsets) - 1, 2
    while True:
        first = segment - segment % group_size
        last = min(first + group_size, n_segments)
        max_edits = last - first - 1
        start = max(0, candidate_start + offsets[first] - max_edits)
        pattern_and_window = (
            item[offsets[first] : offsets[last]],
            text[start : candidate_start + offsets[last] + max_edits],
        )
        if pattern_and_window not in cache:
            cache[pattern_and_window] = edit_search(*pattern_and_window)
        distance, end = cache[pattern_and_window]
        if distance > max_edits:
            return None
        if group_size >= n_segments:
            return distance, start + end
        group_size *= 2


def _search_block(
    texts: DataFrame, items: list[tuple], config: EditMatchConfig
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(items, config)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                rows = zip(*batch[chunk].to_pydict().values())
                if matches := [
                    (doc_id, *match)
                    for doc_id, text in rows
                    for match in matcher.find(text)
                ]:
                    yield pa.record_batch(
                        [pa.array(column, pa.int64()) for column in zip(*matches)],
                        names=_MATCH_COLUMNS,
                    )

    return texts.mapInArrow(
        search_batches, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    )


def _split_into_blocks(
    items: Iterable[tuple], block_chars: int
) -> Iterator[list[tuple]]:
    """Split the items into blocks, always yielding at least one. Only single-item blocks can exceed ``block_chars``."""
    block, size = [], 0
    for item_id, text in items:
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block
