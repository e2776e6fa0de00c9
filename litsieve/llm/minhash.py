"""Near-duplicate texts by MinHash: banded signatures find candidates, and full shingle sets confirm them.

Only the components matter, so the pairs of a bucket are never listed:

1. Texts with equal sets are linked to the smallest of them, which alone goes on.
2. Each member of a bucket is checked against the bucket's smallest, first by signature and then by set.
3. A bucket whose other members still lie in several components is settled exactly. Members that share too little
   with other components drop out, as those of a common passage do. The rest are compared in tiles.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    first,
    greatest,
    struct,
)
from xxhash import xxh3_128_digest

from litsieve.llm.arrays import (
    from_list_array,
    hash_values,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    mix_hashes,
    to_list_array,
)
from litsieve.llm.components import connected_components, with_component
from litsieve.llm.staging import broadcast_if_small, stage, stage_and_count, workspace
from litsieve.llm.tiles import (
    group_by_tile,
    pairwise_intersection_sizes,
    min_reachable_ids,
)
from litsieve.llm.words import map_chunks, split_words
from litsieve.operators.scaling import prepare_lookup_join

# The chance that the check of signatures turns away a pair that is just similar enough.
_FALSE_REJECTION_RATE = 1e-9

# A slice of a bucket has about this many shingles, where each member counts for some more than it has.
SLICE_SHINGLES = 400_000
_MEMBER_SHINGLES = 1000


@dataclass(frozen=True)
class MinHashConfig:
    """Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    With the default ``bands`` of ``rows`` minima, a pair at the threshold shares no bucket once in four million.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4
    seed: int = 0

    def least_agreement(self) -> int:
        """Give the number of equal minima below which two signatures are almost surely not those of a link."""
        size = self.bands * self.rows
        chance = self.percent / 100
        tails = accumulate(
            math.comb(size, n) * chance**n * (1 - chance) ** (size - n)
            for n in range(size + 1)
        )
        return sum(tail <= _FALSE_REJECTION_RATE for tail in tails)

    def is_link(self, common, size_a, size_b):
        """Judge two sets by their sizes and that of their intersection, given as columns or as arrays."""
        return 100 * common >= self.percent * (size_a + size_b - common)


def near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Give each row's ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept`` as its smallest id.

    Words are split at ASCII white space, with A to Z in lower case. A text shorter than a shingle is one shingle.
    A null or blank text has none and links with nothing. Rows that repeat an id are one document, which links
    through any of its texts. A row without an id links with nothing, has no component and is kept.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    with workspace(docs.sparkSession) as keep:
        sketches = stage(
            docs.select("doc_id", _sketch("text", settings).alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        alike = [first(name).alias(name) for name in ("n_shingles", "signature")]
        originals = stage(
            linkable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *alike)
        )
        copies = linkable.join(
            originals.selectExpr("digest", "doc_id AS a"), "digest"
        ).selectExpr("a", "doc_id AS b")

        members = stage(_bucket_members(originals, settings))
        components = connected_components(
            copies.union(_pivot_links(docs, originals, members, settings))
        )
        members = with_component(members, "doc_id", components)
        merged = connected_components(_cross_component_links(docs, members, settings))

        placed = with_component(
            with_component(sketches, "doc_id", components), "component_id", merged
        )
        return keep(
            placed.selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row of each component of :func:`near_duplicates`, and the rows without an id, with all columns."""
    named = near_duplicates(docs, settings).filter("doc_id IS NOT NULL")
    affected, count = stage_and_count(
        named.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    plain = docs.join(
        prepare_lookup_join(affected.select("doc_id"), count),
        docs.doc_id == affected.doc_id,
        "left_anti",
    )
    repeated = affected.filter("kept").select("doc_id")
    if repeated.isEmpty():
        return plain
    repeats = docs.join(
        prepare_lookup_join(repeated, count),
        docs.doc_id == repeated.doc_id,
        "left_semi",
    )
    return plain.union(repeats.dropDuplicates(["doc_id"]))


def _bucket_members(originals: DataFrame, settings: MinHashConfig) -> DataFrame:
    """List the members of each bucket beside its smallest, the ``pivot``."""
    rows = settings.rows
    bands = ", ".join(
        f"xxhash64({n}, slice(signature, {n * rows + 1}, {rows}))"
        for n in range(settings.bands)
    )
    members = originals.selectExpr(
        f"explode(array({bands})) AS bucket", "doc_id", "n_shingles"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return members.join(
        broadcast_if_small(buckets.filter("size > 1").drop("size")), "bucket"
    ).filter("doc_id != pivot")


def _pivot_links(
    docs: DataFrame, originals: DataFrame, members: DataFrame, settings: MinHashConfig
) -> DataFrame:
    candidates = members.selectExpr("pivot AS a", "doc_id AS b").distinct()
    agreement = expr(
        "size(filter(signature_a, (minimum, n) -> minimum = signature_b[n]))"
    )
    agreeing = _join_pair_column(candidates, originals, "signature").filter(
        agreement >= settings.least_agreement()
    )
    likely = stage(agreeing.select("a", "b"))
    sets = _with_shingles(
        likely.selectExpr("explode(array(a, b)) AS doc_id"), docs, settings
    )
    sizes = [array_intersect("shingles_a", "shingles_b"), "shingles_a", "shingles_b"]
    is_link = settings.is_link(*(F.size(shingles).cast("bigint") for shingles in sizes))
    return _join_pair_column(likely, sets, "shingles").filter(is_link).select("a", "b")


def _cross_component_links(
    docs: DataFrame, members: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Link the components that have similar members in one bucket."""
    buckets = members.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
        F.min("n_shingles").alias("smallest"),
    )
    members = stage(
        members.join(prepare_lookup_join(buckets.filter("is_mixed")), "bucket")
    )
    sets = _with_shingles(members.select("doc_id", "component_id"), docs, settings)

    # At best a member meets all its shared shingles in one text, which is no smaller than any other in the bucket.
    could_link = settings.is_link(
        col("shared"), col("n_shingles"), greatest("smallest", "shared")
    )
    members, count = stage_and_count(
        members.join(_count_shared_shingles(sets), "doc_id").filter(could_link)
    )
    if not count:
        return members.selectExpr("pivot AS a", "doc_id AS b")

    def link_tile(tile: pa.Table) -> pa.Table:
        shingles, sizes = from_list_array(tile["shingles"])
        sizes = sizes.astype(np.int64)
        linked = settings.is_link(
            pairwise_intersection_sizes(
                lengths_to_row_indices(sizes), shingles, len(sizes)
            ),
            sizes[:, None],
            sizes,
        )
        components = np.asarray(tile["component_id"])
        pairs = np.unique([components, min_reachable_ids(components, linked)], axis=1)
        return pa.table(list(pairs[:, pairs[0] != pairs[1]]), names=["a", "b"])

    sliced = _slice_buckets(members).join(sets.drop("component_id"), "doc_id")
    return group_by_tile(sliced, "bucket").applyInArrow(link_tile, "a bigint, b bigint")


def _count_shared_shingles(sets: DataFrame) -> DataFrame:
    """Count the shingles of each document that another component has too."""
    held = sets.select("doc_id", "component_id", explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_shared")
    )
    shared = held.join(
        broadcast_if_small(holders.filter("is_shared").select("shingle")), "shingle"
    )
    return shared.groupBy("doc_id").agg(F.count("*").alias("shared"))


def _slice_buckets(members: DataFrame) -> DataFrame:
    """Slice the buckets. The largest component takes the last slices, which need not meet each other."""
    load = F.sum(col("n_shingles") + _MEMBER_SHINGLES).alias("load")
    buckets = (
        members.groupBy("bucket", "component_id")
        .agg(load)
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "component_id"))["component_id"].alias("largest"),
            ceil(F.max("load") / SLICE_SHINGLES).alias("inner"),
            ceil((F.sum("load") - F.max("load")) / SLICE_SHINGLES).alias("others"),
        )
    )
    return members.join(
        prepare_lookup_join(buckets.filter("others > 0")), "bucket"
    ).selectExpr(
        "bucket",
        "doc_id",
        "component_id",
        "IF(component_id = largest, others + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), others)) AS slice",
        "IF(component_id = largest, others, others + inner) AS partners",
    )


def _join_pair_column(pairs: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """Fetch a column for both ends. The end that may be hot comes last, so that its join can be split."""
    for end in ("b", "a"):
        pairs = pairs.join(
            docs.select(col("doc_id").alias(end), col(column).alias(f"{column}_{end}")),
            end,
        )
    return pairs


def _with_shingles(
    wanted: DataFrame, docs: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Shingle some documents again. The sets of all would be larger than the corpus, so they are not stored."""

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return map_chunks(lambda piece: _shingle_sets(piece, settings.width), texts)

    found = docs.join(broadcast_if_small(wanted.distinct()), "doc_id").distinct()
    return stage(found.withColumn("shingles", shingles("text")).drop("text"))


def _sketch(text: str, settings: MinHashConfig) -> Column:
    """Give the size, the digest and the signature of a text's set. The hashes are of the multiply-add-shift family."""
    size = settings.bands * settings.rows
    factors, shifts = np.random.default_rng(settings.seed).integers(
        2**64, size=(2, size), dtype=np.uint64
    )

    def sketch_piece(texts: pa.Array) -> pa.Array:
        shingles, sizes = from_list_array(_shingle_sets(texts, settings.width))
        shingles, offsets, filled = (
            shingles.view(np.uint64),
            lengths_to_offsets(sizes),
            np.flatnonzero(sizes),
        )
        minima = np.zeros((len(texts), size), np.uint32)
        hashed = np.empty_like(shingles)
        for n in range(size if len(filled) else 0):
            np.multiply(shingles, factors[n] | np.uint64(1), out=hashed)
            hashed += shifts[n]
            minima[filled, n] = np.minimum.reduceat(
                hashed, offsets[filled]
            ) >> np.uint64(32)
        digests = [xxh3_128_digest(each) for each in np.split(shingles, offsets[1:-1])]
        signatures = to_list_array(
            minima.view(np.int32).ravel(), np.full(len(texts), size)
        )
        fields = [pa.array(sizes, pa.int64()), pa.array(digests), signatures]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])

    @arrow_udf("n_shingles bigint, digest binary, signature array<int>")
    def sketch(texts: pa.Array) -> pa.Array:
        return map_chunks(sketch_piece, texts)

    return sketch(text)


def _shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Give the distinct shingles of each text as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    padded_lengths = np.maximum(words.lengths, width)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = hash_values(words.vocabulary)[
        words.numbers
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for n in range(width):
        hashes = mix_hashes(hashes + padded[n : n - width])

    sets = []
    for start, count in zip(
        starts, np.minimum(words.lengths, padded_lengths - width + 1)
    ):
        ordered = np.sort(hashes[start : start + count])
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return to_list_array(
        np.concatenate(sets).view(np.int64), np.array([len(each) for each in sets])
    )
