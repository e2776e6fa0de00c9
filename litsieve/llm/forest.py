"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each node splits its vectors at the median of a random projection, and vectors near the split go to both children.
Only vectors that share a leaf are compared. Each pair is counted only in its first shared leaf, so per-vector link
counts can be summed without materializing the full edge list.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    log2,
    pmod,
    struct,
    xxhash64,
)

from litsieve.llm.arrays import (
    from_list_array,
    lengths_to_row_indices,
    mix_hashes,
    to_list_array,
)
from litsieve.llm.components import connected_components, with_component
from litsieve.llm.staging import workspace
from litsieve.llm.tiles import (
    group_by_tile,
    pairwise_intersection_sizes,
    min_reachable_ids,
)
from litsieve.operators.scaling import prepare_lookup_join
from litsieve.sources.scratch import stage

# Target vectors per comparison slice. Splits cannot separate a cluster of near-duplicates, so leaf size is unbounded.
SLICE_VECTORS = 600

# Nodes pick their projection directions from a shared pool, so the forest's size is independent of its depth.
_DIRECTIONS = 1024
_VECTOR_BATCH_SIZE = 1024

_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters. Vectors are linked if they share a leaf and have cosine similarity of at least ``threshold``.

    Tree depth is chosen per label to give about ``leaf_size`` vectors per leaf. ``spill`` is the margin on each
    side of a split, as a fraction of the Euclidean distance at the threshold. Medians are fitted on at most
    ``sample_rows`` vectors, but all vectors are indexed. With the defaults, the false negative rate for a pair at the
    threshold is one in a million at depth 5 and one in a hundred at depth 20.
    """

    threshold: float = 0.93
    trees: int = 10
    leaf_size: int = 256
    spill: float = 0.3
    sample_rows: int = 4096
    seed: int = 0


def near_duplicate_vectors(
    embeddings: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``. ``kept`` flags each component's smallest id.

    Each ``embedding`` is compared in double precision with those of the same ``label`` and dimension. It has no
    links if it is null, empty or all zeros, contains a null or non-finite value, or has a null label or id.
    Rows are deduplicated by id, keeping the minimum (label, embedding) pair.
    """
    with workspace(embeddings.sparkSession) as persist_result:
        by_id = embeddings.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        vectors = stage(
            by_id.agg(F.min(struct("label", "embedding")).alias("row")).select(
                "vec_id", "row.*"
            )
        )
        valid_df = vectors.filter(_VALID_VECTOR_FILTER)
        points = valid_df.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("point"), count("*").alias("copies")
        )
        points = stage(points.withColumn("width", F.size("embedding")))

        matches = stage(
            _compare_in_leaves(_with_leaves(points, config), config.threshold)
        )
        components = connected_components(
            matches.selectExpr("point AS a", "reached AS b")
        )
        link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
        points = stage(
            with_component(
                points.join(link_counts, "point", "left"), "point", components
            )
        )
        assignments = valid_df.join(points, ["label", "embedding"]).select(
            "vec_id", "copies", "links", "component_id"
        )
        result_df = vectors.join(assignments, "vec_id", "left").selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return persist_result(
            result_df.withColumn("kept", expr("vec_id <=> component_id"))
        )


class _ProjectionTrees:
    """A fitted random-projection forest. Node 1 is each tree's root; node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sample: np.ndarray, config: ForestConfig):
        self.count = config.trees
        self.margin = config.spill * math.sqrt(2 - 2 * config.threshold)
        self.directions = np.random.default_rng(config.seed).standard_normal(
            (_DIRECTIONS, sample.shape[1])
        )
        sample = _deduplicate_sample(sample, config.threshold)
        projections = sample @ self.directions.T
        # Nodes with too few sample vectors fall back to the median of the whole sample.
        self.overall_medians = np.median(projections, axis=0)
        self.medians = np.full((self.count, len(sample) + 2), np.nan)
        for tree in range(self.count):
            self._fit(tree, 1, projections, np.arange(len(sample)))

    def leaves(self, unit_vectors: np.ndarray, depths: np.ndarray) -> pa.ListArray:
        """Return each unit vector's leaf ids across all trees, at the depth given for that vector."""
        assignments = [
            batch
            for tree in range(self.count)
            for batch in self._descend(tree, unit_vectors, depths)
        ]
        rows, leaf_ids = map(np.concatenate, zip(*assignments))
        return to_list_array(
            leaf_ids[np.argsort(rows, kind="stable")], np.bincount(rows)
        )

    def _fit(
        self, tree: int, node: int, projections: np.ndarray, rows: np.ndarray
    ) -> None:
        if len(rows) >= 16:
            node_projections = projections[
                rows, self._direction(tree, np.array([node]))
            ]
            self.medians[tree, node] = np.median(node_projections)
            for child, child_rows in enumerate(
                np.array_split(rows[np.argsort(node_projections)], 2), 2 * node
            ):
                self._fit(tree, child, projections, child_rows)

    def _descend(self, tree: int, unit_vectors: np.ndarray, depths: np.ndarray):
        rows = np.arange(len(unit_vectors))
        nodes = np.ones(len(unit_vectors), np.int64)
        for level in range(depths.max() + 1):
            is_leaf = depths[rows] == level
            yield rows[is_leaf], nodes[is_leaf] + (tree << 48)
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            direction_indices = self._direction(tree, nodes)
            medians = self.medians[tree].take(nodes, mode="clip")
            medians = np.where(
                np.isnan(medians), self.overall_medians[direction_indices], medians
            )
            split_offsets = (
                np.einsum(
                    "ij,ij->i", unit_vectors[rows], self.directions[direction_indices]
                )
                - medians
            )
            left_mask = split_offsets <= self.margin
            right_mask = split_offsets > -self.margin
            rows = np.concatenate([rows[left_mask], rows[right_mask]])
            nodes = np.concatenate([2 * nodes[left_mask], 2 * nodes[right_mask] + 1])

    def _direction(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        return (
            mix_hashes(
                mix_hashes((nodes * self.count + tree).astype(np.uint64))
            ).astype(np.int64)
            % _DIRECTIONS
        )


def _with_leaves(points: DataFrame, config: ForestConfig) -> DataFrame:
    width = points.agg(F.max("width")).first()[0] or 1
    sample = (
        points.orderBy(xxhash64("point"))
        .limit(config.sample_rows)
        .select("embedding")
        .toArrow()[0]
    )
    forest = _ProjectionTrees(
        _to_unit_vectors(sample, width) if len(sample) else np.zeros((1, width)), config
    )

    @arrow_udf("array<bigint>")
    def assign_leaves(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        batches = (
            slice(start, start + _VECTOR_BATCH_SIZE)
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE)
        )
        leaf_ids = [
            forest.leaves(
                _to_unit_vectors(vectors[batch], width), np.asarray(depths[batch])
            )
            for batch in batches
        ]
        return pa.concat_arrays(leaf_ids)

    depths = points.groupBy("label", "width").agg(
        ceil(log2(_partition_count(config.leaf_size))).alias("depth")
    )
    points_with_depth = points.join(prepare_lookup_join(depths), ["label", "width"])
    return stage(
        points_with_depth.withColumn(
            "leaves", assign_leaves("embedding", "depth")
        ).drop("depth")
    )


def _compare_in_leaves(points: DataFrame, threshold: float) -> DataFrame:
    """Return each point's link count (``links``) and minimum reachable point id (``reached``) per tile.

    Pairs that share an earlier leaf are skipped to avoid double counting.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile_key = tile.select(["width", "leaf", "low", "high"])[:1].to_pylist()[0]
        unit_vectors = _to_unit_vectors(tile["embedding"], tile_key["width"])
        slice_ids = np.asarray(tile["slice"])
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        np.fill_diagonal(adjacency, False)
        if tile_key["low"] != tile_key["high"]:
            adjacency &= slice_ids[:, None] != slice_ids

        linked_rows = np.flatnonzero(adjacency.any(axis=1))
        tile = tile.take(linked_rows)
        adjacency = adjacency[np.ix_(linked_rows, linked_rows)]
        leaf_ids, lengths = from_list_array(tile["leaves"])
        is_earlier = leaf_ids < tile_key["leaf"]
        adjacency &= (
            pairwise_intersection_sizes(
                lengths_to_row_indices(lengths)[is_earlier],
                leaf_ids[is_earlier],
                len(tile),
            )
            == 0
        )
        ids = np.asarray(tile["point"])
        links = adjacency @ np.asarray(tile["copies"])
        return pa.table(
            {"point": ids, "links": links, "reached": min_reachable_ids(ids, adjacency)}
        ).filter(links > 0)

    leaf_keys = ["label", "width", "leaf"]
    members = points.withColumn("leaf", explode("leaves"))
    slice_counts = members.groupBy(leaf_keys).agg(
        _partition_count(SLICE_VECTORS).alias("partners")
    )
    sliced_df = members.join(prepare_lookup_join(slice_counts), leaf_keys).withColumn(
        "slice", pmod(xxhash64("point"), "partners")
    )
    return group_by_tile(sliced_df, *leaf_keys).applyInArrow(
        compare_tile, "point bigint, links bigint, reached bigint"
    )


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicate unit vectors. A dense cluster would skew medians toward itself and spill at every level."""
    return sample[
        [
            not (sample[:row] @ sample[row] >= threshold).any()
            for row in range(len(sample))
        ]
    ]


def _partition_count(size: int) -> Column:
    return ceil(count("*") / size)


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    # Rescale first so that squaring very large or very small values does not overflow or underflow a double.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
