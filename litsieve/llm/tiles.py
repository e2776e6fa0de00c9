"""Pairwise comparison within groups of any size, using bounded-size tiles instead of a row per pair.

Each group is hash-partitioned into slices, and a tile is a pair of slices. A task processes a tile as a matrix and
emits at most one row per member.
"""

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, expr, greatest, least

from litsieve.llm.arrays import iter_run_slices
from litsieve.operators.scaling import repartition_for_explode

_COLUMN_BATCH_SIZE = 4096


def group_by_tile(members: DataFrame, *group_cols: str) -> GroupedData:
    """Group members by tile, pairing each member's ``slice`` with the first ``partners`` slices of its group."""
    exploded = members.withColumn("partner", explode(expr("sequence(0, partners - 1)")))
    tiled = exploded.withColumns(
        {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
    )
    keys = [*group_cols, "low", "high"]
    return repartition_for_explode(tiled.drop("partner", "partners"), *keys).groupBy(
        *keys
    )


def pairwise_intersection_sizes(
    set_ids: np.ndarray, values: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return the intersection size for each pair of distinct sets. Set ids must be in ``range(num_sets)``."""
    order = np.argsort(values)
    value_counts = np.unique(values, return_counts=True)[1]
    rows = set_ids[order][np.repeat(value_counts > 1, value_counts)]
    columns = np.repeat(
        np.arange(np.count_nonzero(value_counts > 1)), value_counts[value_counts > 1]
    )
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    for batch in iter_run_slices(columns // _COLUMN_BATCH_SIZE):
        batch_columns = columns[batch] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((num_sets, batch_columns[-1] + 1), np.float32)
        incidence[rows[batch], batch_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def min_reachable_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in each member's connected component, given a symmetric adjacency matrix."""
    min_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        reached = np.zeros(len(ids), bool)
        frontier = [unvisited.argmax()]
        while len(frontier):
            reached[frontier] = True
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~reached)
        min_ids[reached] = ids[reached].min()
        unvisited &= ~reached
    return min_ids
