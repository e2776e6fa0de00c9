import numpy as np

from litsieve.llm import forest
from tests.llm.support import find_connected_components
from tests.support import values

SCHEMA = "vec_id bigint, embedding array<double>, label int"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, components[n], n == components[n])
        for n in components
    ]


def run_forest_dedup(
    spark, vectors: np.ndarray, labels: np.ndarray, **config_kwargs
) -> list[tuple]:
    df = spark.createDataFrame(
        zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    return values(
        forest.near_duplicate_vectors(df, forest.ForestConfig(**config_kwargs)),
        *COLUMNS
    )


def test_edges_are_counted_once_across_trees_spills_tiles_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "SLICE_VECTORS", 60)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(500, 48))
    near_threshold = base_vectors[:300] + 0.39 * rng.normal(size=(300, 48))
    cluster = base_vectors[0] + 0.25 * rng.normal(size=(400, 48))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_threshold,
                cluster,
                np.tile(cluster[0], (300, 1)),
                2 * cluster[:9],
            ]
        )
    )
    labels = rng.integers(2, size=len(vectors))
    assert run_forest_dedup(spark, vectors, labels, leaf_size=40) == brute_force_dedup(
        vectors, labels
    )


def test_deep_trees_maintain_recall_with_small_sample_of_uncentred_vectors(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(600, 64)) + 0.7
    vectors = np.vstack(
        [base_vectors, base_vectors + 0.45 * rng.normal(size=base_vectors.shape)]
    )
    labels = np.zeros(1200, int)
    actual_degrees = np.array(
        [
            row[1]
            for row in run_forest_dedup(
                spark, vectors, labels, leaf_size=5, sample_rows=64
            )
        ]
    )
    exact_degrees = np.array([row[1] for row in brute_force_dedup(vectors, labels)])
    assert (actual_degrees <= exact_degrees).all()
    assert actual_degrees.sum() >= 0.99 * exact_degrees.sum() > 500


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [(14, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    rows += [
        (20, [1e-300, 2e-300], 1),
        (21, [1e300, 2e300], 1),
        (21, [1e300, 2e300], 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'mine' AS n_links", "'mine' AS point"
    )
    singletons = [(n, 0, n, True) for n in (None, *range(15))]
    assert values(forest.near_duplicate_vectors(df), *COLUMNS) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
