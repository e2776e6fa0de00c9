import random
from itertools import combinations

from pyspark.sql.functions import lit

from litsieve.llm import minhash
from litsieve.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    find_connected_components,
    split_words,
)
from tests.support import values

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingles
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_on_dense_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "SLICE_SHINGLES", 20_000)
    rng = random.Random(1)
    original = random_text(rng, 120)
    passage = random_text(rng, 100)
    chain_words = random_text(rng, 400).split()
    long_text = random_text(rng, 60_000)
    suffixes = [random_text(rng, rng.randint(14, 40)) for _ in range(150)]
    at_threshold = [f"w{n}" for n in range(44)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 100,
        *(apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(150)),
        *(f"{passage} {suffix}" for suffix in suffixes),
        *(
            f"{passage} {suffix[:60]} {random_text(rng, 15)}"
            for suffix in suffixes[:50]
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(
            " ".join(words)
            for words in (at_threshold, at_threshold[:34], at_threshold[11:])
        ),
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    rng.shuffle(texts)
    assert values(
        minhash.near_duplicates(make_documents_df(spark, texts)), *COLUMNS
    ) == brute_force_dedup(dict(enumerate(texts)))


def test_dedup_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    docs = make_documents_df(
        spark, ["a b", "a b", "A B", "a b", "c", None], ids=[-5, -5, 2**62, None, 3, 4]
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("kept", "component_id", "count")}
    )
    deduplicated_df = minhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (None, "mine"),
        (-5, "mine"),
        (3, "mine"),
        (4, "mine"),
    ]


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    result = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(values(result, "node", "component")) == {
        node: root for node, root in expected.items() if node != root
    }
