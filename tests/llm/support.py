"""Helpers for building small test inputs for the training-data operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Élan  ÉLAN x\x1cy",
    "𝔘nicode 🙂 \x00 字",
    "a b c d e",
]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words of a few syllables, with a skewed word frequency distribution."""
    syllables = "ka lo mi ne su ta ri po ve du sha gre bli mon tar".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] = range(10**6),
) -> DataFrame:
    rows = ({"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts))
    return make_dataframe(spark, rows, "doc_id bigint, text string")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return {node: find_root(node) for node in parents}
