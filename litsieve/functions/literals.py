"""Helpers for embedding large literals in Spark expressions."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, crc32, from_json, lit


def large_literal(value: list, data_type: str) -> Column:
    """Build a large literal in a single call. The optimizer parses the JSON once during constant folding."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``build_expr`` by binding it as the initial value of an empty aggregate."""
    return aggregate(array().cast("array<int>"), value, lambda acc, _: acc, build_expr)


def with_literal_map(
    entries: Mapping[str, object],
    value_type: str,
    build_expr: Callable[[Callable], Column],
) -> Column:
    """Call ``build_expr`` with a function that looks up string keys in a literal map. Missing keys return null.

    Spark map lookups are linear scans, so the entries are bucketed by key hash into an array of small maps.
    """
    mask = (1 << (len(entries) // 4).bit_length()) - 1
    buckets: list[dict] = [{} for _ in range(mask + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) & mask][key] = value
    literal = large_literal(buckets, f"array<map<string, {value_type}>>")
    return let(
        literal,
        lambda maps: build_expr(lambda key: maps[crc32(key).bitwiseAND(mask)][key]),
    )
