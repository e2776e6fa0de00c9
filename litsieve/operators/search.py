"""Saved searches. A search matches a citation if any of its terms occurs in the title or in the abstract.

Terms are matched as case-insensitive literal substrings, with no wildcards or word boundaries. Each batch of
terms is matched in a single pass in the JVM, using a trie-based regular expression.
"""

import os
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    concat,
    count_if,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
)

from litsieve.functions.barrier import pushdown_barrier
from litsieve.functions.literals import with_literal_map
from litsieve.functions.text import null_to_empty, trimmed
from litsieve.operators.records import TITLE_AND_ABSTRACT, flatten, parse_valid_records
from litsieve.operators.scaling import collect_if_small
from litsieve.sources import scratch

# Maximum number of terms sent to the executors at once. Each additional batch needs another pass over the text.
TERMS_PER_PASS = 50_000

# The terms of one search: a list, or a DataFrame of any size with a ``term`` column.
Terms = Sequence[str] | DataFrame

_MATCHED_TERMS_SCHEMA = "array<struct<search_name: string, term: string>>"
_HITS_EXPR = """transform(
    array_distinct(_found.search_name),
    _name -> named_struct('search_name', _name, 'terms', filter(_found, _hit -> _hit.search_name = _name).term)
)"""


class Searches:
    """Matches a table of ``search_name`` and ``term`` against rows with ``title`` and ``abstract`` columns."""

    def __init__(self, search_terms: DataFrame):
        normalized_terms = search_terms.select(
            "search_name", lower(trimmed("term")).alias("term")
        )
        self._listed_terms = normalized_terms.filter("term != ''")
        self.terms = self._listed_terms.distinct()
        self.names = search_terms.select("search_name").distinct()

    @classmethod
    def of(cls, spark: SparkSession, terms_by_name: Mapping[str, Terms]) -> "Searches":
        """Create searches from a mapping of search name to terms."""

        def build_terms_df(name: str, terms: Terms) -> DataFrame:
            if not isinstance(terms, DataFrame):
                terms = spark.createDataFrame(
                    pa.table({"term": pa.array(terms, pa.string())})
                )
            return terms.select(lit(name).alias("search_name"), "term")

        return cls(
            reduce(
                DataFrame.union,
                map(build_terms_df, terms_by_name, terms_by_name.values()),
            )
        )

    def with_hits(self, citations: DataFrame) -> DataFrame:
        """Add a ``hits`` array with the ``search_name`` and matched ``terms`` of each search that matches the row."""
        df = citations.withColumn("_found", array().cast(_MATCHED_TERMS_SCHEMA))
        for pass_index, matched_terms in enumerate(self._passes()):
            df = scratch.stage(df) if pass_index else df
            df = df.withColumn(
                "_found", pushdown_barrier(sort_array(concat("_found", matched_terms)))
            )
        return df.withColumn("hits", expr(_HITS_EXPR)).drop("_found")

    def hit_rows(self, citations: DataFrame, *keep: str) -> DataFrame:
        """Return one row per citation and matching search, with the ``keep`` columns, ``search_name`` and ``terms``."""
        return self.with_hits(citations).select(*keep, inline("hits"))

    def matching(self, citations: DataFrame) -> DataFrame:
        """Filter to the rows that match at least one search, without duplicating them."""
        return self.with_hits(citations).filter("size(hits) > 0").drop("hits")

    def tally(self, citations: DataFrame, **conditions: Column) -> DataFrame:
        """Count the matches that meet each condition per search, including searches with no matches."""
        hits = self.hit_rows(citations.withColumns(conditions), *conditions)
        counts = hits.groupBy("search_name").agg(
            *(count_if(name).alias(name) for name in conditions)
        )
        return self.names.join(counts, "search_name", "left").fillna(0)

    @cached_property
    def _only_pass(self) -> Column | None:
        collected_terms = collect_if_small(self._listed_terms, TERMS_PER_PASS)
        return None if collected_terms is None else _find(collected_terms.to_pylist())

    def _passes(self) -> Iterator[Column]:
        if self._only_pass is not None:
            yield self._only_pass
            return
        terms = self.terms.toLocalIterator()
        while block := list(islice(terms, TERMS_PER_PASS)):
            yield _find(block)


def prepare_searchable_records(catalogue: DataFrame) -> DataFrame:
    """Filter to the source records that contain a citation, and add its ``title`` and ``abstract``."""
    return flatten(
        parse_valid_records(catalogue, TITLE_AND_ABSTRACT), ("title", "abstract")
    )


def _find(block: Sequence[Mapping[str, str]]) -> Column:
    """Return an array column of the distinct (``search_name``, ``term``) pairs in ``block`` that match each row."""
    search_names_by_term = defaultdict(set)
    for row in block:
        search_names_by_term[row["term"]].add(row["search_name"])
    if not search_names_by_term:
        return array().cast(_MATCHED_TERMS_SCHEMA)

    # The regex captures only the longest term at each position, so map each term to all terms that are its prefixes.
    prefix_matches = {
        term: [
            {"search_name": name, "term": term[:length]}
            for length in range(1, len(term) + 1)
            for name in search_names_by_term.get(term[:length], ())
        ]
        for term in search_names_by_term
    }
    pattern = lit(f"(?=({_build_trie_regex(sorted(search_names_by_term))}))")
    longest_matches = array_union(
        *(
            regexp_extract_all(lower(null_to_empty(column)), pattern)
            for column in ("title", "abstract")
        )
    )
    return array_distinct(
        F.flatten(
            with_literal_map(
                prefix_matches,
                _MATCHED_TERMS_SCHEMA,
                lambda lookup: transform(longest_matches, lookup),
            )
        )
    )


def _build_trie_regex(terms: list[str]) -> str:
    """Build a regular expression that factors out common prefixes. ``terms`` must be sorted and distinct."""
    prefix = os.path.commonprefix(terms)
    escaped = "".join(
        char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"
        for char in prefix
    )
    suffixes = [term[len(prefix) :] for term in terms if term != prefix]
    branches = [
        _build_trie_regex(list(group))
        for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
    ]
    return (
        f"{escaped}(?:{'|'.join(branches)}){'?' if terms[0] == prefix else ''}"
        if branches
        else escaped
    )
