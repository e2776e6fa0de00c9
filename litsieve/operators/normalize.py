"""Normalize parser output to the corpus schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from litsieve.functions.text import parse_pmid
from litsieve.schema import PARSER_COLUMNS, PARSER_NAMES


def select_citation_fields(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the 16 citation fields in corpus schema order."""
    return parsed.select(*keep, *PARSER_COLUMNS)


def rename_fields(parsed: DataFrame) -> DataFrame:
    """Rename parser fields to their corpus column names."""
    return parsed.withColumnsRenamed(
        {parser_name: name for name, parser_name in PARSER_NAMES.items()}
    )


def cast_key(citations: DataFrame) -> DataFrame:
    """Cast ``pmid`` to a number. Invalid values become null and their rows are retained."""
    return citations.withColumn("pmid", parse_pmid("pmid"))


def normalize(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename the citation fields and cast the key. Text values are unchanged."""
    return cast_key(rename_fields(select_citation_fields(parsed, keep)))
