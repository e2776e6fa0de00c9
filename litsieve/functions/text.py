"""Column expressions for citation text fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    instr,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

# Only these characters count as whitespace. Non-breaking and thin spaces are treated as content.
WHITE_SPACE = " \t\n\r"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return trimmed(null_to_empty(text)) == ""


def parse_pmid(text: Column | str) -> Column:
    """Parse a PMID as a 32-bit integer (ASCII digits with an optional sign). Return null if invalid."""
    digits = trimmed(text)
    return when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("int")).cast("bigint")


def parse_publication_year(pubdate: Column | str) -> Column:
    """Parse a year of exactly four digits. Return null for any other input."""
    digits = trimmed(pubdate)
    return when(digits.rlike(r"\A[0-9]{4}\z"), digits.try_cast("int"))


def words(text: Column | str) -> Column:
    """Return the distinct ASCII alphanumeric tokens in the text, lowercased."""
    # The dotted capital I and the Kelvin sign are word separators, but would lowercase to ASCII letters.
    sanitized = null_to_empty(text)
    for char in ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}"):
        sanitized = replace(sanitized, lit(char), lit(" "))
    return array_distinct(regexp_extract_all(lower(sanitized), lit(r"\p{Alnum}+"), 0))


def split_list_field(text: Column | str) -> Column:
    """Split a semicolon-delimited field into trimmed, non-empty items."""
    return array_remove(transform(split(null_to_empty(text), ";"), trimmed), "")


def item_id(item: Column | str) -> Column:
    """Extract the id from an ``id:name`` item, or return the whole item if it has no colon."""
    return substring_index(item, ":", 1)


def item_name(item: Column | str) -> Column:
    """Extract the name from an ``id:name`` item, or return null if it has no colon."""
    colon_pos = instr(item, ":")
    return when(colon_pos > 0, substr(item, colon_pos + 1))


def item_ids(text: Column | str) -> Column:
    """Return the distinct ids in a semicolon-delimited field of ``id:name`` items."""
    return array_distinct(transform(split_list_field(text), item_id))


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash the given columns into a compact content key that is deterministic across task attempts."""
    return unhex(sha2(to_json(struct(*columns)), 256))
