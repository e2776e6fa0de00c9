"""Strict XML parsing with ``from_xml``.

On its own, ``from_xml`` is too lenient for downloaded pages. It accepts any root and ignores trailing content,
mixes inline tags with decoded text so that ``<i>`` and ``&lt;i&gt;`` are indistinguishable, loses mixed content in
elements whose attributes are read, and matches names case-insensitively. Small preprocessing steps work around
these issues. None can make a malformed document well-formed, so a single parse both validates and reads it.
"""

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    from_xml,
    lit,
    ltrim,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)

from litsieve.functions.barrier import pushdown_barrier
from litsieve.functions.text import null_to_empty, trimmed

# During parsing, a literal "<" or ">" is encoded as this escape character plus a letter, as is the character itself.
# Unicode reserves it for internal use. Each rule holds the escape sequence and a regex for equivalent XML references.
_ESCAPE = chr(0xFDD0)
_ESCAPE_RULES = {
    _ESCAPE: (f"{_ESCAPE}e", "&#(?:0*64976|x0*(?i:fdd0));"),
    "<": (f"{_ESCAPE}l", "&(?:lt|#0*60|#x0*3[cC]);"),
    ">": (f"{_ESCAPE}g", "&(?:gt|#0*62|#x0*3[eE]);"),
}
_BYTE_ORDER_MARK = chr(0xFEFF)

# Content allowed outside the root element: whitespace, processing instructions, comments and a DOCTYPE.
_XML_MISC = r"(?:\s++|<\?.*?\?>|<!--.*?-->)*+"
_DOCTYPE = r"""<!DOCTYPE(?:[^\[>"']++|"[^"]*+"|'[^']*+'|\[.*?\](?=\s*>))*+>"""
_PROLOG = rf"(?s)\A{_BYTE_ORDER_MARK}?{_XML_MISC}(?:{_DOCTYPE}{_XML_MISC})?+"
_ATTRIBUTES = r"""(?:[^/>"']++|"[^"]*+"|'[^']*+')*+"""

# Patterns to detect ">" inside an attribute value and to tokenize documents with such edge cases.
_GT_IN_ATTRIBUTE = r"""=\s*+(?:"[^"<>]*+|'[^'<>]*+)>"""
_TAG = r"""<[^!?](?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>"""
_XML_TOKEN = rf"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|{_TAG}|.[^<]*+"

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "Unreadable",
    "ignoreSurroundingSpaces": "false",
}


def with_parsed_xml(
    df: DataFrame, text: str, schema: str, attributed_elements: Sequence[str] = ()
) -> DataFrame:
    """Parse the XML document in column ``text``, once per row. A DOCTYPE is allowed but its DTD is never fetched.

    Adds ``root``, the root element name (null if the document is malformed), and ``body``, the root's
    children parsed with the DDL ``schema``. Use :func:`element_text` to extract their text.
    ``attributed_elements`` lists the elements that the schema declares with :func:`attributed_element_type`.
    """
    marked_df = df.withColumn("_xml", _with_end_marker(text))
    parsed_df = marked_df.withColumn(
        "body", pushdown_barrier(_parse(schema, tuple(attributed_elements)))
    )
    root_expr = r"IF(body.Unreadable IS NULL, regexp_substr(body.EndOfDocument, r'[^\s>]+'), NULL) AS root"
    return parsed_df.selectExpr("* EXCEPT (_xml)", root_expr)


def attributed_element_type(attribute: str) -> str:
    """Return the DDL type for reading an element's text and one of its attributes."""
    return f"struct<_{attribute}: string, _VALUE: string, Marked: string>"


def element_text(field: Column) -> Column:
    """Return a parsed element's trimmed text with tags stripped, or '' if the element is missing."""
    plain_text = regexp_replace(field, "<[^>]*+>", "")
    for char, (escaped, _) in reversed(_ESCAPE_RULES.items()):
        plain_text = replace(plain_text, lit(escaped), lit(char))
    return trimmed(
        when(field.contains("<") | field.contains(_ESCAPE), plain_text).otherwise(
            null_to_empty(field)
        )
    )


def attributed_text(element: Column) -> Column:
    """Return the :func:`element_text` of an element declared with :func:`attributed_element_type`."""
    return element_text(coalesce(element["Marked"], element["_VALUE"]))


def flatten_children(children_per_parent: Column | str) -> Column:
    """Flatten the children of repeated elements in document order, skipping parents with no children."""
    return flatten(array_compact(children_per_parent))


def strip_prolog(document: Column) -> Column:
    """Remove the XML prolog so that the document can be nested in another."""
    return regexp_replace(document, _PROLOG, "")


@cache
def _with_end_marker(text: str) -> Column:
    """Append a marker child naming the last closed element. The root is marked only if no content follows it."""
    xml = col(text)
    expanded = regexp_replace(
        xml, rf"(?s)({_PROLOG}<([^\s/>]++){_ATTRIBUTES})/>(?={_XML_MISC}\z)", "$1></$2>"
    )
    fallback = regexp_replace(
        expanded,
        rf"(?s)</(?=([^<>]++)>{_XML_MISC}\z)",
        "<EndOfDocument>$1</EndOfDocument></",
    )
    # Fast path: nearly all documents end in a plain closing tag, which can be found without a full scan.
    tail = substring_index(xml, "</", -1)
    position = octet_length(xml) - octet_length(tail) - 1
    marker = concat(lit("<EndOfDocument>"), tail, lit("</EndOfDocument>"))
    fast_path = overlay(xml.cast("binary"), marker.cast("binary"), position, 0).cast(
        "string"
    )
    return when(tail.rlike(r"\A\w++>\s*+\z") & (position > 0), fast_path).otherwise(
        fallback
    )


@cache
def _parse(schema: str, attributed_elements: tuple[str, ...]) -> Column:
    xml = _rename_case_variants(
        ltrim(_escape_angle_brackets(col("_xml")), lit(_BYTE_ORDER_MARK)), schema
    )
    if attributed_elements:
        xml = _wrap_mixed_content(xml, attributed_elements)
    return from_xml(xml, f"{schema}, EndOfDocument string, Unreadable string", _OPTIONS)


def _escape_angle_brackets(xml: Column) -> Column:
    """Escape literal "<" and ">" characters so that any remaining after parsing are tag delimiters."""
    needs_tokenizing = (
        xml.contains("[CDATA[") | xml.contains(_ESCAPE) | xml.rlike(_GT_IN_ATTRIBUTE)
    )

    def escape_references(markup: Column) -> Column:
        for escaped, reference_pattern in _ESCAPE_RULES.values():
            markup = regexp_replace(markup, reference_pattern, escaped)
        return markup

    def escape_token(token: Column) -> Column:
        escaped_cdata = regexp_replace(token, r"(?!\A)<", _ESCAPE_RULES["<"][0])
        escaped_tag = regexp_replace(token, r">(?!\z)", _ESCAPE_RULES[">"][0])
        escaped_non_cdata = escape_references(
            when(token.rlike(rf"\A{_TAG}\z"), escaped_tag).otherwise(token)
        )
        return when(token.startswith("<![CDATA["), escaped_cdata).otherwise(
            escaped_non_cdata
        )

    tokens = regexp_extract_all(
        replace(xml, lit(_ESCAPE), lit(_ESCAPE_RULES[_ESCAPE][0])), lit(_XML_TOKEN), 0
    )
    entities_escaped = replace(xml, lit("&lt;"), lit(_ESCAPE_RULES["<"][0]))
    entities_escaped = replace(
        entities_escaped, lit("&gt;"), lit(_ESCAPE_RULES[">"][0])
    )
    return (
        when(needs_tokenizing, array_join(transform(tokens, escape_token), ""))
        .when(xml.contains("&#"), escape_references(xml))
        .otherwise(entities_escaped)
    )


def _rename_case_variants(xml: Column, schema: str) -> Column:
    """Rename elements whose names differ only in case from a name in the schema."""
    names = sorted(set(re.findall(r"\b[A-Z]\w*", schema)))
    name_pattern = rf"(?:{'|'.join(names)})[\s/>]"
    return regexp_replace(
        xml, f"<(/?+)(?!{name_pattern})(?=(?i:{name_pattern}))", "<$1other-case."
    )


def _wrap_mixed_content(xml: Column, elements: Sequence[str]) -> Column:
    """Wrap mixed content in a ``Marked`` child element, which is parsed as a single string."""
    names = "|".join(elements)
    pattern = rf"(?s)<(({names})(?:\s[^>]*+)?(?<!/)>)([^<]*+<(?!/).*?)(</\2\s*>)"
    return regexp_replace(xml, pattern, "<$1<Marked>$3</Marked>$4")
