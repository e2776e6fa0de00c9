"""Split an XML page into small chunks at record boundaries without parsing it.

A full page can exceed 100 MB, and parsing it as one value takes gigabytes of memory. A page is well-formed if and
only if all its chunks are, so validating the chunks is equivalent to validating the page, regardless of its size.
"""

import re
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError, canonicalize

PIECE_BYTES = 64 * 1024

# Comments, CDATA sections, processing instructions and declarations may contain text that looks like a tag.
_NON_ELEMENT_PATTERN = rb"""!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|\?.*?(?:\?>|\Z)|!(?:[^<>"']|"[^"]*"|'[^']*')*"""
_TAG_PATTERN = (
    rb"""(?P<closes>/?)(?P<name>%s)(?=[\s/>])(?:[^<>"']|"[^<"]*"|'[^<']*')*>"""
)
_ANY_TAG_NAME_PATTERN = rb"[^\s<>/]+"


def split_page(page: bytes) -> Iterator[bytes]:
    """Yield one or more chunks, each wrapping a subset of the page's children in its root element."""
    root_tag = _find_next_tag(page, 0)
    if root_tag and b"<!ENTITY" in page[: root_tag.start()]:
        page = _expand_entities(page)
        root_tag = _find_next_tag(page, 0)
    opening_tag, start = b"", 0
    for end in _iter_child_end_offsets(page, root_tag.end()) if root_tag else ():
        if len(page) - start <= PIECE_BYTES:
            break
        if end - start >= PIECE_BYTES:
            yield b"%s%s</%s>" % (opening_tag, page[start:end], root_tag["name"])
            opening_tag = b"<%s>" % root_tag["name"]
            start = end
    yield opening_tag + page[start:]


def _iter_child_end_offsets(page: bytes, offset: int) -> Iterator[int]:
    """Yield the end offset of each child of the root. Within a child, only tags with the same name need tracking."""
    name_pattern, depth = _ANY_TAG_NAME_PATTERN, 0
    while depth >= 0 and (tag := _find_next_tag(page, offset, name_pattern)):
        offset = tag.end()
        depth += -1 if tag["closes"] else not tag[0].endswith(b"/>")
        name_pattern = re.escape(tag["name"]) if depth else _ANY_TAG_NAME_PATTERN
        if depth == 0:
            yield offset


def _find_next_tag(
    page: bytes, offset: int, name_pattern: bytes = _ANY_TAG_NAME_PATTERN
) -> re.Match | None:
    markup_pattern = re.compile(
        b"(?s)<(?:%s|%s)" % (_NON_ELEMENT_PATTERN, _TAG_PATTERN % name_pattern)
    )
    return next(
        (match for match in markup_pattern.finditer(page, offset) if match["name"]),
        None,
    )


def _expand_entities(page: bytes) -> bytes:
    """Expand a page's internal entities, since Spark's parser does not read DTDs.

    A page that uses an external entity or exceeds the expansion limit is returned unchanged and treated as malformed.
    """
    try:
        return canonicalize(page.decode()).encode()
    except (ParseError, UnicodeDecodeError):
        return page
