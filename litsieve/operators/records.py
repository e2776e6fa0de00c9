"""Schemas and parsing for MEDLINE XML citation records, with fields extracted as typed or flat columns.

These functions operate on a ``record`` column containing one parsed ``PubmedArticle`` element.
"""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    regexp_extract,
    transform,
    when,
)

from litsieve.functions.text import null_to_empty, trimmed
from litsieve.functions.xml import (
    flatten_children,
    attributed_element_type,
    attributed_text,
    element_text,
    with_parsed_xml,
)
from litsieve.schema import PARSER_COLUMNS, RECORD_TAG

LIST_SEPARATOR = "; "


class RecordProjection(NamedTuple):
    """The record fields to parse. The parser checks and skips the rest, which is much cheaper."""

    fields: str
    attributed_elements: tuple[str, ...] = ()


KEY_ONLY = RecordProjection("MedlineCitation struct<PMID: string>")

_ABSTRACT = "Abstract: array<struct<AbstractText: array<string>>>"

TITLE_AND_ABSTRACT = RecordProjection(
    f"MedlineCitation struct<Article: struct<ArticleTitle: string, {_ABSTRACT}>>"
)

_AUTHOR_LIST = """AuthorList: array<struct<Author: array<struct<
    ForeName: string,
    LastName: string,
    CollectiveName: string,
    AffiliationInfo: array<struct<Affiliation: array<string>>>
>>>>"""

AUTHORS = RecordProjection(f"MedlineCitation struct<Article: struct<{_AUTHOR_LIST}>>")

ALL_FIELDS = RecordProjection(
    f"""
    MedlineCitation struct<
        PMID: string,
        Article: struct<
            Journal: struct<JournalIssue: struct<PubDate: struct<Year: string, MedlineDate: string>>>,
            ArticleTitle: string,
            ELocationID: array<{attributed_element_type("EIdType")}>,
            {_ABSTRACT},
            {_AUTHOR_LIST},
            PublicationTypeList: array<struct<PublicationType: array<{attributed_element_type("UI")}>>>
        >,
        MedlineJournalInfo: struct<Country: string, MedlineTA: string, NlmUniqueID: string>,
        ChemicalList: array<struct<Chemical: array<struct<NameOfSubstance: {attributed_element_type("UI")}>>>>,
        MeshHeadingList: array<struct<MeshHeading: array<struct<DescriptorName: {attributed_element_type("UI")}>>>>,
        OtherID: array<string>,
        KeywordList: array<struct<Keyword: array<string>>>
    >,
    PubmedData struct<ArticleIdList: array<struct<ArticleId: array<{attributed_element_type("IdType")}>>>>
    """,
    (
        "ELocationID",
        "PublicationType",
        "NameOfSubstance",
        "DescriptorName",
        "ArticleId",
    ),
)


def parse_records(
    df: DataFrame, projection: RecordProjection = ALL_FIELDS
) -> DataFrame:
    """Parse ``record_xml`` into ``record``, which is null for books and for null or malformed XML."""
    parsed = with_parsed_xml(df, "record_xml", *projection)
    return parsed.withColumn(
        "record", when(col("root") == RECORD_TAG, col("body"))
    ).drop("root", "body")


def parse_valid_records(
    df: DataFrame, projection: RecordProjection = ALL_FIELDS
) -> DataFrame:
    """Apply :func:`parse_records` and drop the rows whose ``record`` is null."""
    return parse_records(df, projection).filter("record IS NOT NULL")


def flatten(records: DataFrame, fields: Sequence[str] = PARSER_COLUMNS) -> DataFrame:
    """Replace ``record`` with flat string columns. Lists are joined in document order and missing text becomes ''."""
    return records.withColumns({name: _flat_field_expr(name) for name in fields}).drop(
        "record"
    )


def outline(records: DataFrame) -> DataFrame:
    """Replace ``record`` with typed columns, keeping lists as arrays instead of joining them into strings."""
    columns = {
        "pmid": _flat_field_expr("pmid"),
        "nlm_unique_id": _flat_field_expr("nlm_unique_id"),
        "abstract_sections": _abstract_sections(),
        "keywords": _keywords(),
        "subject_ids": _non_empty_texts(_subjects()["_UI"]),
        "author_count": coalesce(array_size(_authors()), lit(0)),
    }
    return records.withColumns(columns).drop("record")


def explode_authors(records: DataFrame) -> DataFrame:
    """Return one row per author of each ``pmid``, with the position and affiliations that flattening loses."""
    authors = records.select("pmid", posexplode(_authors()).alias("index", "author"))
    return authors.select(
        "pmid",
        (col("index") + 1).alias("author_position"),
        element_text(col("author.ForeName")).alias("fore_name"),
        element_text(col("author.LastName")).alias("last_name"),
        element_text(col("author.CollectiveName")).alias("collective_name"),
        _non_empty_texts(
            flatten_children(col("author.AffiliationInfo.Affiliation"))
        ).alias("affiliations"),
    )


def _citation_field(path: str) -> Column:
    return col(f"record.MedlineCitation.{path}")


def _authors() -> Column:
    return flatten_children(_citation_field("Article.AuthorList.Author"))


def _subjects() -> Column:
    return flatten_children(_citation_field("MeshHeadingList.MeshHeading"))[
        "DescriptorName"
    ]


def _non_empty_texts(
    elements: Column, extract_text: Callable[[Column], Column] = element_text
) -> Column:
    """Return the non-empty text values of repeated elements as an array."""
    return coalesce(array_remove(transform(elements, extract_text), ""), array())


def _join_texts(texts: Column) -> Column:
    return array_join(texts, LIST_SEPARATOR)


def _first_available_text(*candidates: Column) -> Column:
    """Return the first value of the first non-empty array, or '' if all are empty."""
    return null_to_empty(coalesce(*(get(texts, 0) for texts in candidates)))


def _abstract_sections() -> Column:
    return _non_empty_texts(
        flatten_children(_citation_field("Article.Abstract.AbstractText"))
    )


def _keywords() -> Column:
    return _non_empty_texts(flatten_children(_citation_field("KeywordList.Keyword")))


def _affiliations() -> Column:
    return _non_empty_texts(
        flatten_children(flatten_children(_authors()["AffiliationInfo"])["Affiliation"])
    )


def _author_name(author: Column) -> Column:
    full_name = trimmed(
        concat_ws(
            " ", element_text(author["ForeName"]), element_text(author["LastName"])
        )
    )
    is_collective = author["CollectiveName"].isNotNull() & (full_name == "")
    return when(is_collective, element_text(author["CollectiveName"])).otherwise(
        full_name
    )


def _format_coded_list(elements: Column) -> Column:
    """Join repeated elements as ``UI:text`` items."""

    def format_item(element: Column) -> Column:
        return concat_ws(":", element_text(element["_UI"]), attributed_text(element))

    return _join_texts(array_remove(_non_empty_texts(elements, format_item), ":"))


def _publication_year() -> Column:
    pub_date = _citation_field("Article.Journal.JournalIssue.PubDate")
    year = element_text(pub_date["Year"])
    return when(year != "", year).otherwise(
        regexp_extract(element_text(pub_date["MedlineDate"]), "[0-9]{4}", 0)
    )


def _ids_of_type(ids: Column, attribute: str, id_type: str) -> Column:
    return _non_empty_texts(
        F.filter(ids, lambda element: element[attribute] == id_type), attributed_text
    )


def _article_ids(id_type: str) -> Column:
    return _ids_of_type(
        flatten_children(col("record.PubmedData.ArticleIdList.ArticleId")),
        "_IdType",
        id_type,
    )


def _other_ids(full_text: bool) -> Column:
    return F.filter(
        _non_empty_texts(_citation_field("OtherID")),
        lambda other_id: other_id.startswith("PMC") == full_text,
    )


_FLAT_FIELDS: dict[str, Callable[[], Column]] = {
    "pmid": lambda: element_text(_citation_field("PMID")),
    "pmc": lambda: _first_available_text(
        _article_ids("pmc"), _other_ids(full_text=True)
    ),
    "title": lambda: element_text(_citation_field("Article.ArticleTitle")),
    "medline_ta": lambda: element_text(_citation_field("MedlineJournalInfo.MedlineTA")),
    "pubdate": _publication_year,
    "authors": lambda: _join_texts(_non_empty_texts(_authors(), _author_name)),
    "affiliations": lambda: _join_texts(_affiliations()),
    "publication_types": lambda: _format_coded_list(
        flatten_children(_citation_field("Article.PublicationTypeList.PublicationType"))
    ),
    "mesh_terms": lambda: _format_coded_list(_subjects()),
    "keywords": lambda: _join_texts(_keywords()),
    "chemical_list": lambda: _format_coded_list(
        flatten_children(_citation_field("ChemicalList.Chemical"))["NameOfSubstance"]
    ),
    "abstract": lambda: array_join(_abstract_sections(), " "),
    "country": lambda: element_text(_citation_field("MedlineJournalInfo.Country")),
    "other_id": lambda: _join_texts(_other_ids(full_text=False)),
    "doi": lambda: _first_available_text(
        _ids_of_type(_citation_field("Article.ELocationID"), "_EIdType", "doi"),
        _article_ids("doi"),
    ),
    "nlm_unique_id": lambda: element_text(
        _citation_field("MedlineJournalInfo.NlmUniqueID")
    ),
}


@cache
def _flat_field_expr(name: str) -> Column:
    """Build a field's expression, cached per process because building it takes many JVM calls."""
    return _FLAT_FIELDS[name]()
