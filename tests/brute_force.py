"""Row-by-row Python reference implementation of XML parsing, search, scoring and merging, to verify the Spark jobs."""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from litsieve.schema import CITATION_COLUMNS, FEATURES, PARSER_COLUMNS
from tests.support import read_table_rows

WHITESPACE = " \t\n\r"
TODAY = date(2024, 7, 1)


def parse_xml(text: str | None) -> Element | None:
    try:
        return ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return None


def file_status(file: dict) -> str:
    if "/" in file["file_name"] or not file["file_name"].endswith(".xml"):
        return "ignored"
    if not (file["file_text"] or "").strip(WHITESPACE):
        return "empty"
    root = parse_xml(file["file_text"])
    if root is None:
        return "malformed"
    return "good" if root.tag == "PubmedArticleSet" else "wrong_root"


def find_in_valid_file(file: dict, path: str) -> list[Element]:
    return (
        parse_xml(file["file_text"]).findall(path)
        if file_status(file) == "good"
        else []
    )


def downloaded_records(data_dir: str) -> list[tuple[dict, Element]]:
    files = read_table_rows(data_dir, "xml_files")
    return [
        (file, record)
        for file in files
        for record in find_in_valid_file(file, "PubmedArticle")
    ]


def catalogue_records(data_dir: str) -> list[tuple[dict, Element]]:
    parsed = (
        (row, parse_xml(row["record_xml"]))
        for row in read_table_rows(data_dir, "source_catalogue")
    )
    return [
        (row, record)
        for row, record in parsed
        if record is not None and record.tag == "PubmedArticle"
    ]


def inner_text(element: Element) -> str:
    return "".join(element.itertext()).strip(WHITESPACE)


def texts(element: Element, path: str) -> list[str]:
    return [text for text in map(inner_text, element.findall(path)) if text]


def first(candidates: list[str]) -> str:
    return candidates[0] if candidates else ""


def flatten(record: Element) -> dict:
    def citation_texts(path: str) -> list[str]:
        return texts(record, f"MedlineCitation/{path}")

    def format_coded_terms(path: str) -> str:
        items = (
            f"{node.get('UI', '')}:{inner_text(node)}"
            for node in record.findall(f"MedlineCitation/{path}")
        )
        return "; ".join(item for item in items if item != ":")

    def article_ids(id_type: str) -> list[str]:
        return texts(record, f"PubmedData/ArticleIdList/ArticleId[@IdType='{id_type}']")

    author_names = [
        " ".join(texts(author, "ForeName") + texts(author, "LastName"))
        or first(texts(author, "CollectiveName"))
        for author in record.findall("MedlineCitation/Article/AuthorList/Author")
    ]
    pubdate_path = "Article/Journal/JournalIssue/PubDate"
    return {
        "pmid": first(citation_texts("PMID")),
        "pmc": first(
            article_ids("pmc")
            + [
                other_id
                for other_id in citation_texts("OtherID")
                if other_id.startswith("PMC")
            ]
        ),
        "title": first(citation_texts("Article/ArticleTitle")),
        "medline_ta": first(citation_texts("MedlineJournalInfo/MedlineTA")),
        "pubdate": first(
            citation_texts(f"{pubdate_path}/Year")
            + re.findall(
                "[0-9]{4}", first(citation_texts(f"{pubdate_path}/MedlineDate"))
            )
        ),
        "authors": "; ".join(filter(None, author_names)),
        "affiliations": "; ".join(
            citation_texts("Article/AuthorList/Author/AffiliationInfo/Affiliation")
        ),
        "publication_types": format_coded_terms(
            "Article/PublicationTypeList/PublicationType"
        ),
        "mesh_terms": format_coded_terms("MeshHeadingList/MeshHeading/DescriptorName"),
        "keywords": "; ".join(citation_texts("KeywordList/Keyword")),
        "chemical_list": format_coded_terms("ChemicalList/Chemical/NameOfSubstance"),
        "abstract": " ".join(citation_texts("Article/Abstract/AbstractText")),
        "country": first(citation_texts("MedlineJournalInfo/Country")),
        "other_id": "; ".join(
            other_id
            for other_id in citation_texts("OtherID")
            if not other_id.startswith("PMC")
        ),
        "doi": first(
            citation_texts("Article/ELocationID[@EIdType='doi']") + article_ids("doi")
        ),
        "nlm_unique_id": first(citation_texts("MedlineJournalInfo/NlmUniqueID")),
    }


def key(text: str | None) -> int | None:
    digits = (text or "").strip(WHITESPACE)
    return (
        int(digits)
        if re.fullmatch("[+-]?[0-9]+", digits) and -(2**31) <= int(digits) < 2**31
        else None
    )


def citation(record: Element) -> dict:
    flattened = flatten(record)
    renamed = {
        name: flattened[parser_name]
        for name, parser_name in zip(CITATION_COLUMNS, PARSER_COLUMNS)
    }
    return renamed | {"pmid": key(flattened["pmid"])}


def word_set(text: str | None) -> set[str]:
    return {word.lower() for word in re.findall("[A-Za-z0-9]+", text or "")}


def items(text: str | None) -> set[str]:
    return {item.strip(WHITESPACE) for item in (text or "").split(";")} - {""}


def load_model_weights(data_dir: str) -> dict[str, dict[str, dict[str, int]]]:
    weights = defaultdict(lambda: defaultdict(dict))
    for row in read_table_rows(data_dir, "model_weights"):
        weights[row["model_name"]][row["feature"]][row["token"]] = row["weight"]
    return weights


def score(row: dict, model: dict[str, dict[str, int]]) -> int:
    word_weights = (
        model[feature].get(word, 0)
        for feature in FEATURES
        for word in word_set(row.get(feature))
    )
    return sum(word_weights) + sum(model["bias"].values())


def relevant(data_dir: str, batch: list[dict]) -> list[dict]:
    model = load_model_weights(data_dir)["current"]
    return [{**row, "prediction": "Relevant"} for row in batch if score(row, model) > 0]


def merge_batch(data_dir: str, batch: list[dict]) -> list[dict]:
    batch_pmids = {row["pmid"] for row in batch} - {None}
    unchanged_rows = [
        {**row, "in_changes": False}
        for row in read_table_rows(data_dir, "stored_corpus")
        if row["pmid"] not in batch_pmids
    ]
    return unchanged_rows + [
        {**row, "in_changes": True} for row in relevant(data_dir, batch)
    ]


def searches(data_dir: str) -> dict[str, set[str]]:
    terms = defaultdict(set)
    for row in read_table_rows(data_dir, "search_terms"):
        terms[row["search_name"]] |= {(row["term"] or "").strip(WHITESPACE).lower()} - {
            ""
        }
    return terms


def find_matching_terms(row: dict, terms: Iterable[str]) -> set[str]:
    title = (row["title"] or "").lower()
    abstract = (row["abstract"] or "").lower()
    return {term for term in terms if term in title or term in abstract}


def matches(data_dir: str, search_name: str = "main") -> list[tuple[dict, Element]]:
    terms = searches(data_dir)[search_name]
    return [
        (row, record)
        for row, record in catalogue_records(data_dir)
        if find_matching_terms(flatten(record), terms)
    ]


def window_start(data_dir: str) -> date:
    last_run = max(
        run["as_of"]
        for run in read_table_rows(data_dir, "run_log")
        if run["run_status"] == "done"
    )
    return TODAY - timedelta(days=(TODAY - last_run).days + 1)


def in_window(day: date | None, start: date) -> bool:
    return day is not None and start <= day <= TODAY


def changed_matches(
    data_dir: str,
    search_name: str = "main",
    date_columns: Iterable[str] = ("entered_date", "modified_date"),
) -> list[tuple[dict, Element]]:
    start = window_start(data_dir)
    return [
        match
        for match in matches(data_dir, search_name)
        if any(in_window(match[0][column], start) for column in date_columns)
    ]


def expected_page_counts(download: dict) -> dict[int, int] | None:
    """Return the expected record count for each page of a download, or None if it cannot be determined."""
    root = parse_xml(download["response_xml"])
    page_size = download["page_size"]
    count = (
        first(texts(root, "Count"))
        if root is not None and root.tag == "eSearchResult"
        else ""
    )
    if not re.fullmatch("[0-9]+", count) or page_size <= 0:
        return None
    return {
        offset // page_size: min(page_size, int(count) - offset)
        for offset in range(0, int(count), page_size)
    }


def page_files(files: list[dict], download: dict, page: int) -> list[dict]:
    """Return a page's files with ``found`` set to the number of article and book records (None for invalid files)."""
    page_key = download["download_id"], f"results{page}.xml"
    matching_files = (
        file for file in files if (file["download_id"], file["file_name"]) == page_key
    )
    return [
        (
            {
                **file,
                "found": len(
                    find_in_valid_file(file, "PubmedArticle")
                    + find_in_valid_file(file, "PubmedBookArticle")
                ),
            }
            if file_status(file) == "good"
            else {**file, "found": None}
        )
        for file in matching_files
    ]


def find_complete_downloads(downloads: list[dict], files: list[dict]) -> list[dict]:
    complete = []
    for download in downloads:
        page_counts = expected_page_counts(download)
        fetch_times = [
            [
                file["fetched_at"]
                for file in page_files(files, download, page)
                if (file["found"] or 0) >= expected
            ]
            for page, expected in (page_counts or {}).items()
        ]
        if page_counts is not None and all(fetch_times):
            id_fields = {name: download[name] for name in ("download_id", "run_id")}
            completed_at = max(map(min, fetch_times), default=download["requested_at"])
            complete.append(
                {**id_fields, "pages": len(page_counts), "completed_at": completed_at}
            )
    return complete
