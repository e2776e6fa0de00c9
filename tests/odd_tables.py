"""Small input tables consisting mostly of edge cases. All data is synthetic, and some is intentionally corrupt."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from xml.sax.saxutils import escape

from litsieve.schema import FEATURES, PARSER_NAMES
from tests.support import book_xml, deletion_xml, page_xml

WORDS = [
    *["gene", "Gene", "repair", "REPAIR", "cell", "tumour", "mouse", "p53"],
    *["x_y", "95%", "a\\b", ".*", "(+)", "<i>", "&"],
    *[
        "p < 0.05",
        "Éclat",
        "β-cell",
        "試料",
        "𝛼cell",
        "no\N{NO-BREAK SPACE}gene",
        "mouse\N{KELVIN SIGN}",
        "line\nbreak",
    ],
]
TOKENS = [
    "gene",
    "repair",
    "cell",
    "tumour",
    "mouse",
    "mousek",
    "p53",
    "clat",
    "i",
    "05",
    "d1",
    "d2",
    "c1",
    "ann",
    "",
]
NAMES = [
    "Ann Lee",
    "ann lee",
    "Bo Çelik",
    "Cy Ito",
    "Di Zhou",
    "Ed Ray",
    "Flo Ng",
    "𝛼 Group",
    "ｚ Group",
    "Gil Ó",
]
EDGE_CASE_KEYS = [
    " 7 ",
    "007",
    "+8",
    "-3",
    "\t9\n",
    "2147483647",
    "2147483648",
    "1.5",
    "x7",
    "",
    "٧",
    None,
]
KEYS = [*map(str, range(1, 26)), *EDGE_CASE_KEYS]
SUBJECTS = [
    "D1:Genes",
    "D1:Gene",
    "D2:Cells",
    "D3",
    "D4:",
    "D5:a:b",
    "D6:Ring",
    "D99:New",
    ":x",
]
VERDICTS = ["Relevant", "Other"] * 3 + ["relevant", "", None]
NON_PAGE_FILE_NAMES = [
    "results01.xml",
    "results0.XML",
    "old/results0.xml",
    "a.txt",
    "b.xml",
]
DOCTYPE = '<!DOCTYPE PubmedArticleSet SYSTEM "https://a.invalid/x">'
START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    keys = [*range(1, 40), None]
    stored_rows = [
        {**_random_citation(rng), "pmid": rng.choice(keys), "prediction": "Relevant"}
        for _ in range(45)
    ]
    return {
        "parsed_citations": _random_parsed_citations(rng, stored_rows),
        "stored_corpus": stored_rows
        + rng.sample(stored_rows, 6)
        + [{"prediction": "Relevant"}] * 2,
        "xml_files": [_random_file_row(rng, file_id) for file_id in range(90)],
        "downloads": [
            _random_download_row(rng, download_id) for download_id in range(1, 25)
        ],
        "source_catalogue": [
            _random_catalogue_row(rng, pmid) for pmid in rng.sample(range(1, 100), 80)
        ],
        "review_labels": [
            {"record_id": rng.randrange(130), "verdict": rng.choice(VERDICTS)}
            for _ in range(150)
        ],
        "run_log": _run_log(),
        "search_terms": _search_terms(),
        "model_weights": _random_model_weights(rng),
        "subject_tree": _subject_tree(),
        "classifier_files": classifier_files(),
    }


def classifier_files() -> list[dict]:
    idf = {
        "gene": 1.5,
        "cell": 2.0,
        "repair": 3.0,
        "0 05": 4.0,
        "gene gene": 5.0,
        "gene repair cell": 6.0,
    }
    stumps = [
        {
            "block": "text",
            "term": term,
            "threshold": 0.41,
            "below": {"leaf": -0.25},
            "above": {"leaf": 1.5},
        }
        for term in [*idf, "unlisted"]
    ]
    models = {
        "screening": (["title", "abstract"], "Relevant", "Other"),
        "triage": (["body"], "include", "exclude"),
    }
    files = []
    for name, (fields, positive, negative) in models.items():
        model = {
            "positive_label": positive,
            "negative_label": negative,
            "cutoff": 0.4,
            "intercept": 0.1,
        }
        model |= {
            "stop_words": ["mouse"],
            "blocks": {"text": {"fields": fields, "max_ngram": 3, "idf": idf}},
        }
        files.append(
            {"model_name": name, "file_text": json.dumps(model | {"trees": stumps})}
        )
    return files


def _random_text(rng: random.Random, max_words: int = 5) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(0, max_words)))


def _random_delimited_list(rng: random.Random, items: list[str]) -> str:
    return rng.choice(["; ", ";", " ;\t"]).join(
        rng.choices([*items, ""], k=rng.randint(0, 4))
    )


def _random_citation(rng: random.Random) -> dict:
    fields = {
        "pmc": rng.choice(
            ["", f"PMC{rng.randrange(600)}", f" pmc{rng.randrange(600)}"]
        ),
        "title": _random_text(rng),
        "medline_ta": rng.choice(["J Gene", "J Cell", " J Cell", " "]),
        "pubdate": rng.choice(
            ["2019", "2020", "2021", "2023", " 2020\n", "20201", "Spring", "٢٠٢٠"]
        ),
        "author": _random_delimited_list(rng, NAMES),
        "affiliation": "Unit; Ward 4",
        "publication_types": _random_delimited_list(rng, ["T1:Article", "T2:Letter"]),
        "mesh_terms": _random_delimited_list(rng, SUBJECTS),
        "keywords": _random_delimited_list(rng, ["Repair", "repair", "ÉCLAT", "a:b"]),
        "chemical_list": _random_delimited_list(
            rng, ["C1:salt (1:1)", "C2:water", "D1:Genes"]
        ),
        "abstract": _random_text(rng, 10),
        "country": rng.choice(["Mouse Land", "\t"]),
        "other_id": "",
        "doi": rng.choice(
            ["", " ", f"10.0000/A{rng.randrange(600)}", f"pmc{rng.randrange(600)}"]
        ),
        "nlm_unique_id": rng.choice(["0012", "12", "12 ", "A1", " "]),
    }
    return {name: rng.choice([text] * 8 + ["", None]) for name, text in fields.items()}


def _random_parsed_citations(rng: random.Random, stored_rows: list[dict]) -> list[dict]:
    citations = [{**_random_citation(rng), "pmid": rng.choice(KEYS)} for _ in range(90)]
    citations += rng.choices(citations, k=25) + [
        {**row, "pmid": str(row["pmid"])} for row in stored_rows[:5]
    ]
    return [
        {
            **{PARSER_NAMES.get(name, name): text for name, text in citation.items()},
            "record_id": record_id,
            "run_id": rng.choice([2, 3, 4, 5, 7, 11]),
            "parsed_at": START_TIME + timedelta(minutes=30 * rng.randrange(8)),
            "file_name": "results0.xml",
        }
        for record_id, citation in enumerate(citations)
    ]


def _random_markup(rng: random.Random, max_words: int = 4) -> str:
    templates = [
        "{}",
        "{} ",
        "\n {}",
        "<i>{}</i> ",
        "<i><sub>{}</sub></i>",
        '<b class="a>b">{}</b>',
        "{}<br/>",
    ]
    templates.append("<!-- <u> -->{}")
    fragments = [
        rng.choice(templates).format(escape(word))
        for word in rng.choices(WORDS, k=rng.randint(0, max_words))
    ]
    return "".join(fragments) + rng.choice(
        [""] * 40 + ["&#60;b&#x3E;", "<![CDATA[ <u>&lt; ]]>", "&#8201;", "&amp;lt;"]
    )


def _random_record_xml(rng: random.Random, pmid: object) -> str:
    def element(tag: str, *content: str, attributes: str = "") -> str:
        full_element = (
            f"<{tag}{attributes}>{rng.choice(['', ' ']).join(content)}</{tag}>"
        )
        return rng.choice([full_element] * 18 + ["", f"<{tag}{attributes}/>"])

    def repeat(make_element) -> str:
        return "\n".join(make_element() for _ in range(rng.randint(0, 3)))

    def mesh_element(tag: str) -> str:
        return element(
            tag, _random_markup(rng, 2), attributes=f' UI="D{rng.randrange(4)}"'
        )

    def id_element(tag: str, attribute: str) -> str:
        value = f" id{rng.randrange(99)}"
        id_type = rng.choice(["doi", "pmc", "pii"])
        return element(tag, value, attributes=f' {attribute}="{id_type}"')

    def author_element() -> str:
        tags = rng.sample(["LastName", "ForeName", "CollectiveName"], 2)
        names = [element(tag, rng.choice(NAMES)) for tag in tags]
        affiliations = repeat(
            lambda: element(
                "AffiliationInfo", element("Affiliation", _random_markup(rng, 2))
            )
        )
        return element("Author", *names[: rng.randint(1, 2)], affiliations)

    pub_date = (
        element("Year", "2020")
        if rng.random() < 0.5
        else element("MedlineDate", "Winter 19989-2000")
    )
    article = element(
        "Article",
        element("Journal", element("JournalIssue", element("PubDate", pub_date))),
        element("ArticleTitle", _random_markup(rng)),
        repeat(lambda: id_element("ELocationID", "EIdType")),
        element(
            "Abstract",
            repeat(
                lambda: element(
                    "AbstractText", _random_markup(rng), attributes=' Label="AIM"'
                )
            ),
        ),
        element("AuthorList", repeat(author_element)),
        element("GrantList", element("Grant", element("Country", "Elsewhere"))),
        element("PublicationTypeList", repeat(lambda: mesh_element("PublicationType"))),
    )
    citation = element(
        "MedlineCitation",
        (
            element("PMID", str(pmid), attributes=' Version="1"')
            if pmid is not None
            else ""
        ),
        article,
        element(
            "MedlineJournalInfo",
            *map(
                element, ["Country", "MedlineTA", "NlmUniqueID"], ["Mouse", "J", "0012"]
            ),
        ),
        element(
            "ChemicalList",
            repeat(lambda: element("Chemical", mesh_element("NameOfSubstance"))),
        ),
        element(
            "CommentsCorrectionsList",
            element("CommentsCorrections", element("PMID", "999")),
        ),
        element(
            "MeshHeadingList",
            repeat(
                lambda: element(
                    "MeshHeading",
                    mesh_element("DescriptorName"),
                    mesh_element("QualifierName"),
                )
            ),
        ),
        repeat(lambda: element("OtherID", rng.choice([" PMC5", "X-7", "pmc6"]))),
        element("OtherAbstract", element("AbstractText", "gene repair")),
        repeat(
            lambda: element(
                "KeywordList",
                repeat(lambda: element("Keyword", _random_markup(rng, 2))),
            )
        ),
    )
    ids, cited_ids = (
        element("ArticleIdList", repeat(lambda: id_element("ArticleId", "IdType")))
        for _ in range(2)
    )
    pubmed_data = element(
        "PubmedData", ids, element("ReferenceList", element("Reference", cited_ids))
    )
    return f"<PubmedArticle>{citation}{pubmed_data}</PubmedArticle>"


def _maybe_corrupt(rng: random.Random, text: str) -> str | None:
    truncated = text[: rng.randrange(len(text))]
    error_xml = "<eFetchResult><ERROR>Session expired</ERROR></eFetchResult>"
    malformed = [
        truncated,
        text + "junk",
        text + text,
        text.replace("</i>", "</b>", 1),
        text.replace("&amp;", "&", 1),
    ]
    return rng.choice(
        [text] * 30 + [*malformed, None, "", " \n", '{"error": "busy"}', error_xml]
    )


def _random_file_row(rng: random.Random, file_id: int) -> dict:
    elements = [
        _random_record_xml(rng, rng.choice(KEYS)) for _ in range(rng.randint(0, 3))
    ]
    deletions = [deletion_xml(*rng.sample(KEYS, 2)), "<DeleteCitation/>"]
    elements += rng.choice([[], [], elements[:1], [book_xml(5)], deletions])
    text = page_xml(*elements).replace("?>", "?>" + rng.choice(["", DOCTYPE]))
    file_names = ["results0.xml", "results1.xml"] * 9 + NON_PAGE_FILE_NAMES
    return {
        "file_id": file_id,
        "download_id": rng.randrange(25),
        "run_id": 2,
        "file_name": rng.choice(file_names),
        "fetched_at": START_TIME + timedelta(hours=rng.randrange(999)),
        "file_text": _maybe_corrupt(rng, text),
    }


def _random_download_row(rng: random.Random, download_id: int) -> dict:
    counts = [
        f"<Count>{text}</Count>"
        for text in ["0", "1", "2", "3", " 04\n", "5", "-1", "many"]
    ]
    count = rng.choice([*counts, ""])
    response = (
        f"<eSearchResult><TermSet><Count>99</Count></TermSet>{count}</eSearchResult>"
    )
    return {
        "download_id": download_id,
        "run_id": rng.choice([2, 3]),
        "requested_at": START_TIME,
        "page_size": rng.choice([1, 2, 2, 2, 3, 3, 0, -1]),
        "response_xml": _maybe_corrupt(rng, response),
    }


def _random_catalogue_row(rng: random.Random, pmid: int) -> dict:
    boundaries = [date(2024, 7, 1), *(run["as_of"] for run in _run_log())]
    dates = [
        date(1950, 1, 1),
        *(
            boundary + timedelta(days=offset)
            for boundary in boundaries
            for offset in (-2, -1, 0, 1)
        ),
    ]
    record = rng.choice(
        [_random_record_xml(rng, pmid)] * 12
        + [_random_record_xml(rng, rng.choice(KEYS)), book_xml(pmid)]
    )
    return {
        "pmid": pmid,
        "entered_date": rng.choice(dates),
        "modified_date": rng.choice([None, rng.choice(dates)]),
        "record_xml": _maybe_corrupt(
            rng, rng.choice([""] * 9 + ['<?xml version="1.0"?>\n']) + record
        ),
    }


def _run_log() -> list[dict]:
    runs = [
        (1, date(2024, 1, 6), "update", "failed"),
        (2, date(2024, 1, 13), "update", "done"),
        (3, date(2024, 2, 4), "update", "failed"),
        (4, date(2024, 3, 31), "update", "done"),
        (5, date(2024, 4, 1), "update", "done"),
        (6, date(2024, 5, 1), "update", "stopped"),
        (7, date(2024, 4, 20), "update", "failed"),
        (8, date(2024, 5, 9), "update", "failed"),
        (9, date(2024, 5, 20), "update", "done"),
        (10, date(2024, 6, 24), "update", "failed"),
    ]
    return [
        dict(zip(("run_id", "as_of", "run_kind", "run_status"), run)) for run in runs
    ]


def _search_terms() -> list[dict]:
    searches = {
        "main": ["gene", " GENE\t", "éCLAT", "p < 0.05", "", None],
        "wider": ["gene", "Β-CELL", "tumour", "repair mouse"],
        "signs": [
            "x_y",
            "95%",
            "a\\b",
            ".*",
            "(+)",
            "<i>",
            " & ",
            "試",
            "𝛼c",
            "line\nbreak",
            "no gene",
        ],
        "unused": ["qqzz"],
        "draft": [" ", None],
    }
    return [
        {"search_name": name, "term": term}
        for name, terms in searches.items()
        for term in terms
    ]


def _random_model_weights(rng: random.Random) -> list[dict]:
    weights = [
        (model, feature, token, rng.randint(-4, 4))
        for model in ("current", "candidate", "odd/name: 100% [new]")
        for feature in FEATURES
        for token in rng.sample(TOKENS, 9)
    ]
    weights += [
        ("current", "bias", "", -1),
        ("current", "bias", "second", 2),
        ("rejects all", "bias", "", -1),
    ]
    return [
        dict(zip(("model_name", "feature", "token", "weight"), weight))
        for weight in weights
    ]


def _subject_tree() -> list[dict]:
    diamond = [("D1", None), ("D2", "D1"), ("D3", "D1"), ("D4", "D2"), ("D4", "D3")]
    cycles = [
        ("D5", "D6"),
        ("D6", "D7"),
        ("D7", "D5"),
        ("D7", "D4"),
        ("D8", "D8"),
        ("D9", "unlisted"),
        ("D9", None),
    ]
    return [
        {"subject_id": child, "subject_name": child, "parent_id": parent}
        for child, parent in diamond + cycles
    ]
