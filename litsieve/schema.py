"""Column names, labels and table schemas shared by all jobs."""

# Citation text columns in storage order. They follow the key column, pmid.
TEXT_COLUMNS = (
    "pmc",
    "title",
    "medline_ta",
    "pubdate",
    "author",
    "affiliation",
    "publication_types",
    "mesh_terms",
    "keywords",
    "chemical_list",
    "abstract",
    "country",
    "other_id",
    "doi",
    "nlm_unique_id",
)
CITATION_COLUMNS = ("pmid", *TEXT_COLUMNS)
CORPUS_COLUMNS = (*CITATION_COLUMNS, "prediction")

# Maps stored column names to parser output names where they differ.
PARSER_NAMES = {"author": "authors", "affiliation": "affiliations"}
PARSER_COLUMNS = tuple(PARSER_NAMES.get(name, name) for name in CITATION_COLUMNS)

# Feature columns, in the order they are passed to a classifier.
FEATURES = (
    "abstract",
    "title",
    "medline_ta",
    "keywords",
    "publication_types",
    "chemical_list",
    "country",
    "author",
    "mesh_terms",
)

# Citations labelled RELEVANT are included in the corpus. The built-in models label the rest OTHER.
RELEVANT = "Relevant"
OTHER = "Other"

# XML tags for a page's root element and for each citation record.
PAGE_TAG = "PubmedArticleSet"
RECORD_TAG = "PubmedArticle"


def string_columns_ddl(column_names: tuple[str, ...]) -> str:
    """Return a DDL fragment that declares the given columns as strings."""
    return ", ".join(f"{name} string" for name in column_names)


CITATION_SCHEMA = f"pmid bigint, {string_columns_ddl(TEXT_COLUMNS)}"
CORPUS_SCHEMA = f"{CITATION_SCHEMA}, prediction string"

# Adds the ID of the run that delivered each row. A corpus written without run_id reads it as null.
CORPUS_WITH_RUN_ID_SCHEMA = f"{CORPUS_SCHEMA}, run_id bigint"
