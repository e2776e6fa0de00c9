"""Helpers for building small test inputs and comparing results. All citations are synthetic."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from litsieve.queries import sql
from litsieve.schema import CITATION_SCHEMA, CORPUS_SCHEMA, OTHER, RELEVANT
from litsieve.sources.store import MAIN, Store
from litsieve.sources.tables import SCHEMAS, table_path

DELIVERY_SCHEMA = f"record_id bigint, run_id bigint, {CITATION_SCHEMA}"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema. Missing columns default to null."""
    columns = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    )


def make_dataframe(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def select(data_dir: str, statement: str) -> list[dict]:
    """Run a SELECT that may reference the library's shared CTEs."""
    return run_sql(data_dir, sql.with_shared_ctes(statement)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert rows are equal as multisets, with the same column order and a relative float tolerance of 1e-9."""
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
            expected,
        )
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: Iterable) -> list:
    return [
        (value is not None, value.timestamp() if isinstance(value, datetime) else value)
        for value in row
    ]


def article(
    pmid: object,
    title: str = "",
    abstract: str = "",
    in_article: str = "",
    in_citation: str = "",
) -> str:
    return (
        f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><Article><ArticleTitle>{title}</ArticleTitle>"
        f"<Abstract><AbstractText>{abstract}</AbstractText></Abstract>{in_article}</Article>{in_citation}"
        "</MedlineCitation></PubmedArticle>"
    )


def book_xml(pmid: object) -> str:
    return f"<PubmedBookArticle><BookDocument><PMID>{pmid}</PMID></BookDocument></PubmedBookArticle>"


def deletion_xml(*pmids: object) -> str:
    return (
        "<DeleteCitation>"
        + "".join(f'<PMID Version="1">{pmid}</PMID>' for pmid in pmids)
        + "</DeleteCitation>"
    )


def page_xml(*elements: str) -> str:
    lines = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        "<PubmedArticleSet>",
        *elements,
        "</PubmedArticleSet>",
    ]
    return "\n".join(lines) + "\n"


def write_files(folder: Path, contents_by_name: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_name.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def make_title_classifier(fail_on: str | None = None):
    """Build a stub classifier that labels titles starting with "keep" as relevant and raises on the `fail_on` title."""

    class TitleModel:
        def predict(self, features: pd.DataFrame) -> list[str]:
            if fail_on in set(features["title"]):
                raise RuntimeError("the model broke")
            return [
                RELEVANT if title.startswith("keep") else OTHER
                for title in features["title"]
            ]

    return TitleModel()


def corpus_store(
    spark: SparkSession, path: Path, rows: Iterable[tuple[int | None, str]], **state
) -> Store:
    """Create a store whose main table contains the given (pmid, title) rows."""
    store = Store(spark, str(path))
    corpus_rows = [
        {"pmid": pmid, "title": title, "prediction": RELEVANT} for pmid, title in rows
    ]
    with store.draft("test") as draft:
        draft.replace(
            MAIN, make_dataframe(spark, corpus_rows, CORPUS_SCHEMA).coalesce(1)
        )
        draft.remember(**state)
    return store


def deliveries(
    spark: SparkSession, rows: Iterable[tuple[int, int | None, str]]
) -> DataFrame:
    """Build a deliveries DataFrame from (run_id, pmid, title) tuples, assigning record IDs in input order."""
    records = (
        {"record_id": record_id, "run_id": run_id, "pmid": pmid, "title": title}
        for record_id, (run_id, pmid, title) in enumerate(rows)
    )
    return make_dataframe(spark, records, DELIVERY_SCHEMA)


def collect_titles(corpus_df: DataFrame) -> list[tuple]:
    return values(corpus_df, "pmid", "title")
