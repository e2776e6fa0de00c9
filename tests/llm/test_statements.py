import duckdb
import pyarrow as pa
import pytest

from litsieve.llm import queries, statements
from litsieve.llm.tables import SCHEMAS
from litsieve.sources.tables import table_path
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warc_round_trip, statements.WARC_RECORDS_SQL),
        (queries.minhash_dedup, statements.TEXT_COMPONENTS_SQL),
        (queries.embedding_dedup, statements.VECTOR_COMPONENTS_SQL),
    ],
    ids=["warc records", "text components", "vector components"],
)
def test_query_matches_duckdb_reference_sql(spark, shared_dir, query, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(shared_dir, name)}'"
            )
        expected = pa.table(connection.sql(statement)).to_pylist()
    assert_same_rows(query(spark, shared_dir), expected)
