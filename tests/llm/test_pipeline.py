import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from litsieve.llm import queries
from litsieve.llm.tables import SCHEMAS, read_table
from litsieve.sources import scratch
from litsieve.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tests.support import read_table_rows

QUERIES = [
    queries.benchmark_contamination,
    queries.warc_round_trip,
    queries.minhash_dedup,
    queries.embedding_dedup,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.balanced_shards,
    queries.byte_bpe_round_trip,
    queries.url_verdicts,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_pipeline_retains_only_clean_documents_with_high_recall(spark, shared_dir):
    output_rows = collect_by_id(corpus_pipeline.run(spark, shared_dir))
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(shared_dir, "documents")
    }
    items = [row["text"] for row in read_table_rows(shared_dir, "benchmark")]
    is_clean = {
        row["doc_id"]: row["quality"] and not row["toxic"]
        for row in read_table_rows(shared_dir, "labels")
    }
    assert all(
        is_clean.get(doc_id, True) and len(row.ids) == row.n_tokens > 0
        for doc_id, row in output_rows.items()
    )
    assert len({texts[doc_id] for doc_id in output_rows}) == len(output_rows)
    assert not any(item in texts[doc_id] for doc_id in output_rows for item in items)
    assert len(output_rows.keys() & is_clean) > 0.75 * sum(is_clean.values())


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, shared_dir, name, function
):
    clean_labels = read_table(spark, shared_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_text = (
        read_table(spark, shared_dir, "documents")
        .join(clean_labels, "doc_id")
        .orderBy("doc_id")
        .first()
        .text
    )
    docs = make_documents_df(
        spark,
        [clean_text, clean_text, clean_text, *EDGE_CASE_TEXTS],
        ids=[None, 50, 50, *range(20)],
    )
    docs = docs.withColumns(
        {
            column: lit(None).cast("string")
            for column in ("score", "toxic", "kept", "ids", "a.b")
        }
    )
    result = scratch.stage(function(spark, docs, shared_dir))
    ids = [row.doc_id for row in result.collect()]
    assert (ids.count(None), ids.count(50)) == (
        1,
        1 if name == "near_duplicates" else 2,
    )
    assert [blank_doc_id in ids for blank_doc_id in range(3)] == [name != "quality"] * 3
    assert result.columns == docs.columns or name == "byte_bpe"
