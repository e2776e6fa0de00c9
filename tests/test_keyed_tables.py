"""Tests that keyed table updates scale with batch size and keep the table readable as plain Parquet."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from litsieve import plans
from litsieve.operators.merge import KeySet
from litsieve.schema import CORPUS_SCHEMA
from litsieve.sources import files, keyed
from litsieve.sources.store import MAIN, Store
from tests.support import (
    make_arrow_table,
    article,
    deliveries,
    page_xml,
    make_title_classifier,
    write_files,
)


def update(spark, tmp_path, batch_name: str, rows: list[tuple]) -> Store:
    batch_dir = tmp_path / batch_name
    if not batch_dir.exists():
        write_files(batch_dir, {"a.xml": page_xml(*(article(*row) for row in rows))})
    return plans.update_corpus(
        spark,
        str(batch_dir),
        make_title_classifier(),
        str(tmp_path / "corpus"),
        str(tmp_path / "changes"),
    )


def read_with_external_readers(spark, path) -> list[tuple]:
    """Read a table directly with Spark and PyArrow, bypassing the store, and assert that the rows match."""
    rows = sorted(
        map(tuple, spark.read.parquet(str(path)).select("pmid", "title").collect())
    )
    assert rows == sorted(
        zip(*pq.read_table(path, columns=["pmid", "title"]).to_pydict().values())
    )
    return rows


@pytest.mark.parametrize(
    "key_type, partitions", [("bigint", None), ("int", None), ("bigint", ["country"])]
)
def test_updates_externally_written_table_in_place(
    spark, tmp_path, key_type, partitions
):
    rows = [
        {"pmid": pmid, "title": "keep old", "country": "Chad"} for pmid in (1, 2, 9)
    ]
    pq.write_to_dataset(
        make_arrow_table(rows, CORPUS_SCHEMA.replace("bigint", key_type)),
        tmp_path / "corpus",
        partitions,
    )
    update(spark, tmp_path, "first", [(2, "keep new")])
    store = update(spark, tmp_path, "second", [(1, "drop"), (3, "keep new")])
    assert read_with_external_readers(spark, tmp_path / "corpus") == [
        (2, "keep new"),
        (3, "keep new"),
        (9, "keep old"),
    ]
    assert read_with_external_readers(spark, tmp_path / "changes") == [(3, "keep new")]
    assert store.read().filter("country = 'Chad'").count() == 1
    assert sorted(
        row.pmid for row in store.read(snapshot=store.snapshot(1)).collect()
    ) == [1, 2, 9]


def test_update_interrupted_during_publish_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    pq.write_to_dataset(
        make_arrow_table([{"pmid": 1, "title": "keep old"}], CORPUS_SCHEMA),
        tmp_path / "corpus",
    )
    original_move = files.move

    def move_then_fail(source, target):
        original_move(source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_then_fail)
        update(spark, tmp_path, "batch", [(1, "keep new")])
    assert len(update(spark, tmp_path, "batch", []).history()) == 1
    assert (
        read_with_external_readers(spark, tmp_path / "corpus")
        == read_with_external_readers(spark, tmp_path / "changes")
        == [(1, "keep new")]
    )


@pytest.mark.parametrize(
    "is_parsed", [False, True], ids=["from XML", "from deliveries"]
)
def test_small_batch_does_not_read_or_rewrite_unaffected_key_ranges(
    spark, tmp_path, monkeypatch, is_parsed
):
    monkeypatch.setattr(keyed, "FILE_BYTES", 6_000)
    pmids = random.Random(1).sample(range(3000), 3000)
    xml_dir = write_files(
        tmp_path / "xml",
        {"a.xml": page_xml(*(article(pmid, "keep old") for pmid in pmids))},
    )
    store = plans.build_corpus(
        spark, xml_dir, make_title_classifier(), str(tmp_path / "corpus")
    )
    unaffected_files = {
        path: path.read_bytes() for path in tmp_path.glob("corpus/by-pmid_[1-9]*")
    }
    assert len(unaffected_files) > 4

    for path in unaffected_files:
        path.write_bytes(b"not to be opened")
    batch = [(1, "drop"), (2, "keep new"), (2_000_000_000, "keep new")]
    if is_parsed:
        plans.catch_up(
            store,
            deliveries(spark, [(1, *row) for row in batch]),
            make_title_classifier(),
        )
    else:
        update(spark, tmp_path, "batch", batch)
    for path, content in unaffected_files.items():
        assert path.exists()
        path.write_bytes(content)
    unchanged_rows = [(pmid, "keep old") for pmid in range(3, 3000)]
    assert read_with_external_readers(spark, tmp_path / "corpus") == [
        (0, "keep old"),
        (2, "keep new"),
        *unchanged_rows,
        (2_000_000_000, "keep new"),
    ]


def test_highly_compressible_text_does_not_create_oversized_range_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FILE_BYTES", 100_000)
    df = spark.range(4000).selectExpr(
        "id AS pmid", "sha(string(id)) AS title", "repeat('same ', 100) AS abstract"
    )
    with Store(spark, str(tmp_path)).draft("batch") as draft:
        keyed.KeyedTable(draft, MAIN, "pmid", df.schema).append(df)
    assert read_with_external_readers(spark, tmp_path) == sorted(
        map(tuple, df.select("pmid", "title").collect())
    )
    assert (
        max(pq.read_table(path).nbytes for path in tmp_path.glob("*.parquet"))
        <= 1.5 * keyed.FILE_BYTES
    )


def test_files_scanned_and_log_entry_size_stay_bounded_over_fifty_batches(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    rng = random.Random(1)
    expected = {}
    input_file_counts = []
    for batch_id in range(50):
        keys = rng.sample(range(400), 3)
        expected |= dict.fromkeys(keys, batch_id)
        batch_df = spark.createDataFrame(
            pa.table({"pmid": keys, "title": [batch_id] * 3})
        ).coalesce(1)
        with store.draft("batch") as draft:
            table, key_set = keyed.KeyedTable(
                draft, MAIN, "pmid", batch_df.schema
            ), KeySet(batch_df)
            input_file_counts.append(len(table.near(batch_df).inputFiles()))
            table.revise(key_set, key_set.others, batch_df)
    assert read_with_external_readers(spark, tmp_path) == sorted(expected.items())
    assert max(input_file_counts) <= 2 * keyed.MAX_WRITES
    log_entry_sizes = [path.stat().st_size for path in sorted(tmp_path.glob("_log/*"))]
    assert max(log_entry_sizes[25:]) <= 1.5 * max(log_entry_sizes[:15])
