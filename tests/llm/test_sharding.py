import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from litsieve.llm import queries, sharding
from litsieve.llm.sharding import SlotMap
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tests.support import read_table_rows, values


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(row_counts)
        for position in range(row_counts[shard])
    ]


def test_shards_are_balanced_by_bytes_on_shared_dataset(spark, shared_dir):
    rows_by_id = collect_by_id(queries.balanced_shards(spark, shared_dir))
    shard_bytes = Counter()
    for doc in read_table_rows(shared_dir, "documents"):
        row, content = rows_by_id[doc["doc_id"]], doc["text"].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        assert (row.law, row.grown_shard) == ("bytes", None)
        shard_bytes[row.shard] += row.size
    assert sorted(shard_bytes) == list(range(16))
    assert max(shard_bytes.values()) < 1.01 * min(shard_bytes.values())
    assert_contiguous_positions([(row.shard, row.slot) for row in rows_by_id.values()])


def test_adding_shard_creates_new_version_with_minimal_data_movement(spark, tmp_path):
    records = spark.range(20_000).selectExpr("id", "1 + id % 97 AS size")
    map_dir = str(tmp_path / "maps")
    initial_map, rerun_map, expanded_map = (
        sharding.rebalance_shards(records, "id", col("size"), num_shards, map_dir)
        for num_shards in (16, 16, 17)
    )
    assert rerun_map == initial_map == SlotMap.load(spark, map_dir, initial_map.version)
    assert (SlotMap.load(spark, map_dir), expanded_map.version) == (
        expanded_map,
        initial_map.version + 1,
    )
    moved_df = sharding.find_moved_records(records, "id", initial_map, expanded_map)
    moved_bytes, total_bytes = (
        df.agg(F.sum("size")).first()[0] for df in (moved_df, records)
    )
    assert moved_bytes / total_bytes == pytest.approx(1 / 17, rel=0.1)
    with pytest.raises(FileExistsError):
        initial_map.save(spark, map_dir)

    sharding.write_shards(records, "id", expanded_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.filter(col("shard") == expanded_map.shard("id")).count() == 20_000


def test_scaling_down_reassigns_all_slots_and_isolates_skewed_slot():
    slot_bytes = np.random.default_rng(1).integers(1, 100, 4096)
    slot_bytes[15] = slot_bytes.sum()
    shard_bytes = np.sort(
        np.bincount(SlotMap.first(16).rebalanced(slot_bytes, 5).owners, slot_bytes)
    )
    assert (
        len(shard_bytes) == 5
        and shard_bytes[4] == slot_bytes[15]
        and shard_bytes[3] < 1.01 * shard_bytes[0]
    )


def test_null_and_duplicate_keys_get_unique_positions(spark, tmp_path):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS, ids=[None, None, 1, 1, 1, 2, 3, 4]
    ).withColumn("shard", lit("replaced"))
    slot_map = sharding.rebalance_shards(
        docs, "doc_id", octet_length("text"), 3, str(tmp_path)
    )
    shard_positions = values(
        sharding.with_shard_positions(docs, "doc_id", slot_map), "shard", "position"
    )
    assert len(shard_positions) == len(EDGE_CASE_TEXTS)
    assert_contiguous_positions(shard_positions)
