"""Tests for store snapshots and staged tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from litsieve.sources import files, scratch
from litsieve.sources.store import Store
from tests.support import values


def get_table_folder(df):
    return Path(files.strip_scheme(df.inputFiles()[0])).parent


def test_table_can_be_overwritten_with_result_derived_from_it(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("numbers", spark.range(2))
    store.publish("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
    assert values(store.read("numbers"), "id") == [(10,), (11,)]
    assert values(store.read("numbers", snapshot=store.snapshot(1)), "id") == [
        (0,),
        (1,),
    ]


def test_tables_and_state_commit_atomically_and_persist_across_snapshots(
    spark, tmp_path
):
    store = Store(spark, f"file://{tmp_path}")
    with store.draft("first") as draft:
        draft.append("numbers", spark.range(1))
        draft.replace("other", spark.range(5))
        draft.remember(run_date=date(2024, 7, 1))
        assert store.history() == []
    with store.draft("second") as draft:
        draft.append("numbers", spark.range(1, 2))
    assert values(store.read("numbers"), "id") == [(0,), (1,)]
    assert (store.read("other").count(), store.latest().run_date) == (
        5,
        date(2024, 7, 1),
    )


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="in the meantime"), store.draft(
        "slow"
    ) as draft:
        draft.replace("numbers", spark.range(1))
        store.publish("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_unused_folders_exclude_external_and_referenced_folders(spark, tmp_path):
    external_folder = get_table_folder(
        Store(spark, str(tmp_path / "other")).publish("numbers", spark.range(1))
    )
    store = Store(spark, str(tmp_path / "own")).adopt(
        str(external_folder), "id bigint", "numbers"
    )
    store.publish("carried", spark.range(1))
    for row_count in (2, 3):
        store.publish("numbers", spark.range(row_count))
    [superseded_folder] = store.unused_folders(keep=1)
    assert spark.read.parquet(superseded_folder).count() == 2
    assert store.unused_folders(keep=2) == []


def test_scope_cleans_up_only_tables_staged_inside_it(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scope():
        scoped_folder = get_table_folder(scratch.stage(spark.range(3)))
    assert not scoped_folder.exists()
    assert unscoped_df.count() == 3


def test_tables_are_staged_in_checkpoint_dir(spark):
    staged_folder = get_table_folder(scratch.stage(spark.range(1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staged_folder.parent == Path(files.strip_scheme(checkpoint_dir))


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=context), "output")
