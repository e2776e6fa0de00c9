"""Tests for running jobs through the CLI."""

import pytest
from pyspark import cloudpickle

from litsieve.cli import main
from litsieve.sources.store import Store
from tests import brute_force as brute
from tests.support import (
    article,
    assert_same_rows,
    page_xml,
    make_title_classifier,
    collect_titles,
    write_files,
)


def run_cli(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_build_and_update_with_model_file(spark, tmp_path, capsys):
    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(make_title_classifier()))
    common_opts = {"corpus": tmp_path / "corpus", "model": tmp_path / "model.pkl"}
    run_cli(
        "build",
        xml=write_files(tmp_path / "first", {"a.xml": page_xml(article(1, "keep"))}),
        parallelism=2,
        **common_opts,
    )
    run_cli(
        "update",
        xml=write_files(
            tmp_path / "second", {"a.xml": page_xml(article(1), article(2, "keep"))}
        ),
        **common_opts,
    )
    assert collect_titles(Store(spark, str(tmp_path / "corpus")).read()) == [
        (2, "keep")
    ]
    assert "snapshot 2 (update)" in capsys.readouterr().out


def test_setup_refresh_and_backfill_from_mirror(spark, odd_dir, tmp_path):
    common_opts = {
        "corpus": tmp_path / "corpus",
        "downloads": tmp_path / "downloads",
        "catalogue": f"{odd_dir}/source_catalogue.parquet",
        "model": f"{odd_dir}/model_weights.parquet",
        "model_name": "current",
    }
    run_cli("setup", term="gene", today="2025-01-01", **common_opts)
    with pytest.raises(SystemExit, match="at least one day later"):
        run_cli("refresh", term="gene", today="2025-01-01", **common_opts)
    run_cli("refresh", term="gene", today="2025-01-02", **common_opts)

    records = [brute.citation(record) for _, record in brute.catalogue_records(odd_dir)]
    expected = brute.relevant(
        odd_dir, [row for row in records if brute.find_matching_terms(row, ["gene"])]
    )
    store = Store(spark, str(tmp_path / "corpus"))
    assert_same_rows(store.read(), expected)

    run_cli("backfill", term="mouse", old_term="gene", **common_opts)
    assert store.read().count() > len(expected)


def test_unknown_model_name_exits_instead_of_emptying_corpus(spark, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="has no model"):
        run_cli(
            "update",
            xml=tmp_path,
            corpus=tmp_path,
            model=f"{odd_dir}/model_weights.parquet",
            model_name="curent",
        )


def test_query_writes_result_as_parquet(spark, odd_dir, tmp_path):
    run_cli("query", name="key_intersect", data=odd_dir, output=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).columns == ["pmid"]


def test_download_build_and_refresh_share_run_date_and_label(
    spark, odd_dir, tmp_path, capsys
):
    common_opts = {
        "corpus": tmp_path / "corpus",
        "state": tmp_path / "state",
        "parallelism": 2,
    }
    search_opts = {
        "term": "gene",
        "downloads": tmp_path / "downloads",
        "catalogue": f"{odd_dir}/source_catalogue.parquet",
    }
    model_opts = {
        "model": f"{odd_dir}/model_weights.parquet",
        "model_name": "current",
        "label": "Other",
    }
    run_cli("download", today="2024-05-01", **common_opts, **search_opts)
    run_cli("build", xml=capsys.readouterr().out.strip(), **common_opts, **model_opts)
    run_cli("refresh", today="2024-07-01", **common_opts, **search_opts, **model_opts)
    assert "run date 2024-07-01" in capsys.readouterr().out
    assert {
        row.prediction for row in spark.read.parquet(str(tmp_path / "corpus")).collect()
    } == {"Other"}
