"""Tests for building and updating the corpus from XML, including failures and retries."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from litsieve import plans
from litsieve.models.words import WordModels
from litsieve.operators import merge
from litsieve.operators.batches import BadPagesError
from litsieve.operators.classify import select_relevant
from litsieve.plans.recipe import RecipeError
from litsieve.schema import CORPUS_COLUMNS, CORPUS_SCHEMA
from litsieve.sources.store import (
    CHANGES,
    MAIN,
    QUARANTINE,
    Draft,
    MissingTableError,
    Store,
)
from litsieve.sources.tables import SCHEMAS
from tests.support import (
    article,
    corpus_store,
    deliveries,
    make_dataframe,
    page_xml,
    make_title_classifier,
    collect_titles,
    values,
    write_files,
)

STORED_ROWS = [
    (1, "keep a"),
    (2, "keep a"),
    (3, "keep a"),
    (6, "keep a"),
    (7, "keep a"),
    (8, "keep a"),
    (None, "keep a"),
]
BATCH_ROWS = [
    (2, "keep b"),
    (3, "drop b"),
    (4, "keep b"),
    (5, "drop b"),
    (6, "keep a"),
    (7, "keep b"),
    (7, "keep c"),
    (8, "keep b"),
    (8, "drop c"),
    (None, "keep b"),
]
ADDED_ROWS = [
    (None, "keep b"),
    (2, "keep b"),
    (4, "keep b"),
    (6, "keep a"),
    (7, "keep b"),
    (7, "keep c"),
    (8, "keep b"),
]
MERGED_ROWS = [(None, "keep a"), ADDED_ROWS[0], (1, "keep a"), *ADDED_ROWS[1:]]


def write_xml_folder(path, rows, **other_files):
    return write_files(
        path,
        {
            "results0.xml": page_xml(*(article(pmid, title) for pmid, title in rows)),
            **other_files,
        },
    )


def test_build_overwrites_existing_table(spark, tmp_path):
    store = corpus_store(spark, tmp_path / "corpus", STORED_ROWS)
    plans.build_corpus(
        spark,
        write_xml_folder(tmp_path / "xml", BATCH_ROWS),
        make_title_classifier(),
        store.path,
        parallelism=3,
    )
    output_df = spark.read.parquet(*store.latest().folders[MAIN])
    assert output_df.columns == list(CORPUS_COLUMNS)
    assert collect_titles(output_df) == ADDED_ROWS


def test_empty_folder_builds_empty_table(spark, tmp_path):
    store = plans.build_corpus(
        spark,
        write_files(tmp_path / "xml", {}),
        make_title_classifier(),
        str(tmp_path / "corpus"),
    )
    output_df = spark.read.parquet(*store.latest().folders[MAIN])
    assert (output_df.columns, output_df.count()) == (list(CORPUS_COLUMNS), 0)


def test_bad_pages_are_quarantined_or_fail_the_job(spark, tmp_path):
    # The page is intentionally truncated after a complete record.
    bad_files = {
        "cut.xml": page_xml(article(9, "keep"))[:-8],
        "nothing.xml": "",
        "error.xml": "<ERROR/>",
        "notes.txt": "",
    }
    folder = write_xml_folder(tmp_path / "xml", [(1, "keep")], **bad_files)
    corpus_path = str(tmp_path / "corpus")

    with pytest.raises(BadPagesError):
        plans.build_corpus(
            spark, folder, make_title_classifier(), corpus_path, fail_on_bad_pages=True
        )
    assert Store(spark, corpus_path).history() == []

    store = plans.build_corpus(spark, folder, make_title_classifier(), corpus_path)
    assert collect_titles(store.read()) == [(1, "keep")]
    quarantined = dict(values(store.read(QUARANTINE), "file_name", "file_status"))
    assert quarantined == {
        "cut.xml": "malformed",
        "error.xml": "wrong_root",
        "nothing.xml": "empty",
    }


def test_update_inserts_replaces_and_deletes_rows(spark, tmp_path):
    store = corpus_store(spark, tmp_path / "corpus", STORED_ROWS)
    changes_path = tmp_path / "changes"
    plans.update_corpus(
        spark,
        write_xml_folder(tmp_path / "first", BATCH_ROWS),
        make_title_classifier(),
        store.path,
        str(changes_path),
    )
    assert collect_titles(store.read()) == MERGED_ROWS
    [changes_folder] = store.latest().folders[CHANGES]
    assert Path(changes_folder) == changes_path
    assert spark.read.parquet(changes_folder).columns == list(CORPUS_COLUMNS)
    assert collect_titles(store.read(CHANGES)) == ADDED_ROWS

    plans.update_corpus(
        spark,
        write_xml_folder(tmp_path / "second", [(7, "drop")]),
        make_title_classifier(),
        store.path,
    )
    assert collect_titles(store.read()) == [row for row in MERGED_ROWS if row[0] != 7]
    assert collect_titles(store.read(CHANGES)) == []


def test_update_is_atomic_and_retries_are_idempotent(spark, tmp_path, monkeypatch):
    store = corpus_store(spark, tmp_path / "corpus", STORED_ROWS)
    initial_snapshot = store.latest()
    folder = write_xml_folder(tmp_path / "xml", BATCH_ROWS)
    original_exchange = Draft.exchange

    def fail_after_main_exchange(draft, name, *files):
        original_exchange(draft, name, *files)
        if name == MAIN:
            raise InterruptedError

    with pytest.raises(Exception, match="the model broke"):
        plans.update_corpus(
            spark, folder, make_title_classifier(fail_on="drop c"), store.path
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "exchange", fail_after_main_exchange)
        plans.update_corpus(spark, folder, make_title_classifier(), store.path)
    assert store.latest() == initial_snapshot
    assert store.read().count() == len(STORED_ROWS)

    for _ in range(2):
        plans.update_corpus(spark, folder, make_title_classifier(), store.path)
        assert collect_titles(store.read()) == MERGED_ROWS


def test_replay_with_new_batch_id_duplicates_only_null_key_rows(spark, tmp_path):
    store = corpus_store(spark, tmp_path / "corpus", STORED_ROWS)
    folder = write_xml_folder(tmp_path / "xml", BATCH_ROWS)
    for batch_id in ("first", "second"):
        plans.update_corpus(
            spark, folder, make_title_classifier(), store.path, batch_id=batch_id
        )
    assert collect_titles(store.read()) == [
        MERGED_ROWS[0],
        ADDED_ROWS[0],
        *MERGED_ROWS[1:],
    ]


@pytest.mark.parametrize(
    "recipe", [plans.Recipe(key="paper"), plans.Recipe(features=["title", "paper"])]
)
def test_missing_key_or_feature_column_fails_before_writing(spark, tmp_path, recipe):
    for job in (plans.build_corpus, plans.update_corpus):
        with pytest.raises(RecipeError, match="lack paper"):
            job(
                spark,
                write_xml_folder(tmp_path / "xml", BATCH_ROWS),
                make_title_classifier(),
                str(tmp_path / "corpus"),
                recipe=recipe,
            )
    assert not (tmp_path / "corpus").exists()


def test_build_supports_numeric_predictions(spark, tmp_path):
    model = type(
        "Model",
        (),
        {
            "predict": staticmethod(
                lambda batch: (batch.sum(axis=1) == "keep c").astype(int)
            )
        },
    )()
    folder = write_xml_folder(tmp_path / "xml", BATCH_ROWS)
    recipe = plans.Recipe(features=["title"], label="1")
    store = plans.build_corpus(
        spark, folder, model, str(tmp_path / "corpus"), recipe=recipe
    )
    assert collect_titles(store.read()) == [(7, "keep c")]


def test_update_requires_existing_corpus(spark, tmp_path):
    with pytest.raises(MissingTableError):
        plans.update_corpus(
            spark,
            write_xml_folder(tmp_path / "xml", BATCH_ROWS),
            make_title_classifier(),
            str(tmp_path / "corpus"),
        )


def test_adopts_parquet_table_with_32_bit_keys_without_modifying_source(
    spark, tmp_path
):
    source_path = str(tmp_path / "plain")
    make_dataframe(
        spark, [{"pmid": 3, "title": "keep"}], CORPUS_SCHEMA.replace("bigint", "int")
    ).write.parquet(source_path)
    store = Store(spark, str(tmp_path / "corpus")).adopt(source_path, CORPUS_SCHEMA)
    plans.update_corpus(
        spark,
        write_xml_folder(tmp_path / "xml", BATCH_ROWS),
        make_title_classifier(),
        store.path,
    )
    assert collect_titles(store.read()) == ADDED_ROWS
    assert collect_titles(spark.read.parquet(source_path)) == [(3, "keep")]


def test_builds_independently_readable_corpus_per_model(spark, tmp_path):
    weights = [
        {"model_name": name, "feature": "title", "token": name, "weight": 2}
        for name in ("a", "c", "unseen")
    ]
    models = WordModels(make_dataframe(spark, weights, SCHEMAS["model_weights"]))
    store = plans.build_corpora(
        spark,
        write_xml_folder(tmp_path / "xml", BATCH_ROWS),
        models,
        str(tmp_path / "corpora"),
    )
    corpora = {
        name: collect_titles(
            spark.read.parquet(*store.latest().folders[f"model-{name}"])
        )
        for name in models.names
    }
    assert corpora == {
        "a": [(6, "keep a")],
        "c": [(7, "keep c"), (8, "drop c")],
        "unseen": [],
    }


def test_common_keys_returns_distinct_null_safe_intersection(spark):
    stored_df, batch_df = (
        deliveries(spark, [(1, *row) for row in rows])
        for rows in (STORED_ROWS, BATCH_ROWS)
    )
    assert values(merge.common_keys(stored_df, batch_df), "pmid") == [
        (None,),
        (2,),
        (3,),
        (6,),
        (7,),
        (8,),
    ]
    assert (None,) not in values(
        merge.common_keys(stored_df.dropna(subset="pmid"), batch_df), "pmid"
    )


DELIVERY_STRATEGY = st.tuples(
    st.integers(1, 3), st.none() | st.integers(1, 9), st.sampled_from(["keep", "drop"])
)


@given(st.lists(DELIVERY_STRATEGY, min_size=15))
def test_incremental_merge_matches_full_recompute(spark, rows):
    deliveries_df = deliveries(spark, rows)
    relevant_df = select_relevant(deliveries_df, make_title_classifier())
    incremental_df = relevant_df.limit(0)
    for run_id in (1, 2, 3):
        run_filter = f"run_id = {run_id}"
        incremental_df = merge.merge_batch(
            incremental_df,
            deliveries_df.filter(run_filter),
            relevant_df.filter(run_filter),
        )
    recomputed_df = merge.drop_outdated(
        relevant_df, merge.get_latest_runs(deliveries_df)
    )
    assert values(incremental_df, "record_id") == values(recomputed_df, "record_id")
