"""Tests for key casting, the external classifier interface and word models."""

import pytest
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from litsieve.models import words
from litsieve.models.external import BatchClassifier
from litsieve.models.saved import load_classifier
from litsieve.operators.classify import classify, keep_relevant, select_relevant
from litsieve.operators.normalize import cast_key
from litsieve.queries.inputs import QueryInputs
from litsieve.sources.tables import SCHEMAS
from tests import brute_force as brute
from tests.support import (
    make_arrow_table,
    deliveries,
    make_dataframe,
    collect_rows,
    make_title_classifier,
    collect_titles,
    values,
)


def make_stub_model(predict):
    return type("Model", (), {"predict": staticmethod(predict)})()


def test_cast_key_accepts_only_32_bit_integers(spark):
    expected = {
        " 7 ": 7,
        "007": 7,
        "\t+7\n": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "x7",
            "1.5",
            "1.0",
            "1e3",
            "7 7",
            "2147483648",
            "9" * 30,
            "٧",
            "\x0b7",
            "+",
        ]
    )
    df = make_dataframe(
        spark,
        [{"text": text, "pmid": text} for text in expected],
        "text string, pmid string",
    )
    assert dict(values(cast_key(df), "text", "pmid")) == expected


def test_model_receives_nine_named_features_in_order_without_nulls(spark):
    echo_model = make_stub_model(
        lambda batch: [
            ",".join(f"{name}={row[name]}" for name in batch)
            for _, row in batch.iterrows()
        ]
    )
    expected = "abstract=,title=a,medline_ta=,keywords=,publication_types=,chemical_list=,country=,author=,mesh_terms="
    assert values(
        classify(deliveries(spark, [(1, 1, "a")]), echo_model), "prediction"
    ) == [(expected,)]


def test_feature_columns_are_configurable(spark):
    model = BatchClassifier(
        make_stub_model(lambda batch: [" ".join(batch)] * len(batch)),
        features=["doi", "title"],
    )
    assert values(classify(deliveries(spark, [(1, 1, "a")]), model), "prediction") == [
        ("doi title",)
    ]


def test_keep_relevant_requires_exact_label_match(spark):
    df = deliveries(
        spark,
        [
            (1, 1, "Relevant"),
            (1, 2, "relevant"),
            (1, 3, "Relevant "),
            (1, 4, "Other"),
            (1, 5, ""),
        ],
    )
    classified_df = classify(
        df, make_stub_model(lambda batch: [title or None for title in batch["title"]])
    )
    assert values(keep_relevant(classified_df), "pmid") == [(1,)]
    assert values(keep_relevant(classified_df, label="Other"), "pmid") == [(4,)]


@pytest.mark.parametrize(
    "labels", [[], ["Relevant", "Other"], "Relevant", [["Relevant", "Other"]]]
)
def test_model_must_return_one_label_per_row(spark, labels):
    with pytest.raises(Exception, match="one label per row"):
        classify(
            deliveries(spark, [(1, 1, "a")]), make_stub_model(lambda batch: labels)
        ).collect()


def test_loads_pickled_model_on_executors(spark, tmp_path):
    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(make_title_classifier()))
    model = load_classifier(spark, str(tmp_path / "model.pkl"))
    assert collect_titles(
        select_relevant(deliveries(spark, [(1, 1, "keep"), (1, 2, "drop")]), model)
    ) == [(1, "keep")]


def test_missing_model_file_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_classifier(spark, str(tmp_path / "absent.pkl"))


def test_saved_mllib_model_adds_only_prediction_column(spark, tmp_path):
    statement = "SELECT *, 1 AS helper, IF(title = 'keep', 'Relevant', 'Other') AS prediction FROM __THIS__"
    PipelineModel([SQLTransformer(statement=statement)]).save(str(tmp_path / "model"))
    df = deliveries(spark, [(1, 1, "keep"), (1, 2, "drop")])
    relevant_df = select_relevant(df, load_classifier(spark, str(tmp_path / "model")))
    assert relevant_df.columns == [*df.columns, "prediction"]
    assert collect_titles(relevant_df) == [(1, "keep")]


@pytest.mark.parametrize(
    "max_shipped", [words.MAX_SHIPPED_WEIGHTS, 3], ids=["shipped", "joined"]
)
def test_word_model_scores_match_brute_force_for_both_scoring_strategies(
    spark, odd_dir, monkeypatch, max_shipped
):
    monkeypatch.setattr(words, "MAX_SHIPPED_WEIGHTS", max_shipped)
    inputs = QueryInputs(spark, odd_dir)
    df = inputs.deliveries().unionByName(deliveries(spark, [(1, None, None)]))
    models = brute.load_model_weights(odd_dir)
    expected = [
        (row["record_id"], name, brute.score(row, models[name]))
        for row in collect_rows(df)
        for name in models
    ]
    scored_df = words.WordModels(inputs.table("model_weights")).score_each(df)
    assert values(scored_df, "record_id", "model_name", "score") == sorted(expected)


def test_model_without_weights_scores_zero(spark, odd_dir):
    inputs = QueryInputs(spark, odd_dir)
    assert set(
        values(
            inputs.model("unknown").transform(inputs.deliveries()),
            "score",
            "prediction",
        )
    ) == {(0, "Other")}


def test_weights_of_many_models_are_serialized_sparsely(spark):
    rows = [
        {"model_name": f"m{n:04}", "feature": "title", "token": f"w{n}", "weight": n}
        for n in range(2000)
    ]
    weights = make_arrow_table(rows, SCHEMAS["model_weights"])
    models = words.WordModels(spark.createDataFrame(weights))
    assert (
        len(cloudpickle.dumps(words._BatchScorer(weights, models.names)))
        < 3 * weights.nbytes
    )
    [(scores,)] = values(
        models.with_scores(deliveries(spark, [(1, 1, "w7 W1999 w7")])), "scores"
    )
    assert {
        model_index: score for model_index, score in enumerate(scores) if score
    } == {7: 7, 1999: 1999}
