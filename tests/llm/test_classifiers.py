import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from litsieve.llm import fitting, quality, queries, toxicity
from litsieve.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text


def test_quality_model_is_accurate_and_calibrated_on_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored = queries.quality_scores(spark, data_dir).where("held_out")
    held_out = scored.join(read_table(spark, data_dir, "labels"), "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).mean() >= 0.985
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.015


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.8), ("sf0.1", 0.97)])
def test_toxicity_precision_and_recall_on_held_out_labels(
    spark, test_data, scale, least
):
    docs, labels = (
        read_table(spark, str(test_data / scale), name)
        for name in ("documents", "labels")
    )
    labels = labels.withColumn("spam", 1 - col("quality"))
    chain = toxicity.fit_toxicity(
        docs, labels.where("doc_id % 4 > 0"), ["spam", "toxic"]
    )
    held_out = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    predictions = held_out.withColumn(
        "flagged", chain.probabilities("text")["toxic"] > 0.5
    ).toPandas()
    # Half of the low-quality texts labelled toxic contain no toxic word, so measure recall on high-quality texts only.
    assert predictions.query("toxic == 1 and quality == 1").flagged.mean() >= least
    assert predictions.toxic[predictions.flagged].mean() >= least


def test_training_and_scoring_handle_edge_case_rows(spark):
    rng = random.Random(1)
    # "zork" is a placeholder toxic term; uppercase text with exclamation marks simulates low quality.
    texts = [
        (
            random_text(rng, 40).upper().replace(" ", "!! ")
            if n % 2
            else random_text(rng, 40)
        )
        for n in range(120)
    ]
    texts = [f"{text} Zork," if n % 3 == 0 else text for n, text in enumerate(texts)]
    rows = [(n, 1 - n % 2, int(n % 3 == 0)) for n in range(124)] + [
        (None, 1, 1),
        (5, None, None),
        (999, 0, 1),
    ]
    labels = spark.createDataFrame(rows * 2, "doc_id bigint, quality int, toxic int")
    docs = make_documents_df(spark, texts + EDGE_CASE_TEXTS).withColumns(
        {"quality": lit(0), "fold": lit("mine")}
    )
    quality_score = quality.fit_quality(docs.union(docs), labels).score("text")
    toxic_prob = toxicity.fit_toxicity(
        docs.union(docs), labels, ["quality", "toxic"]
    ).probabilities("text")["toxic"]

    eval_texts = [
        random_text(rng, 50),
        f"{random_text(rng, 30)} «ZORK»",
        texts[1][::-1],
        *EDGE_CASE_TEXTS,
        random_text(rng, 500_000),
        "x" * 3_000_000,
    ]
    scores = np.array(
        make_documents_df(spark, eval_texts)
        .orderBy("doc_id")
        .select(quality_score, toxic_prob)
        .collect()
    )
    assert (scores[:3] > 0.5).tolist() == [[True, False], [True, True], [False, False]]
    assert not scores[3:6].any() and ((scores >= 0) & (scores <= 1)).all()


def test_non_blank_text_scores_one_half_without_labels(spark):
    docs = make_documents_df(spark, ["some words"])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    toxic_prob = toxicity.fit_toxicity(
        docs, labels, ["quality", "toxic"]
    ).probabilities("text")["toxic"]
    assert docs.select(
        quality.fit_quality(docs, labels).score("text"), toxic_prob
    ).first() == pytest.approx((0.5, 0.5))


def test_sample_is_bounded_and_deduplicated_by_text(spark):
    docs = make_documents_df(spark, [f"text {n % 150}" for n in range(300)])
    labels = spark.range(5000).selectExpr("id AS doc_id", "1 AS quality")
    assert 30 <= fitting.sample_examples(docs, labels, ["quality"], 40).count() <= 40
    assert fitting.sample_examples(docs, labels, ["quality"], 400).count() == 150


def test_network_learns_xor_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 2))
    targets = points.prod(axis=1) > 0
    assert (
        (quality.fit_network(points, targets, 8, rng).logits(points) > 0) == targets
    ).mean() > 0.97
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < fitting.sigmoid(logits)
    assert quality.fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.05)


def test_classifier_chain_weights_earlier_label_only_if_predictable_out_of_fold():
    size, rng = 400, np.random.default_rng(1)
    rows = np.arange(size)
    first_labels = rng.integers(2, size=size)
    targets = np.column_stack([first_labels, first_labels]).astype(float)
    folds = rows % fitting.FOLDS

    def fit_earlier_label_weight(terms: np.ndarray) -> float:
        classifiers = toxicity.fit_chain(
            matrix := toxicity.TermMatrix(rows, terms, np.ones(size), size),
            size,
            targets,
            folds,
        )
        assert (
            (toxicity.predict_chain(classifiers, matrix)[:, 0] > 0.5) == first_labels
        ).all()
        return classifiers[1].of_earlier[0]

    shared_terms = rows % 40 // 4 + 10 * first_labels
    unique_terms = rows
    assert (
        fit_earlier_label_weight(shared_terms)
        > 5
        > 1
        > fit_earlier_label_weight(unique_terms)
    )
