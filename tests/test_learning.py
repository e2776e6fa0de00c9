"""Tests that trained models are accurate on held-out data, avoid test set leakage and handle small datasets."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from litsieve import plans
from litsieve.models import calibration, topics
from litsieve.models.relevance import RelevanceModel
from litsieve.models.saved import load_classifier
from litsieve.operators import evaluation
from litsieve.queries import learning
from litsieve.queries.inputs import QueryInputs
from litsieve.schema import CORPUS_COLUMNS, CORPUS_SCHEMA, FEATURES
from tests import brute_force as brute
from tests.support import (
    article,
    make_dataframe,
    page_xml,
    collect_rows,
    select,
    collect_titles,
    values,
    write_files,
    write_tables,
)


def area_under_curve(predictions_pdf: pd.DataFrame) -> float:
    is_positive = predictions_pdf.verdict == "Relevant"
    return (
        predictions_pdf.probability.rank()[is_positive].mean()
        - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def write_labeled_tables(output_dir, rows):
    """Write the `parsed_citations` and `review_labels` tables from (pmid, title, verdict) tuples."""
    return write_tables(
        output_dir,
        parsed_citations=[
            {"record_id": n, "pmid": str(pmid), "title": title}
            for n, (pmid, title, _) in enumerate(rows)
        ],
        review_labels=[
            {"record_id": n, "verdict": verdict}
            for n, (_, _, verdict) in enumerate(rows)
        ],
    )


@pytest.mark.parametrize(
    "scale, least_area, least_accuracy", [("sf0.01", 0.75, 0.75), ("sf0.1", 0.9, 0.85)]
)
def test_trained_model_is_accurate_on_test_set(
    spark, test_data, scale, least_area, least_accuracy
):
    data_dir = str(test_data / scale)
    predictions = learning.relevance_model_train(spark, data_dir).toArrow()
    split_sql = """
        SELECT record_id,
            if(verdict IS NULL, 'unlabelled', if(deliveries.pmid % 5 != 0, 'train', 'test')) AS row_role,
            verdict
        FROM deliveries LEFT JOIN examples USING (record_id) ORDER BY record_id
    """
    assert predictions.sort_by("record_id").select([0, 1, 2]).to_pylist() == select(
        data_dir, split_sql
    )
    predictions_pdf = predictions.to_pandas()
    assert predictions_pdf.probability.between(0, 1).all()
    assert (
        (predictions_pdf.probability > 0.5)
        == (predictions_pdf.prediction == "Relevant")
    ).all()
    test_pdf = predictions_pdf[predictions_pdf.row_role == "test"]
    assert area_under_curve(test_pdf) >= least_area
    assert (test_pdf.prediction == test_pdf.verdict).mean() >= least_accuracy


def test_saved_model_is_not_trained_on_test_rows_and_can_build_corpus(spark, tmp_path):
    rows = [(1, "gene repair", "Relevant"), (2, "tax law", "Other")] * 10 + [
        (5, "tax law", "Relevant")
    ] * 50
    model_path = str(tmp_path / "model")
    learning.relevance_model_train(
        spark, write_labeled_tables(tmp_path, rows), model_path=model_path
    )
    xml_dir = write_files(
        tmp_path / "xml",
        {"a.xml": page_xml(article(7, "GENE study"), article(8, "Tax study"))},
    )
    store = plans.build_corpus(
        spark, xml_dir, load_classifier(spark, model_path), str(tmp_path / "corpus")
    )
    assert store.read().columns == list(CORPUS_COLUMNS)
    assert collect_titles(store.read()) == [(7, "GENE study")]


def test_single_class_training_set_yields_valid_probabilities(spark, tmp_path):
    data_dir = write_labeled_tables(
        tmp_path, [(1, "gene", "Other"), (2, None, None), (None, "gene", "Relevant")]
    )
    probabilities = values(
        learning.relevance_model_train(spark, data_dir), "record_id", "probability"
    )
    assert all(0 < probability < 0.5 for _, probability in probabilities)
    assert probabilities[0][1] == probabilities[2][1]


@pytest.mark.parametrize("scale, least_area", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_cross_validation_is_accurate(spark, test_data, scale, least_area):
    data_dir = str(test_data / scale)
    predictions = (
        learning.model_cross_validation(spark, data_dir).toArrow().sort_by("record_id")
    )
    folds_sql = "SELECT record_id, (pmid % 5 + 5) % 5 AS fold, verdict FROM examples WHERE pmid IS NOT NULL ORDER BY 1"
    assert predictions.select([0, 1, 2]).to_pylist() == select(data_dir, folds_sql)
    assert area_under_curve(predictions.to_pandas()) >= least_area


def test_cross_validation_flags_label_errors_in_fully_mislabeled_fold(spark, tmp_path):
    correct = [
        (pmid, *example)
        for pmid in (1, 2, 3, 5)
        for example in [("gene", "Relevant"), ("tax", "Other")] * 20
    ]
    mislabeled = [(-1, "gene", "Other"), (4, "tax", "Relevant")] * 10
    predictions_df = learning.model_cross_validation(
        spark,
        write_labeled_tables(tmp_path, [*correct, *mislabeled, (None, "", "Other")]),
    )
    assert Counter(values(predictions_df, "fold", "suspect")) == {
        (4, True): 20,
        **{(fold, False): 40 for fold in range(4)},
    }


def assert_minimizes_loss(probabilities, scores, positive, negative):
    """Assert that the loss gradient is zero at the fitted sigmoid. The loss is convex, so this is its minimum."""
    target_sum = positive * (positive.sum() + 1) / (positive.sum() + 2) + negative / (
        negative.sum() + 2
    )
    residuals = ((positive + negative) * probabilities - target_sum) / (
        positive + negative
    ).sum()
    assert abs(residuals.sum()) < 1e-9
    assert abs(residuals @ (scores - scores.mean())) <= 1e-9 * np.ptp(scores)


def test_score_calibration(spark, data_dir):
    counts_sql = """
        SELECT scored.score, count(*) AS records,
            count(*) FILTER (verdict = 'Relevant') AS positive, count(*) FILTER (verdict = 'Other') AS negative
        FROM scored LEFT JOIN examples USING (record_id) GROUP BY ALL ORDER BY 1
    """
    expected_pdf = pd.DataFrame(select(data_dir, counts_sql))
    fitted_pdf = (
        learning.score_calibration(spark, data_dir)
        .toArrow()
        .sort_by("score")
        .to_pandas()
    )
    assert fitted_pdf[["score", "records"]].equals(expected_pdf[["score", "records"]])
    assert_minimizes_loss(
        fitted_pdf.probability,
        expected_pdf.score,
        expected_pdf.positive,
        expected_pdf.negative,
    )


@pytest.mark.parametrize(
    "histogram",
    [
        [(3, 5, 2)],
        [(-1, 0, 1), (1, 1, 0)],
        [(1, 4, 0), (9, 2, 0)],
        [(-1, 0, 10**6), (1, 10**6, 0), (10**6, 1, 0)],
        [(10**6, 1, 900), (10**6 + 5, 3, 1), (10**6 + 400, 0, 1)],
    ],
    ids=[
        "one score",
        "two examples",
        "one class",
        "separable with an outlier",
        "far from zero",
    ],
)
def test_fit_sigmoid_handles_edge_cases(spark, histogram):
    rows = [dict(zip(("score", "positive", "negative"), row)) for row in histogram]
    slope, intercept = calibration.fit_sigmoid(
        make_dataframe(spark, rows, "score bigint, positive bigint, negative bigint")
    )
    scores, positive, negative = np.array(histogram).T
    assert_minimizes_loss(
        (1 + np.tanh((slope * scores + intercept) / 2)) / 2, scores, positive, negative
    )
    assert len(histogram) > 1 or slope == 0


@pytest.mark.parametrize(
    "scale, least_gain", [("odd rows", 0), ("sf0.01", 1), ("sf0.1", 1.3)]
)
def test_subject_suggestions_outperform_most_frequent_baseline(
    spark, test_data, odd_dir, scale, least_gain
):
    data_dir = odd_dir if scale == "odd rows" else str(test_data / scale)
    latest_rows = select(data_dir, "SELECT pmid, mesh_terms FROM latest")
    subjects = {
        row["pmid"]: {item.split(":")[0] for item in brute.items(row["mesh_terms"])}
        for row in latest_rows
    }
    targets = {
        pmid: labels for pmid, labels in subjects.items() if not labels or pmid % 5 == 0
    }
    train_counts = Counter(
        subject for pmid in subjects.keys() - targets for subject in subjects[pmid]
    )
    baseline = set(
        sorted(train_counts, key=lambda subject: (-train_counts[subject], subject))[:5]
    )

    actual = values(learning.subject_suggestion(spark, data_dir), "*")
    assert [row[:2] for row in actual] == sorted(
        (pmid, bool(labels)) for pmid, labels in targets.items()
    )
    assert all(
        len(suggestions) == len(train_counts.keys() & suggestions) == 5
        for _, _, suggestions in actual
    )
    true_positives = sum(
        len(targets[pmid] & set(suggestions)) for pmid, _, suggestions in actual
    )
    assert true_positives >= least_gain * sum(
        len(labels & baseline) for labels in targets.values()
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    topic_words = [
        [f"{prefix}{i}" for i in range(30)] for prefix in ("gene", "heart", "virus")
    ]
    rows = [
        {
            "pmid": pmid,
            "abstract": "the " + " ".join(rng.sample(topic_words[pmid // 100], 9)),
        }
        for pmid in range(300)
    ]
    rows += [rows[0], {"pmid": 999, "title": None}, {"pmid": None, "title": "gene1"}]

    distributions = defaultdict(list)
    for row in collect_rows(
        topics.discover_topics(make_dataframe(spark, rows, CORPUS_SCHEMA), topics=4)
    ):
        distributions[row["pmid"]].append((row["share"], row["leading_words"]))
    assert all(
        len(dist) == 4 and sum(share for share, _ in dist) == pytest.approx(1)
        for dist in distributions.values()
    )
    assert {share for share, _ in distributions.pop(999)} == {0.25}
    assert sorted(distributions) == list(range(300))
    assert all(
        set(max(dist)[1]) <= set(topic_words[pmid // 100])
        for pmid, dist in distributions.items()
    )


def test_training_runs_until_loss_converges(spark, test_data):
    inputs = QueryInputs(spark, str(test_data / "sf0.1"))
    model = RelevanceModel.train(
        evaluation.select_labelled_examples(
            inputs.deliveries(), inputs.table("review_labels")
        )
    )
    *_, previous_loss, final_loss = model.regression.summary.objectiveHistory
    assert final_loss == pytest.approx(previous_loss, rel=1e-4)


def test_training_uses_all_rows_and_scales_partitions_with_sqrt_of_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda _, df: (df.count(), df.rdd.getNumPartitions())
    )

    def get_row_and_partition_counts(num_rows):
        columns = [
            "IF(id % 2 = 0, 'Relevant', 'Other') AS verdict",
            *(f"'gene' AS {name}" for name in FEATURES),
        ]
        return RelevanceModel.train(
            spark.range(num_rows, numPartitions=16).selectExpr(*columns)
        ).regression

    assert get_row_and_partition_counts(90_000) == (90_002, 2)
    assert get_row_and_partition_counts(360_000) == (360_002, 4)


def test_words_beyond_vocabulary_size_share_features_instead_of_being_dropped(
    spark, monkeypatch
):
    monkeypatch.setattr(topics, "TERMS", 32)
    rows = [{"pmid": pmid, "title": f"word{pmid // 3}"} for pmid in range(300)]
    distributions_df = topics.discover_topics(
        make_dataframe(spark, rows, CORPUS_SCHEMA), topics=2
    )
    assert distributions_df.where("share != 0.5").count() == 600


def test_every_stored_citation_has_topic_distribution(spark, data_dir):
    totals = dict(
        values(
            learning.corpus_topics(spark, data_dir).groupBy("pmid").sum("share"), "*"
        )
    )
    stored_rows = select(
        data_dir, "SELECT pmid FROM stored_corpus WHERE pmid IS NOT NULL"
    )
    assert totals == pytest.approx({row["pmid"]: 1 for row in stored_rows})
