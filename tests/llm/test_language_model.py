import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from litsieve.llm import language_model, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import read_table_rows, values


def token_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [0, 0, *split_words(text), 1]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def count_ngrams_and_contexts(texts: list) -> tuple[Counter, Counter]:
    ngrams = [
        ngram for text in texts for event in token_ngrams(text) for ngram in event
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def brute_force_scores(training_texts: list, texts: list) -> list[float]:
    ngrams, contexts = count_ngrams_and_contexts(training_texts)
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngrams) + 1)
    weights = []

    def get_event_counts(text: str | None, excluded_texts: list) -> list[list[tuple]]:
        excluded_ngrams, excluded_contexts = count_ngrams_and_contexts(excluded_texts)
        return [
            [
                (
                    ngrams[g] - excluded_ngrams[g],
                    contexts[g[:-1]] - excluded_contexts[g[:-1]],
                )
                for g in event
            ]
            for event in token_ngrams(text)
        ]

    def interpolate_probability(event: list[tuple]) -> float:
        prob = uniform_prob
        for order_weights, (count, context_count) in zip(weights, event):
            prob += (
                order_weights[context_count.bit_length()]
                * (count / context_count - prob)
                if context_count
                else 0
            )
        return prob

    held_out = [
        event for text in training_texts for event in get_event_counts(text, [text])
    ]
    for n in range(3):
        observations = [
            (e[n][1].bit_length(), e[n][0] / e[n][1] / interpolate_probability(e), 1)
            for e in held_out
            if e[n][1]
        ]
        weights.append(
            language_model.fit_interpolation_weights(*map(np.array, zip(*observations)))
        )
    return [
        sum(
            math.log10(interpolate_probability(event))
            for event in get_event_counts(text, [])
        )
        for text in texts
    ]


def assert_unigram_metrics(scored: dict, texts: dict, held_out: set) -> None:
    tokens = {doc_id: [*split_words(text), ""] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert scored[doc_id][1:6] == (
            doc_id in held_out,
            len(doc_tokens),
            n_known,
            total,
            pytest.approx(base_score, rel=1e-12),
        )


@pytest.mark.parametrize("cohort_shards", [language_model.COHORT_SHARDS, 4])
def test_scores_match_reference_across_blocks_shards_and_cohorts(
    spark, monkeypatch, cohort_shards
):
    monkeypatch.setattr(language_model, "COHORT_SHARDS", cohort_shards)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    rng = random.Random(1)
    phrases = [random_text(rng, rng.randint(1, 5)) for _ in range(300)] + [
        "hot hot"
    ] * 100
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(rng.choices(phrases, k=rng.randint(1, 20))) for _ in range(200)),
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"block": lit(1), "score": lit("mine")}
    )
    scored = collect_by_id(language_model.score_texts(docs, col("doc_id") % 5 > 0))
    expected = brute_force_scores(
        [text for n, text in enumerate(texts) if n % 5], texts
    )
    assert [scored[n].score for n in range(len(texts))] == pytest.approx(
        expected, rel=2e-3
    )
    assert_unigram_metrics(
        scored, dict(enumerate(texts)), held_out=set(range(0, len(texts), 5))
    )

    held_out = [row for row in scored.values() if row.held_out]
    assert all(row.deleted_score == row.score for row in held_out)
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_expectation_maximisation_recovers_mixture_weights():
    higher_order_probs = np.array([0.7, 0.3, 0])
    lower_order_probs = np.array([0.1, 0.2, 0.7])
    weights = language_model.fit_interpolation_weights(
        np.full(3, 5),
        higher_order_probs / lower_order_probs,
        1e8 * (0.3 * higher_order_probs + 0.7 * lower_order_probs),
    )
    assert weights[[4, 5]] == pytest.approx([0.5, 0.3], abs=1e-4)


def test_unigram_metrics_on_shared_dataset(spark, shared_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(shared_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    scored = collect_by_id(queries.language_model_scores(spark, shared_dir))
    assert_unigram_metrics(scored, texts, held_out)
    assert (
        sum(scored[doc_id].score - scored[doc_id].base_score for doc_id in held_out) > 0
    )


def test_scores_are_zero_without_training_data_regardless_of_id_or_length(spark):
    docs = make_documents_df(
        spark, ["a", "a", None, "b " * 2_000_000], ids=[1, 1, None, 2]
    )
    scored = language_model.score_texts(docs, lit(None).cast("boolean"))
    assert values(scored, "doc_id", "n_tokens", "score") == [
        (None, 1, 0),
        (1, 2, 0),
        (1, 2, 0),
        (2, 2_000_001, 0),
    ]


def test_block_scoring_has_bounded_peak_memory_per_token(spark):
    rng = random.Random(2)
    docs = (
        make_documents_df(spark, [random_text(rng, 300) for _ in range(1000)])
        .coalesce(1)
        .withColumn("is_training", lit(True))
    )
    counts_df, totals = language_model._count_ngrams(docs, order=3)
    block = max(
        counts_df.toArrow().to_pylist(), key=lambda block: len(block["lengths"])
    )
    tracemalloc.start()
    try:
        scored = language_model._score_block(block, totals, [np.full(64, 0.5)] * 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scored["n_known"].tolist() == block["lengths"]
    assert peak_bytes / sum(block["lengths"]) < 32


@pytest.mark.parametrize(
    ("largest", "width"),
    [(0, 1), (255, 1), (256, 2), (2**16, 4), (2**32, 8), (2**63 - 1, 8)],
)
def test_compressed_counts_round_trip_with_smallest_dtype(largest, width):
    counts = [largest, 0, largest // 3, largest]
    decompressed = language_model._decompress_ints(
        language_model._compress_ints(np.array(counts))
    )
    assert (decompressed.tolist(), decompressed.itemsize) == (counts, width)


def test_hashes_differing_only_in_low_bits_are_grouped_separately():
    rng = random.Random(3)
    hashes = [
        rng.choice([0, 2**40, 2**63, 2**64 - 8]) + rng.randrange(8) for _ in range(1024)
    ]
    counts = Counter(hashes)
    distinct, groups = language_model._group_by_hash(np.array(hashes, np.uint64))
    assert distinct.tolist() == sorted(counts)
    assert groups.positions.tolist() == sorted(
        range(len(hashes)), key=hashes.__getitem__
    )
    sums = groups.sums(np.full(len(hashes), 2**31, np.uint32))
    assert groups.spread(sums).tolist() == [
        counts[hash_value] * 2**31 for hash_value in hashes
    ]


def test_scores_are_independent_of_token_chunk_size(spark, monkeypatch):
    rng = random.Random(4)
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "hot " * 70_000,
            *(random_text(rng, rng.randint(1, 80)) for _ in range(100)),
        ],
    )
    results = []
    for chunk_size in (50, 10**6):
        monkeypatch.setattr(language_model, "_PART_TOKENS", chunk_size)
        results.append(
            collect_by_id(language_model.score_texts(docs, col("doc_id") % 5 > 0))
        )
    assert results[0] == results[1]
