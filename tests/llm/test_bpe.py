import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from litsieve.llm import bpe, queries
from litsieve.llm.pretokens import (
    SPLIT_PATTERN,
    build_char_class_table,
    split_pretokens,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tests.support import read_table_rows, values

CHARACTER_KINDS = build_char_class_table()
FRAGMENTS = [*"'''   \n\t  \x1c\x85stmdSx1½.é字🙂́", "re", "ve", "ll", "'s", "'ll"]


def make_reference_encoder(ranks: bpe.Ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=1500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_pretokens_match_split_regex(texts):
    pretokens = split_pretokens(pa.array(["unused", *texts])[1:], CHARACTER_KINDS)
    expected = [regex.findall(SPLIT_PATTERN, text or "") for text in texts]
    assert pretokens.lengths.tolist() == [len(matches) for matches in expected]
    assert pretokens.vocabulary.take(pretokens.numbers).to_pylist() == [
        pretoken.encode() for matches in expected for pretoken in matches
    ]


@pytest.mark.parametrize(
    ("rank_file", "common_words"),
    [
        (queries.RANK_FILE, 0),
        ("byte_bpe_multi_50k.tiktoken", 100),
        (queries.RANK_FILE, 9999),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file, common_words):
    rng = random.Random(1)
    ranks = bpe.load_ranks(rank_file)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<|endoftext|> it's",
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(100)),
    ]
    texts += ["a" * size for size in (2, 3, 199, 200, 201, 100_000)]
    texts += ["".join(rng.choices("ACGT", k=50_000)), " " * 999]
    docs = make_documents_df(spark, texts).withColumns(
        {"ids": lit("replaced"), "words": lit("mine")}
    )
    rows = collect_by_id(
        bpe.encode(docs, ranks, common_words).withColumn(
            "decoded", bpe.decode("ids", ranks)
        )
    )
    reference_encode = make_reference_encoder(ranks)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id] == (
            doc_id,
            text,
            reference_encode(text or ""),
            "mine",
            (text or "").encode(),
        )


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    ranks = {bytes([value]): value for value in range(256)}
    ids_df = spark.createDataFrame(
        [(0, [0xE2, 0x82, -1, 999, None, 65]), (1, None)], "n int, ids array<int>"
    )
    assert ids_df.select("n", bpe.decode("ids", ranks)).collect() == [
        (0, b"\xe2\x82A"),
        (1, None),
    ]


def test_digests_match_reference_on_shared_dataset(spark, shared_dir):
    reference_encode = make_reference_encoder(bpe.load_ranks(queries.RANK_FILE))
    expected = []
    for row in read_table_rows(shared_dir, "documents"):
        ids = reference_encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result = queries.byte_bpe_round_trip(spark, shared_dir)
    assert values(
        result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sorted(expected)
