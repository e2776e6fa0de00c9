import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from litsieve.llm import queries
from litsieve.llm.decontaminate import (
    EditMatchConfig,
    flag_contamination,
    drop_contaminated,
    edit_search,
    find_benchmark_matches,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import make_dataframe, read_table_rows, values


def make_benchmark_df(spark, texts):
    return make_dataframe(
        spark,
        ({"item_id": n, "text": text} for n, text in enumerate(texts)),
        "item_id bigint, text string",
    )


def edit_distance_search(pattern: str, text: str) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_char in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_char in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_char != text_char),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def corrupt_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random character insertions, deletions and substitutions to a text."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", f"q{text[position]}"])
            + text[position + 1 :]
        )
    return text


@settings(max_examples=400)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_search_matches_dynamic_programming(pattern, text):
    assert edit_search(pattern, text) == edit_distance_search(pattern, text)


def test_finds_exactly_the_matches_within_max_edit_distance_across_blocks(spark):
    rng = random.Random(1)
    items = [random_text(rng, num_words) for num_words in (5, 7, 9, 12, 16)]
    corrupted_items = (
        corrupt_text(rng, rng.choice(items), rng.randint(0, 11)) for _ in range(200)
    )
    padded_texts = (
        f"{random_text(rng, rng.randint(0, 3))} {item} {random_text(rng, rng.randint(0, 3))}"
        for item in corrupted_items
    )
    texts = [" ".join(text.split()) for text in padded_texts]
    expected = [
        (doc_id, item_id, *result)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (result := edit_distance_search(item, text))[0] <= len(item) // 10
    ]
    result = find_benchmark_matches(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        EditMatchConfig(block_chars=150),
    )
    assert 50 < len(expected) < 190
    assert values(result, "doc_id", "item_id", "distance", "end") == expected


def test_spans_index_original_text_regardless_of_case_and_punctuation(spark):
    uppercase_item = "WHAT,  IS THE\nCAPITAL OF ÉLBONIA"
    text = f"🙂 -- {random_text(random.Random(2), 200_000)}... {uppercase_item}?!"
    [match] = find_benchmark_matches(
        make_documents_df(spark, [text]),
        make_benchmark_df(spark, ["What is the capital of élbonia?"]),
    ).collect()
    assert (text[match.start : match.end], match.distance) == (uppercase_item, 0)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "the quick brown fox jumps over the dog"
    items = make_benchmark_df(spark, [None, "", "...", "one", item, item.upper()])
    docs = make_documents_df(
        spark, [item, item, item, *EDGE_CASE_TEXTS], ids=[None, 50, 50, *range(20)]
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("item_id", "n_items", "contaminated")}
    )
    clean_rows = [(n, False, 0, None) for n in range(len(EDGE_CASE_TEXTS))]
    flagged_df = flag_contamination(docs, items.union(items))
    assert values(flagged_df, *flagged_df.columns) == [
        (None, True, 2, 0),
        *clean_rows,
        (50, True, 2, 0),
        (50, True, 2, 0),
    ]
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(EDGE_CASE_TEXTS))
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == docs.count()


def test_flags_documents_containing_benchmark_items_on_shared_dataset(
    spark, shared_dir
):
    items = [row["text"].lower() for row in read_table_rows(shared_dir, "benchmark")]
    docs = read_table_rows(shared_dir, "documents")
    expected = sorted(
        (row["doc_id"], any(item in row["text"].lower() for item in items))
        for row in docs
    )
    assert (
        values(
            queries.benchmark_contamination(spark, shared_dir), "doc_id", "contaminated"
        )
        == expected
    )
