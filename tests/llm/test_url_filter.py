import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from litsieve.llm import queries, url_filter
from tests.llm.support import collect_by_id
from tests.support import read_table_rows, values

# Synthetic URLs with their expected results: (url, host, path, matching rule, verdict).
CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    (
        "http://É.Example.COM/en/1?u=http://b/#c",
        "É.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/\n",
        "a.www.example.com",
        "/en/\n",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("://net/es/#/x", "net", "/es/", "net/es/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://a.net?/es/", "a.net", "", None, "allow"),
    (
        "http://free-bets.org/" + "x/" * 50_000,
        "free-bets.org",
        "/" + "x/" * 50_000,
        None,
        "block",
    ),
    ("http://free-bets.com/", "free-bets.com", "/", "com/", "allow"),
    ("http://free-books.org/bets", "free-books.org", "/bets", None, "allow"),
]

WORDS = [a + b for a in "abcdefgh" for b in "abcdefgh"]


def labelled_urls() -> list[tuple[str, bool]]:
    rng, rows = random.Random(1), []
    for i in range(600):
        first, second, path = (
            rng.choice(words.split())
            for words in ("free best old", "bets books news", "a b c win")
        )
        is_blocked = (first, second) == ("free", "bets") or path == "win"
        rows.append(
            (
                f"https://{first}-{second}.org/{path}/{i}",
                is_blocked != (rng.random() < 0.02),
            )
        )
    return rows


def make_labelled_urls(
    words: list[str], blocked: bool, count: int
) -> list[tuple[str, bool]]:
    return [
        (f"http://x/{'/'.join(words)}/{blocked:d}/{i}", blocked) for i in range(count)
    ]


def collect_mined_rules(spark, rows: list[tuple[str, bool]]) -> list[tuple]:
    rules_df = url_filter.mine_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    return values(rules_df, "tokens", "support", "confidence")


def brute_force_rules(rows: list[tuple[str, bool]]) -> list[tuple]:
    labels_by_itemset = {}
    for url, blocked in rows:
        parts = re.search("://(?P<host>[^/]*)(?P<path>.*)", url).groupdict()
        tokens = sorted(
            {
                f"{name}:{word}"
                for name, part in parts.items()
                for word in re.findall("[a-z]+", part)
            }
        )
        for itemset in (
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ):
            labels_by_itemset.setdefault(itemset, []).append(blocked)
    rules = {
        itemset: labels
        for itemset, labels in labels_by_itemset.items()
        if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.9
    }
    minimal = (
        itemset
        for itemset in rules
        if not any(set(other) < set(itemset) for other in rules)
    )
    return sorted(
        (list(itemset), sum(rules[itemset]), sum(rules[itemset]) / len(rules[itemset]))
        for itemset in minimal
    )


def test_mined_rules_match_brute_force_and_explicit_rules_take_precedence(spark):
    rows = labelled_urls()
    edge_case_rows = [(None, True), ("http://x/", None), *rows[:50]]
    rules_df = url_filter.mine_rules(
        spark.createDataFrame(rows + edge_case_rows, "url string, blocked boolean")
    )
    assert values(rules_df, "tokens", "support", "confidence") == brute_force_rules(
        rows
    )

    pages_df = spark.createDataFrame(
        [(n, case[0]) for n, case in enumerate(CASES * 2)], "n int, url string"
    )
    classified_df = url_filter.classify_urls(
        pages_df.withColumns({"held": lit(1), "verdict": lit(1)}),
        queries.URL_RULES,
        rules_df,
    )
    assert [
        row[1:]
        for row in values(classified_df, "n", "url", "host", "path", "rule", "verdict")
    ] == CASES * 2


def test_mines_urls_with_many_shared_tokens_in_bounded_time(spark):
    path = "/".join(WORDS)
    rows = [(f"http://x/{path}/{n}", True) for n in range(9)] + [
        (f"http://x/{n}", False) for n in range(9)
    ]
    assert collect_mined_rules(spark, rows) == [
        ([f"path:{word}"], 9, 1.0) for word in WORDS
    ]


def test_mines_pair_of_neutral_tokens_despite_many_higher_confidence_tokens(spark):
    rows = make_labelled_urls([*WORDS, "free", "bets"], True, 9) + make_labelled_urls(
        WORDS, False, 3
    )
    rows += make_labelled_urls(["free"], False, 9) + make_labelled_urls(
        ["bets"], False, 9
    )
    rules_df = url_filter.mine_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    expected = [
        ("http://y/aa/hh", "allow"),
        ("http://y/bb/free", "block"),
        ("http://y/free/bets", "block"),
    ]
    pages_df = spark.createDataFrame([(url,) for url, _ in expected], "url string")
    assert (
        values(url_filter.classify_urls(pages_df, [], rules_df), "url", "verdict")
        == expected
    )
    assert rules_df.count() == 2 * len(WORDS) + 1


def test_long_template_of_individually_allowed_tokens_yields_all_pairs(spark):
    rows = make_labelled_urls(WORDS, True, 9) + [
        row for word in WORDS for row in make_labelled_urls([word], False, 3)
    ]
    assert collect_mined_rules(spark, rows) == [
        ([f"path:{a}", f"path:{b}"], 9, 1.0) for a, b in combinations(WORDS, 2)
    ]


@pytest.mark.parametrize(
    "long_url_items", [0, 7, 100], ids=["all long", "some long", "none long"]
)
def test_mined_rules_match_brute_force_for_any_long_url_threshold(
    spark, monkeypatch, long_url_items
):
    monkeypatch.setattr(url_filter, "LONG_URL_ITEMS", long_url_items)
    rng, rows = random.Random(2), []
    segments = [*WORDS[:8], "free/cash", "hot/new/bets"]
    for i in range(150):
        sampled = [segment for segment in segments if rng.random() < 0.6] + ["win"] * (
            rng.random() < 0.1
        )
        is_blocked = (
            "win" in sampled
            or {"aa", "free/cash", "hot/new/bets"} <= set(sampled)
            or rng.random() < 0.3
        )
        rows.append((f"http://x/{'/'.join(sampled)}/{i}", is_blocked))
    expected = brute_force_rules(rows)
    assert {len(tokens) for tokens, _, _ in expected} >= {1, 3, 4, 5}
    assert collect_mined_rules(spark, rows) == expected


def test_classifies_every_page_in_shared_dataset(spark, shared_dir):
    results_by_id = collect_by_id(queries.url_verdicts(spark, shared_dir))
    for page in read_table_rows(shared_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        longest_match = max(matches, key=lambda rule: len(rule[0]), default=None)
        row = results_by_id.pop(page["page_id"])
        assert row[1:5] == (
            host,
            path,
            *(longest_match or (None, "block" if row.mined_rule else "allow")),
        )
    assert not results_by_id
