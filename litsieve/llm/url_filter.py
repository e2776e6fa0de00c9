"""URL filtering with allowlist and blocklist rules, falling back to association rules mined from labelled URLs."""

import string
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from litsieve.llm.staging import workspace
from litsieve.operators.scaling import repartition_for_explode, prepare_lookup_join
from litsieve.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates every subset of a frequent itemset, so URLs with more items than this are mined level-wise.
# The threshold does not affect the resulting rules.
LONG_URL_ITEMS = 12

_MINED_RULES_SCHEMA = (
    "tokens array<string>, support bigint, confidence double, key string"
)


class ListRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``, or '' if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``, or '' if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column | str) -> Column:
    """Return the sorted, distinct host and path tokens of a URL, such as ``host:casino``. Digits act as separators."""

    def extract_tokens(component: Column, prefix: str) -> Column:
        words = regexp_extract_all(lower(component), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return sort_array(
        array_union(
            extract_tokens(extract_host(url), "host"),
            extract_tokens(extract_path(url), "path"),
        )
    )


def apply_list_rules(pages: DataFrame, rules: Iterable[ListRule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, and the ``rule`` and ``verdict`` of the longest matching rule, or null.

    Block rules win ties on length. Existing columns with these four names are overwritten.
    """
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine sets of ``tokens`` that predict blocking, from rows with a ``url`` and a ``blocked`` label.

    FP-growth finds the itemsets that occur in at least ``min_urls`` blocked URLs and a ``min_support`` fraction of
    them. A rule is kept if at least ``min_confidence`` of the labelled URLs it matches are blocked and no proper subset
    is a rule. URLs are deduplicated and count as blocked by majority vote; null URLs and labels are dropped.

    A URL has exponentially many token subsets. Three optimizations prune the search without losing rules: single-token
    rules are excluded from larger itemsets, tokens that occur in exactly the same URLs are mined as one item, and
    itemsets from URLs that still have many items are extended only while they can lead to a rule.
    """
    spark = labelled.sparkSession
    labels = (
        labelled.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(expr("avg(int(blocked)) > 0.5 AS blocked"))
    )
    with workspace(spark) as persist_result:
        examples = stage(labels.select(tokenize_url("url").alias("held"), "blocked"))
        n_blocked = examples.filter("blocked").count()
        min_count = max(min_urls, min_support * n_blocked)
        if n_blocked < min_count:
            return spark.createDataFrame([], _MINED_RULES_SCHEMA)

        token_sets = stage(
            examples.groupBy("held").agg(
                count_if("blocked").alias("support"), count("*").alias("urls")
            )
        )
        is_frequent = col("support") >= min_count
        is_confident = col("support") / col("urls") >= min_confidence
        tokens = stage(
            _sum_counts(_explode_tokens(token_sets), "key").filter(is_frequent)
        )
        token_groups = stage(
            _group_equivalent_tokens(token_sets, tokens.filter(~is_confident))
        )
        baskets = stage(_build_baskets(token_sets, token_groups))

        # An itemset either occurs in a long URL or gets all of its support from short URLs.
        is_long = size("items") > LONG_URL_ITEMS
        fp_growth = FPGrowth(
            itemsCol="items", minSupport=(min_count - 0.01) / n_blocked
        )
        frequent = fp_growth.fit(
            stage(_build_transactions(examples, baskets.filter(~is_long)))
        ).freqItemsets
        short_url_rules = _with_support_counts(
            frequent.select(sort_array("items").alias("tokens")), token_sets, tokens
        ).filter(is_confident)
        long_url_rules = _mine_rules_by_level(
            baskets.filter(is_long), token_sets, tokens, is_frequent, is_confident
        )
        confident = stage(
            reduce(DataFrame.unionByName, long_url_rules, short_url_rules).distinct()
        )

        redundant = _match_rules(
            confident.selectExpr("tokens AS held"), confident
        ).filter("size(tokens) < size(held)")
        minimal_rules = confident.join(
            redundant.selectExpr("held AS tokens"), "tokens", "left_anti"
        )
        single_token_rules = tokens.filter(is_confident).selectExpr(
            "array(key) AS tokens", "support", "urls"
        )
        rules = single_token_rules.unionByName(
            _expand_equivalent_rules(minimal_rules, token_groups)
        )
        return persist_result(
            _with_rarest_token(
                rules.selectExpr("tokens", "support", "support / urls AS confidence"),
                tokens,
            )
        )


def classify_urls(
    pages: DataFrame, rules: Iterable[ListRule], mined_rules: DataFrame
) -> DataFrame:
    """Run :func:`apply_list_rules`, then fill each null ``verdict``: block if a mined rule matches, otherwise allow.

    ``mined_rule`` holds the tokens of the highest-confidence match, or null. A URL that is null or lacks ``://`` has no
    tokens and is allowed. All input rows are preserved, including duplicates.
    """
    matched = _match_rules(
        pages.select(tokenize_url("url").alias("held")).distinct(), mined_rules
    )
    best_matches = stage(
        matched.groupBy("held").agg(
            expr("max((confidence, support, tokens)).tokens AS best")
        )
    )
    list_results = apply_list_rules(pages, rules).drop("mined_rule")
    joined = list_results.join(
        best_matches, tokenize_url(list_results.url) == best_matches.held, "left"
    )
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    classified = joined.select(list_results["*"], best_matches.best.alias("mined_rule"))
    return classified.withColumn("verdict", coalesce("verdict", mined_verdict))


def _group_equivalent_tokens(token_sets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Group tokens that occur in exactly the same URLs into a ``twins`` array, with the smallest token as ``key``."""
    occurrences = _explode_tokens(token_sets.withColumn("mark", xxhash64("held"))).join(
        tokens, "key", "left_semi"
    )
    fingerprints = occurrences.groupBy("key").agg(
        F.sum("urls").alias("urls"), bit_xor("mark").alias("mark")
    )
    candidates = fingerprints.select(
        "key", F.min("key").over(Window.partitionBy("urls", "mark")).alias("leader")
    )
    # Guard against hash collisions: group a token with its leader only if all of its URLs also contain the leader.
    cooccurrences = (
        _explode_tokens(token_sets).join(candidates, "key").groupBy("key", "leader")
    )
    verified = cooccurrences.agg(
        expr("if(every(array_contains(held, leader)), leader, key) AS item")
    )
    return (
        verified.groupBy("item")
        .agg(collect_list("key").alias("twins"))
        .withColumnRenamed("item", "key")
    )


def _build_baskets(token_sets: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Return the ``items`` of each token set seen in a blocked URL, with one item per group of equivalent tokens."""
    occurrences = _explode_tokens(token_sets.filter("support > 0")).join(
        token_groups, "key", "left_semi"
    )
    return occurrences.groupBy("held").agg(
        sort_array(collect_list("key")).alias("items")
    )


def _build_transactions(examples: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return ``items`` per blocked URL. URLs without a basket get an empty array and still count towards the total."""
    blocked = examples.filter("blocked").join(
        prepare_lookup_join(baskets), "held", "left"
    )
    return blocked.selectExpr("coalesce(items, array()) AS items")


def _mine_rules_by_level(
    baskets: DataFrame,
    token_sets: DataFrame,
    tokens: DataFrame,
    is_frequent: Column,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the baskets' rules level by level (Apriori-style), from two items up until no itemset can be extended.

    An itemset is extended if it is frequent, contains no rule, and each token excludes an allowed URL that the other
    tokens match. Dropping a token that excludes none leaves the itemset and all its supersets at least as confident.
    """
    if baskets.isEmpty():
        return
    distinct_baskets = stage(baskets.selectExpr("items AS held").distinct())
    frontier = tokens.filter(~is_confident).withColumn("tokens", array("key"))
    while not frontier.isEmpty():
        extensions = _match_rules(
            repartition_for_explode(distinct_baskets), frontier
        ).selectExpr(
            "tokens",
            "urls - support AS allowed",
            "explode(array_except(held, tokens)) AS added",
        )
        supersets = extensions.distinct().groupBy(
            expr("sort_array(array_append(tokens, added))").alias("tokens")
        )
        candidates = supersets.agg(
            count("*").alias("parts"), F.min("allowed").alias("allowed_by_parts")
        )
        counted = _with_support_counts(
            candidates.filter("parts = size(tokens)").drop("parts"),
            repartition_for_explode(token_sets),
            tokens,
        )
        retained = stage(
            counted.filter(is_frequent)
            .filter("urls - support < allowed_by_parts")
            .drop("allowed_by_parts")
        )
        yield retained.filter(is_confident)
        frontier = retained.filter(~is_confident)


def _with_support_counts(
    candidates: DataFrame, token_sets: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Add each candidate itemset's index ``key``, and its ``support`` and ``urls`` counts over all labelled URLs."""
    indexed = stage(_with_rarest_token(candidates, tokens))
    return _sum_counts(_match_rules(token_sets, indexed), *indexed.columns)


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("support", "urls"))
    )


def _expand_equivalent_rules(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' equivalent tokens."""
    exploded = rules.withColumn("key", explode("tokens")).join(token_groups, "key")
    expanded = stage(
        exploded.groupBy("tokens", "support", "urls").agg(
            collect_list("twins").alias("choices")
        )
    )
    choice_cols = [
        f"choice_{i}"
        for i in range(expanded.agg(F.max(size("choices"))).first()[0] or 1)
    ]
    for i, name in enumerate(choice_cols):
        expanded = expanded.withColumn(name, explode_outer(get("choices", i)))
    return expanded.select(
        sort_array(array_compact(array(*choice_cols))).alias("tokens"),
        "support",
        "urls",
    )


def _with_rarest_token(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add each rule's inverted index ``key``: its token that occurs in the fewest URLs."""
    exploded = rules.withColumn("key", explode("tokens")).join(
        tokens.selectExpr("key", "urls AS frequency"), "key"
    )
    return exploded.groupBy(*rules.columns).agg(
        F.min(struct("frequency", "key"))["key"].alias("key")
    )


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join token sets to rules on the inverted index key, keeping rules whose tokens are a subset of ``held``."""
    return (
        _explode_tokens(token_sets)
        .join(rules, "key")
        .filter("size(array_except(tokens, held)) = 0")
    )


def _explode_tokens(token_sets: DataFrame) -> DataFrame:
    return token_sets.withColumn("key", explode("held"))
