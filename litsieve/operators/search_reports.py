"""Cost and yield reports for saved searches, and term selection to shorten them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    rint,
    sort_array,
    transform,
    xxhash64,
)

from litsieve.operators.classify import Classifier, classify
from litsieve.operators.dates import DateWindow
from litsieve.operators.normalize import rename_fields
from litsieve.operators.paging import PAGE_SIZE, page_count
from litsieve.operators.records import flatten, parse_valid_records
from litsieve.operators.search import Searches, prepare_searchable_records
from litsieve.schema import RELEVANT
from litsieve.sources import scratch

# By Hoeffding's inequality, a proportion estimated from this many records is off by 2% with probability below 1e-6.
SAMPLE_SIZE = 20_000

# Number of candidates evaluated per term selection pass. Their overlap counts take at most 2 ** 16 rows.
_CANDIDATES_PER_PASS = 16


def compute_download_sizes(
    catalogue: DataFrame,
    searches: Searches,
    window: DateWindow | None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Count matches and pages per search, in total and within ``window``. Changed counts are 0 without a window."""
    is_changed = (
        window.holds("entered_date") | window.holds("modified_date")
        if window
        else lit(False)
    )
    counts = searches.tally(
        prepare_searchable_records(catalogue),
        matches=lit(True),
        changed_matches=is_changed,
    )
    return counts.select(
        "search_name",
        "matches",
        page_count(col("matches"), page_size).alias("pages"),
        "changed_matches",
        page_count(col("changed_matches"), page_size).alias("changed_pages"),
    )


def compute_overlap(citations: DataFrame, searches: Searches) -> DataFrame:
    """Compute overlap counts and Jaccard similarity for each pair of searches that share a citation.

    Citations are pre-aggregated by their set of matching searches, so pairs are generated once per set.
    """
    search_sets = (
        searches.with_hits(citations)
        .groupBy(col("hits.search_name").alias("names"))
        .count()
    )
    exploded = scratch.stage(search_sets).withColumn("search_a", explode("names"))
    totals = exploded.groupBy("search_a").agg(F.sum("count").alias("total_a"))
    pairs = exploded.withColumn("search_b", explode("names")).filter(
        "search_a < search_b"
    )
    return (
        pairs.groupBy("search_a", "search_b")
        .agg(F.sum("count").alias("shared"))
        .join(totals, "search_a")
        .join(totals.toDF("search_b", "total_b"), "search_b")
        .selectExpr(
            "search_a",
            "search_b",
            "shared",
            "total_a - shared AS only_a",
            "total_b - shared AS only_b",
            "shared / (total_a + total_b - shared) AS jaccard",
        )
    )


def compute_term_yield(hits: DataFrame, searches: Searches) -> DataFrame:
    """Count each term's hits, its sole hits (no other term of its search matches), and the relevant ones of each.

    ``hits`` must have one row per citation, with ``prediction`` and the column added by ``with_hits``.
    """
    search_hits = hits.select(
        (col("prediction") == RELEVANT).alias("is_relevant"), inline("hits")
    )
    counts = (
        search_hits.selectExpr(
            "search_name",
            "is_relevant",
            "size(terms) = 1 AS is_sole",
            "explode(terms) AS term",
        )
        .groupBy("search_name", "term")
        .agg(
            count("*").alias("hits"),
            count_if("is_sole").alias("sole_hits"),
            count_if("is_relevant").alias("relevant_hits"),
            count_if(expr("is_sole AND is_relevant")).alias("sole_relevant_hits"),
        )
    )
    return searches.terms.join(counts, ["search_name", "term"], "left").fillna(0)


def compute_recall(examples: DataFrame, searches: Searches) -> DataFrame:
    """Compute each search's recall, alone and with the model, on examples with ``verdict`` and ``prediction``."""
    is_relevant = col("verdict") == RELEVANT
    is_predicted_relevant = col("prediction") == RELEVANT
    counts = searches.tally(
        examples,
        found=is_relevant,
        kept=is_relevant & is_predicted_relevant,
        unwanted_kept=~is_relevant & is_predicted_relevant,
    )
    return counts.withColumn(
        "wanted", examples.agg(count_if(is_relevant)).scalar()
    ).selectExpr(
        "search_name",
        "wanted",
        "found",
        "kept",
        "unwanted_kept",
        "try_divide(found, wanted) AS search_recall",
        "try_divide(kept, wanted) AS overall_recall",
    )


def estimate_yield(
    catalogue: DataFrame,
    searches: Searches,
    model: Classifier,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Estimate each search's matches and relevant matches by parsing at most ``sample_size`` records."""
    total_count = catalogue.count()
    sample, sample_count = _sample_by_key_hash(catalogue, total_count, sample_size)
    repartitioned = sample.repartition(
        catalogue.sparkSession.sparkContext.defaultParallelism, "pmid"
    )
    labelled = classify(
        rename_fields(flatten(parse_valid_records(repartitioned.select("record_xml")))),
        model,
    )
    counts = searches.tally(
        labelled, est_matches=lit(True), est_relevant=col("prediction") == RELEVANT
    )
    scale = total_count / max(sample_count, 1)
    return counts.select(
        "search_name",
        lit(total_count).cast("bigint").alias("catalogue_rows"),
        *(
            rint(col(name) * scale).cast("bigint").alias(name)
            for name in ("est_matches", "est_relevant")
        ),
    )


def select_terms(
    corpus: DataFrame, candidates: DataFrame, coverage_percent: int = 95
) -> DataFrame:
    """Select terms by greedy set cover: each step takes the candidate ``term`` matching the most uncovered citations.

    Ties go to the term that sorts first. Selection stops at ``coverage_percent`` of the citations matched by any
    candidate. The corpus is scanned once and aggregated to a citation count per set of matching terms.
    """
    searches = Searches(candidates.select(lit("").alias("search_name"), "term"))
    hits = searches.hit_rows(corpus.filter("pmid IS NOT NULL"), "pmid").selectExpr(
        "pmid", "explode(terms) AS term"
    )
    citation_terms = hits.groupBy("pmid").agg(
        sort_array(collect_set("term")).alias("terms")
    )
    term_sets = scratch.stage(citation_terms.groupBy("terms").count())
    matched_count = term_sets.agg(F.sum("count")).first()[0]

    selected, covered_count = [], 0
    for term, gain in _greedy_set_cover(term_sets):
        covered_count += gain
        selected.append(
            {
                "pick_order": len(selected) + 1,
                "term": term,
                "gained": gain,
                "covered": covered_count,
            }
        )
        if covered_count * 100 >= matched_count * coverage_percent:
            break
    schema = pa.schema(
        {
            "pick_order": pa.int32(),
            "term": pa.string(),
            "gained": pa.int64(),
            "covered": pa.int64(),
        }
    )
    return corpus.sparkSession.createDataFrame(pa.Table.from_pylist(selected, schema))


def _sample_by_key_hash(
    catalogue: DataFrame, total_count: int, sample_size: int
) -> tuple[DataFrame, int]:
    """Sample the records with the smallest key hashes. Only the key column is read to find the threshold."""
    if total_count <= sample_size:
        return catalogue, total_count
    key_hash = xxhash64("pmid")
    # Pre-filter to about twice the sample size so that each task does not send a full sample of keys to be ranked.
    fraction = min((2 * sample_size + 100) / total_count, 1)
    hashes = catalogue.select(key_hash.alias("draw")).filter(
        col("draw") / 2.0**64 + 0.5 <= fraction
    )
    threshold, sample_count = (
        hashes.orderBy("draw").limit(sample_size).agg(F.max("draw"), count("*")).first()
    )
    return catalogue.filter(key_hash <= threshold), sample_count


def _greedy_set_cover(term_sets: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield terms and their marginal gains in greedy order, selecting several per pass over ``term_sets``."""
    selected_terms: list[str] = []
    while True:
        uncovered = term_sets.filter(
            ~arrays_overlap("terms", lit(selected_terms).cast("array<string>"))
        )
        gains = (
            uncovered.withColumn("term", explode("terms"))
            .groupBy("term")
            .agg(F.sum("count").alias("gain"))
        )
        top_terms = gains.orderBy(desc("gain"), "term").take(_CANDIDATES_PER_PASS + 1)
        if not top_terms:
            return
        for term, gain in _select_guaranteed_terms(uncovered, top_terms):
            selected_terms.append(term)
            yield term, gain


def _select_guaranteed_terms(
    uncovered: DataFrame, top_terms: list[Row]
) -> Iterator[tuple[str, int]]:
    """Select from the top candidates while the best one is guaranteed to be the next greedy choice overall.

    Marginal gains never increase, so the best non-candidate's gain at the start of the pass is an upper bound
    for all non-candidates.
    """
    candidates = sorted(row.term for row in top_terms[:_CANDIDATES_PER_PASS])
    cutoff = (
        (-top_terms[-1].gain, top_terms[-1].term)
        if len(top_terms) > _CANDIDATES_PER_PASS
        else (0, "")
    )
    match_flags = transform(lit(candidates), lambda term: array_contains("terms", term))
    overlaps = (
        uncovered.groupBy(match_flags.alias("finders"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    match_matrix = np.array(overlaps["finders"].to_pylist())
    counts = overlaps["count"].to_numpy()
    while True:
        gains = counts @ match_matrix
        best_index = gains.argmax()
        if (-gains[best_index], candidates[best_index]) > cutoff:
            return
        yield candidates[best_index], int(gains[best_index])
        counts = counts * ~match_matrix[:, best_index]
