"""Monitoring reports for deliveries and classifier predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    map_from_arrays,
    percentile_approx,
    posexplode_outer,
    row_number,
    struct,
    try_divide,
    when,
    window,
)

from litsieve.functions.text import is_blank, split_list_field, null_to_empty, words
from litsieve.models.words import (
    WordModel,
    WordModels,
    explode_feature_texts,
    explode_feature_words,
)
from litsieve.operators.classify import keep_relevant
from litsieve.operators.scaling import with_range_blocks, with_running_totals
from litsieve.operators.versions import latest
from litsieve.schema import FEATURES, RELEVANT

# An HLL sketch with 2 ** 14 registers uses 16 KB and estimates distinct counts with a standard error below 1%.
_SKETCH_BITS = 14

# This many counters keep the frequent-items sketch's error below 0.04% of the total item count.
_KEYWORD_COUNTERS = 10_000


def model_agreement(
    deliveries: DataFrame, current_and_candidate: WordModels
) -> DataFrame:
    """Count the citations per journal that both models, only one, or neither classifies as relevant."""
    citations = latest(
        current_and_candidate.with_scores(deliveries), ("nlm_unique_id", "scores")
    )
    current = col("scores")[0] > 0
    candidate = col("scores")[1] > 0
    return citations.groupBy(null_to_empty("nlm_unique_id").alias("nlm_unique_id")).agg(
        count_if(current & candidate).alias("both_keep"),
        count_if(current & ~candidate).alias("only_current"),
        count_if(~current & candidate).alias("only_candidate"),
        count_if(~current & ~candidate).alias("neither_keeps"),
        (count_if(current == candidate) / count("*")).alias("agreement"),
    )


def top_contributing_words(
    deliveries: DataFrame, model: WordModel, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` words by positive weight for each citation whose latest delivery is relevant."""
    relevant = keep_relevant(model.transform(latest(deliveries, FEATURES)))
    contributions = explode_feature_words(relevant, "pmid").join(
        model.word_weights.filter("weight > 0"), ["feature", "token"]
    )
    rank = row_number().over(
        Window.partitionBy("pmid").orderBy(desc("weight"), "feature", "token")
    )
    ranked = contributions.select(
        "pmid", rank.alias("reason_rank"), "feature", "token", "weight"
    )
    return ranked.filter(col("reason_rank") <= top_n)


def feature_coverage(deliveries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count blank values, total words and in-vocabulary words for each run and feature."""
    texts = explode_feature_texts(deliveries, "run_id").withColumn(
        "is_blank", is_blank("text")
    )
    tokens = texts.select(
        "run_id",
        "feature",
        "is_blank",
        posexplode_outer(words("text")).alias("position", "token"),
    )
    known_tokens = vocabulary.select("feature", "token", lit(True).alias("is_known"))
    return (
        tokens.join(known_tokens, ["feature", "token"], "left")
        .groupBy("run_id", "feature")
        .agg(
            count_if(expr("position IS NULL OR position = 0")).alias("records"),
            count_if("is_blank").alias("blank_records"),
            count("token").alias("words"),
            count("is_known").alias("known_words"),
        )
        .withColumn("coverage", try_divide("known_words", "words"))
    )


def journal_ranking(labelled: DataFrame) -> DataFrame:
    """Rank journals by relevant citation count, with their cumulative share of all relevant citations."""
    citations = latest(labelled, ("nlm_unique_id", "medline_ta", "prediction")).filter(
        ~is_blank("nlm_unique_id")
    )
    counts_by_name = citations.groupBy("nlm_unique_id", "medline_ta").agg(
        count("*").alias("citations"),
        count_if(col("prediction") == RELEVANT).alias("relevant"),
    )
    most_common_name = F.min(
        when(~is_blank("medline_ta"), struct(-col("citations"), "medline_ta"))
    )
    journals = counts_by_name.groupBy("nlm_unique_id").agg(
        most_common_name["medline_ta"].alias("medline_ta"),
        F.sum("citations").alias("citations"),
        F.sum("relevant").alias("relevant"),
    )
    order = [desc("relevant"), asc("nlm_unique_id")]
    blocks = with_range_blocks(journals, order)
    totals = {"rank": lit(1), "relevant_so_far": col("relevant")}
    ranked = with_running_totals(blocks, col("block"), order, totals)
    return ranked.select(
        *journals.columns,
        expr("relevant / citations AS relevant_share"),
        col("rank").cast("int").alias("journal_rank"),
        try_divide("relevant_so_far", blocks.agg(F.sum("relevant")).scalar()).alias(
            "cumulative_share"
        ),
    )


def hourly_counts(labelled: DataFrame) -> DataFrame:
    """Count delivered, relevant and null-key rows for each run and UTC hour of ``parsed_at``."""
    hour = window("parsed_at", "1 hour")["start"].alias("hour_start")
    return labelled.groupBy("run_id", hour).agg(
        count("*").alias("delivered"),
        count_if(col("prediction") == RELEVANT).alias("relevant"),
        count_if(col("pmid").isNull()).alias("bad_keys"),
    )


def score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate score percentiles for each run using a mergeable sketch with at most 0.1% rank error."""
    quantiles = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], 1_000
    )
    runs = scored.groupBy("run_id").agg(
        count("*").alias("records"), quantiles.alias("scores")
    )
    percentile_scores = explode(
        map_from_arrays(lit(list(percentiles)), "scores")
    ).alias("percentile", "score")
    return runs.select("run_id", "records", percentile_scores).select(
        "run_id", "percentile", "records", "score"
    )


def run_sketches(deliveries: DataFrame) -> DataFrame:
    """Return each run's ``records`` count and bounded-size HLL sketches of its ``citations`` and ``authors``."""
    author_names = deliveries.select(
        "run_id",
        "pmid",
        posexplode_outer(split_list_field("author")).alias("position", "name"),
    )
    return author_names.groupBy("run_id").agg(
        count_if(expr("position IS NULL OR position = 0")).alias("records"),
        hll_sketch_agg("pmid", _SKETCH_BITS).alias("citations"),
        hll_sketch_agg("name", _SKETCH_BITS).alias("authors"),
    )


def coverage_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of citations and authors from :func:`run_sketches`."""
    running_window = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    sketch_cols = ("citations", "authors")
    return sketches.select(
        "run_id",
        "records",
        *(hll_sketch_estimate(name).alias(f"est_{name}") for name in sketch_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(running_window)).alias(
                f"est_{name}_so_far"
            )
            for name in sketch_cols
        ),
    )


def frequent_keywords(deliveries: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find keywords whose estimated share is at least ``min_share``, without shuffling the many rare ones."""
    keywords = deliveries.select(
        explode(array_distinct(split_list_field(lower("keywords")))).alias("keyword")
    )
    top_k = int(2 / min_share)
    num_counters = max(_KEYWORD_COUNTERS, 4 * top_k)
    summary = keywords.selectExpr(
        f"approx_top_k(keyword, {top_k}, {num_counters}) AS leaders",
        "count(*) AS total",
    )
    top_keywords = summary.select(
        inline("leaders").alias("keyword", "est_count"), "total"
    )
    return top_keywords.filter(col("est_count") >= col("total") * min_share)
