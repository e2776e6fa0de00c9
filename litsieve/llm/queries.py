"""Queries that run each operator on the input tables with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, crc32, length, lit, sha2

from litsieve.llm import (
    bpe,
    decontaminate,
    forest,
    language_model,
    minhash,
    quality,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from litsieve.llm.tables import read_table
from litsieve.llm.url_filter import ALLOW, BLOCK, ListRule
from litsieve.sources import scratch

# Probability thresholds: a text is kept if quality >= MIN_QUALITY and dropped if toxicity > MAX_TOXICITY.
MIN_QUALITY = 0.3
MAX_TOXICITY = 0.5

SHARDS = 16
RANK_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    ListRule(ALLOW, "com", "/"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing one edit per ten characters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate.flag_contamination(docs, benchmark)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read them back and return each record's metadata."""
    output_dir = output or scratch.new_folder(spark, "warc")
    records = warc.read_records(
        warc.write_archives(read_table(spark, data_dir, "pages"), output_dir),
        output_dir,
    )
    return records.selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and mark one per cluster as kept."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity, and mark one per cluster as kept."""
    return forest.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. One of five folds is held out from training for evaluation."""
    score = fit_quality_model(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity flag and the classifier chain's probabilities for each document."""
    probabilities = (
        fit_toxicity_chain(spark, data_dir).probabilities("text").alias("chances")
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", probabilities)
        .select(
            "doc_id",
            (col("chances.toxic") > MAX_TOXICITY).alias("toxic"),
            col("chances.toxic").alias("toxic_score"),
            col("chances.spam").alias("spam_score"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, holding out one of seven folds."""
    return language_model.score_texts(
        read_table(spark, data_dir, "documents"), is_training=~_in_fold(2, of=7)
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size. ``slot`` is a document's position in its shard."""
    content = coalesce("text", lit("")).cast("binary")
    size = (length(content).cast("bigint") + 1).alias("size")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size, crc32(content).alias("text_crc32")
    )
    slot_map = sharding.rebalance_shards(
        docs,
        "doc_id",
        col("size"),
        SHARDS,
        output or scratch.new_folder(spark, "slots"),
    )
    return sharding.with_shard_positions(docs, "doc_id", slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded bytes."""
    return token_digests(read_table(spark, data_dir, "documents")).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the manual rules, falling back to mined rules.

    Rules are mined from the URLs that match a manual rule, using that rule's verdict as the label.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = url_filter.apply_list_rules(pages, URL_RULES).select(
        "url", (col("verdict") == BLOCK).alias("blocked")
    )
    classified = url_filter.classify_urls(
        pages, URL_RULES, url_filter.mine_rules(labelled)
    )
    return classified.withColumn("mined_rule", array_join("mined_rule", " ")).drop(
        "url"
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Fit a classifier chain on the two labelled abuse categories: first spam, then toxicity."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )


def token_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, digests of its token ids and decoded bytes, and the token ``ids``."""
    ranks = bpe.load_ranks(RANK_FILE)
    return bpe.encode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
