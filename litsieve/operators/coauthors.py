"""The coauthorship graph. A citation with k authors adds weight 1 / (k - 1) to the edge between each pair.

Only :func:`links` materializes all pairs, since they are its output. The other functions work on
authorship rows, so the row count for a large consortium paper is linear in its number of authors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, lit, struct, try_divide

from litsieve.operators.scaling import prepare_lookup_join, prepare_shuffle_join
from litsieve.operators.terms import get_distinct_terms, pair_terms
from litsieve.sources import scratch

DAMPING = 0.85

# Each iteration references the previous one twice, doubling the query plan. Staging truncates the lineage.
_ITERATIONS_PER_STAGING = 2


def links(corpus: DataFrame) -> DataFrame:
    """Return one edge per pair of coauthors, with their shared citation count and the edge weight, ``strength``."""
    authorships = scratch.stage(get_distinct_terms(corpus, "author", "author"))
    return (
        pair_terms(
            authorships.toDF("pmid", "author_a"), authorships.toDF("pmid", "author_b")
        )
        .filter("author_a < author_b")
        .groupBy("author_a", "author_b")
        .agg(
            count("*").alias("citations"),
            F.sum(1 / (col("left_terms") - 1)).alias("strength"),
        )
    )


def rank_authors(corpus: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each connected author's coauthor count and PageRank, with relative error of at most ``tolerance``."""
    all_authorships = get_distinct_terms(corpus, "author", "author")
    team_sizes = (
        all_authorships.groupBy("pmid")
        .agg(count("*").alias("team_size"))
        .filter("team_size > 1")
    )
    authorships = scratch.stage(
        all_authorships.join(prepare_lookup_join(team_sizes), "pmid")
    )
    largest_team = F.max(struct("team_size", "pmid")).alias("largest")
    authors = scratch.stage(authorships.groupBy("author").agg(largest_team))
    return _coauthor_counts(authorships, authors).join(
        _compute_pagerank(authorships, tolerance), "author"
    )


def _coauthor_counts(authorships: DataFrame, authors: DataFrame) -> DataFrame:
    """Count distinct coauthors, using the size of each author's largest team and enumerating only those outside it."""
    largest_teams = authors.selectExpr("author", "largest.pmid AS home")
    other_authorships = (
        authorships.join(largest_teams, "author")
        .filter("pmid != home")
        .select("pmid", "author", "home")
    )
    coauthors = authorships.selectExpr("pmid", "author AS coauthor")
    additional_counts = (
        pair_terms(other_authorships, coauthors)
        .select("author", "home", "coauthor")
        .distinct()
        .join(
            coauthors.withColumnRenamed("pmid", "home"),
            ["home", "coauthor"],
            "left_anti",
        )
        .groupBy("author")
        .count()
    )
    author_counts = authors.join(additional_counts, "author", "left")
    return author_counts.selectExpr(
        "author", "largest.team_size - 1 + coalesce(count, 0) AS coauthors"
    )


def _compute_pagerank(authorships: DataFrame, tolerance: float) -> DataFrame:
    """Solve the PageRank equations by Chebyshev iteration, which takes less than half the steps of power iteration.

    An author's edge weights sum to their ``papers`` count. Each step is two joins and two sums. The sums use map-side
    aggregation and Spark splits skewed joins, so neither a common name nor a huge team overloads a single task.
    No step broadcasts, so the ranks stay on the executors and only the error bound is collected to the driver.
    """
    own_share = avg(1 / (col("team_size") - 1)).alias("own_share")
    authors = scratch.stage(
        authorships.groupBy("author").agg(count("*").alias("papers"), own_share)
    )
    author_count, authorship_count = (
        total or 0 for total in authors.selectExpr("count(*)", "sum(papers)").first()
    )

    initial_rank = 0.4 + 0.6 * col("papers") * (author_count / max(authorship_count, 1))
    ranks = authors.withColumns(
        {"value": initial_rank, "earlier": initial_rank, "weight": lit(1.0)}
    )
    while True:
        for _ in range(_ITERATIONS_PER_STAGING):
            ranks = _pagerank_step(ranks, authorships)
        ranks = scratch.stage(ranks)
        error = ranks.agg(_error_bound()).first()[0]
        # The error bound is relative to the estimate, whereas the tolerance is relative to the exact solution.
        if error is None or error <= tolerance / (1 + tolerance):
            return ranks.select("author", "centrality")


def _pagerank_step(ranks: DataFrame, authorships: DataFrame) -> DataFrame:
    """Run one iteration, distributing each author's ``value`` evenly over their papers and then their coauthors.

    The damped result is ``centrality``. The next value extrapolates from ``earlier`` to it by a factor of ``weight``.
    """
    contributions = authorships.join(prepare_shuffle_join(ranks), "author")
    shares = contributions.groupBy("pmid").agg(
        expr("sum(value / papers / (team_size - 1)) AS share")
    )
    incoming = (
        authorships.join(prepare_shuffle_join(shares), "pmid")
        .groupBy("author")
        .agg(F.sum("share").alias("received"))
    )
    centrality = expr(f"1 - {DAMPING} + {DAMPING} * (received - own_share * value)")
    return (
        ranks.join(incoming.hint("merge"), "author")
        .withColumn("centrality", centrality)
        .selectExpr(
            "* EXCEPT (value, earlier, weight, received)",
            "earlier + weight * (centrality - earlier) AS value",
            "value AS earlier",
            f"1 / (1 - pow({DAMPING}, 2) * IF(weight = 1, 2, weight) / 4) AS weight",
        )
    )


def _error_bound() -> Column:
    """Bound the relative error across all authors using the residual of the last iteration.

    The solution operator is monotone. It maps the constant 1 - DAMPING to the solution and (1 - DAMPING)
    times ``papers`` to ``papers``, so a residual that is small relative to either input bounds the error.
    """
    residual = F.abs(expr("centrality - earlier"))
    scaled_residual = try_divide(
        F.max(residual / col("papers")), F.min(F.abs("centrality") / col("papers"))
    )
    return least(F.max(residual), DAMPING * scaled_residual) / (1 - DAMPING)
