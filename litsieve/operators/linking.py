"""Record linkage for papers listed under several pmids, using transitive matches on DOIs and full-text ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower

from litsieve.functions.text import trimmed
from litsieve.operators.scaling import prepare_lookup_join
from litsieve.sources import scratch


def find_linked_groups(citations: DataFrame) -> DataFrame:
    """Group pmids linked by ``doi`` or ``pmc`` and return each with its group's id (the smallest pmid) and size."""
    keyed = citations.filter("pmid IS NOT NULL")
    unpivoted = keyed.unpivot("pmid", ["doi", "pmc"], "kind", "value")
    identifiers = unpivoted.withColumn("value", lower(trimmed("value"))).filter(
        "value != ''"
    )
    # Link pmids that share an identifier to the smallest one to avoid generating all pairs.
    pmid_ranges = identifiers.groupBy("kind", "value").agg(
        F.min("pmid").alias("hub"), F.max("pmid").alias("highest")
    )
    shared_ids = prepare_lookup_join(pmid_ranges.filter("hub < highest"))
    edges = identifiers.join(shared_ids, ["kind", "value"]).selectExpr(
        "hub AS a", "pmid AS b"
    )

    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = members.join(prepare_lookup_join(groups), "component").withColumnRenamed(
        "node", "pmid"
    )
    all_pmids = keyed.select("pmid").distinct().join(linked, "pmid", "left")
    return all_pmids.selectExpr(
        "pmid",
        "coalesce(group_id, pmid) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` in the edge list (``a``, ``b``), ignoring self-loops.

    Each iteration contracts every node into the node with the lowest hash in its neighbourhood. On any graph,
    this is expected to remove a constant fraction of the nodes, so even a long chain needs few iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges, edge_count = _stage_edges(edges)
    max_nodes = 2 * edge_count
    while not contractions or edge_count:
        contractions.append(_min_hash_neighbours(edges, seed=len(contractions)))
        mapping = prepare_lookup_join(contractions[-1], 2 * edge_count)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges, edge_count = _stage_edges(edges)

    components = contractions.pop()
    for mapping in reversed(contractions):
        joined = mapping.join(
            prepare_lookup_join(components.toDF("component", "final"), max_nodes),
            "component",
            "left",
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return scratch.stage(components)


def _stage_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    return scratch.stage_and_count(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lower_end"
    )
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    return candidates.groupBy("node").agg(
        expr(f"min_by(lower_end, xxhash64(lower_end, {seed})) AS component")
    )
