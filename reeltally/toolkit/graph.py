"""Graph algorithms built on iterative joins. Each iteration is materialized to shared storage to truncate lineage."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from reeltally.toolkit.keyed import skew_join
from reeltally.toolkit.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the undirected graph with edges ``a``, ``b``.

    A component's ID is its minimum node, which is omitted from the output. This alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the
    edge count never grows, and even a long chain converges in a logarithmic number of iterations.
    """
    edges_df = (
        pairs_df.filter("a != b")
        .selectExpr("greatest(a, b) as high", "least(a, b) as low")
        .distinct()
    )
    edges_df = materialize(edges_df, "links")
    while True:
        rewired_df = (
            _small_star(_large_star(edges_df))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        observation = Observation()
        edges_df = materialize(
            rewired_df.observe(observation, count_if("moved").alias("moved")), "links"
        )
        if not observation.get["moved"]:
            return edges_df.selectExpr("high as node", "low as component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if the neighbour is smaller."""
    min_neighbours_df = edges_df.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return skew_join(edges_df, min_neighbours_df, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) as low", "least is not null as moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    return skew_join(edges_df, min_neighbours_df, ["high"]).selectExpr(
        "if(low = least, high, low) as high",
        "least as low",
        "moved or low != least as moved",
    )


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add each ``node``'s weighted PageRank ``score``, computed over the edges ``source``, ``target``, ``weight``.

    Dangling nodes (no outgoing edges) distribute their score evenly across all nodes. Each score is a uniform base
    score plus the contributions from incoming edges, so only the contributions are stored between iterations.
    """
    node_count = max(nodes_df.count(), 1)
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions_df = skew_join(edges_df, out_weights_df, ["source"]).selectExpr(
        "source as node", "target", "weight / total as share"
    )
    transitions_df = materialize(transitions_df, "shares")

    base_score = 1 / node_count
    contribs_df = transitions_df.filter("false").selectExpr("node", "share as received")
    for _ in range(iterations):
        score = base_score + coalesce("received", lit(0.0))
        next_contribs_df = (
            skew_join(transitions_df, contribs_df, ["node"], "left")
            .groupBy(col("target").alias("node"))
            .agg(F.sum(damping * score * col("share")).alias("received"))
        )
        observation = Observation()
        contribs_df = materialize(
            next_contribs_df.observe(observation, F.sum("received").alias("total")),
            "ranks",
        )
        base_score = (1 - (observation.get["total"] or 0)) / node_count
    score = base_score + coalesce("received", lit(0.0))
    return (
        nodes_df.join(contribs_df, "node", "left")
        .withColumn("score", score)
        .drop("received")
    )
