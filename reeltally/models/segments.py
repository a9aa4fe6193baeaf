"""Cluster channels by the distribution of projects among their reels."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    lit,
    sqrt,
    struct,
    to_json,
    zip_with,
)

from reeltally.functions.labels import is_single_project
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.memberships import MEMBERSHIP_KEY
from reeltally.schemas import build_schema
from reeltally.toolkit.keyed import skew_join
from reeltally.toolkit.scratch import materialize

_SEEDS = range(5)


def compute_project_distributions(
    memberships: DataFrame, reels: DataFrame, min_reels: int
) -> DataFrame:
    """Compute project shares, as the sparse vector ``mix``, for each channel with enough ``labelled_reels``."""
    labels = select_distinct_reels(
        reels.filter(is_single_project(col("cartoon"))), "cartoon"
    )
    labelled_memberships = skew_join(
        memberships.select(*MEMBERSHIP_KEY).distinct(), labels, ["reel_id"]
    )
    counts = materialize(
        labelled_memberships.groupBy("channel_id", "cartoon").count(), "project-counts"
    )
    # The vocabulary bounds the number of projects, and therefore the vector size.
    project_indexer = StringIndexer(
        inputCol="cartoon", outputCol="slot", stringOrderType="alphabetAsc"
    ).fit(counts)
    shares = expr("transform(parts, part -> part.count / labelled_reels)")
    return (
        project_indexer.transform(counts)
        .groupBy("channel_id")
        .agg(
            F.sum("count").alias("labelled_reels"),
            expr("sort_array(collect_list(struct(int(slot) as slot, count))) as parts"),
        )
        .filter(col("labelled_reels") >= min_reels)
        .withColumn(
            "mix",
            _sparse_vector(len(project_indexer.labels), col("parts.slot"), shares),
        )
        .drop("parts")
    )


def segment_channels(
    memberships: DataFrame, reels: DataFrame, segments: int = 8, min_reels: int = 5
) -> DataFrame:
    """Assign each channel a k-means ``segment``, with its Euclidean ``distance`` from that segment's centroid."""
    distributions = materialize(
        compute_project_distributions(
            memberships, reels, min_reels
        ).sortWithinPartitions("channel_id"),
        "mixes",
    )
    if distributions.isEmpty():
        return distributions.selectExpr(
            "channel_id", "labelled_reels", "0 as segment", "0d as distance"
        )
    assignments = _fit_kmeans(distributions, segments).transform(distributions)
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("mix"))).alias("mean")
    )
    squared_diffs = zip_with(
        vector_to_array(col("mix")), "mean", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        skew_join(assignments, centroids, ["segment"])
        .withColumn("distance", distance)
        .drop("mix", "mean")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in for this, so go through JSON to avoid a Python UDF."""
    vector_struct = struct(
        expr("0 as type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(vector_struct.alias("vector"))), build_schema(vector=VectorUDT())
    )["vector"]


def _fit_kmeans(distributions: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with another seed if a cluster is empty, which can happen even with enough points."""
    for seed in _SEEDS:
        # The block solver, which Spark may select automatically, fails with fewer distinct points than clusters.
        model = KMeans(
            featuresCol="mix",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            solver="row",
        ).fit(distributions)
        if sum(size > 0 for size in model.summary.clusterSizes) == len(
            model.clusterCenters()
        ):
            break
    return model
