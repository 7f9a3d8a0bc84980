"""Cluster similar locations into peer groups for benchmarking."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.reuse import checkpoint_dataframe
from tallyboard.plans.standard import build_sales_facts
from tallyboard.sources.tables import Source, Tables

_CLUSTERING_FEATURES = ("ln(jobs)", "mean_order", "prompt_share")

# K-means initialization depends on partitioning and row order, so both are fixed.
_PARTITIONS = 4

# Accept a fit if no cluster is empty and at most this fraction of the variance is unexplained.
_MAX_RESIDUAL_VARIANCE_RATIO = 0.6
_MAX_INITIALIZATIONS = 5


def location_peer_groups(
    spark: SparkSession, source: Source, groups: int = 4
) -> DataFrame:
    """Cluster locations with sales by volume, order size and the share of orders paid when sold.

    The three features are standardized for equal weight. Groups are numbered by ascending volume.
    """
    profiles = checkpoint_dataframe(
        build_sales_facts(Tables.of(spark, source))
        .groupBy("franchisee_id")
        .agg(
            F.expr("count(*) AS jobs"),
            F.expr("double(sum(sales_total)) / count(*) AS mean_order"),
            F.expr("count_if(day <= sold_day) / count(*) AS prompt_share"),
        )
        .repartition(_PARTITIONS, "franchisee_id")
        .sortWithinPartitions("franchisee_id")
    )
    stats_exprs = [
        f"struct(avg({feature}), stddev_pop({feature}))"
        for feature in _CLUSTERING_FEATURES
    ]
    location_count, *feature_stats = profiles.selectExpr(
        "count(*)", *stats_exprs
    ).first()
    scaled_features = [
        F.round((F.expr(feature) - mean) / stddev, 9)
        for feature, (mean, stddev) in zip(_CLUSTERING_FEATURES, feature_stats)
        if stddev and stddev > 1e-12 * abs(mean)
    ]
    if not scaled_features:
        return profiles.withColumn("peer_group", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_best_kmeans(
        features_df, groups, spread=location_count * len(scaled_features)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    group_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    peer_group = F.get(F.lit(group_ids), "prediction").alias("peer_group")
    return model.transform(features_df).select(*profiles.columns, peer_group)


def _fit_best_kmeans(features_df: DataFrame, groups: int, spread: float) -> KMeansModel:
    """Try several seeds and return the first acceptable model, or the best if none qualifies."""
    candidates = {}
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=groups, seed=seed, tol=0.01).fit(features_df)
        cost, cluster_sizes = model.summary.trainingCost, model.summary.clusterSizes
        empty_clusters = groups - sum(size > 0 for size in cluster_sizes)
        if cost == 0 or (
            empty_clusters == 0 and cost <= _MAX_RESIDUAL_VARIANCE_RATIO * spread
        ):
            return model
        candidates.setdefault((empty_clusters, round(cost, 6)), model)
    return candidates[min(candidates)]
