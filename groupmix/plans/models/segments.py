"""K-means segmentation of networks by supplier mix and size."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.joins import with_global_aggregates
from groupmix.operators.keyed import aggregate
from groupmix.plans.members import read_member_suppliers, compute_supplier_mix
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store

N_SEGMENTS = 5

# K-means converges to a local optimum, so keep the best of several restarts.
_N_RESTARTS = 3

# MLlib ignores weights when it initializes centroids. Replicating profiles in proportion to their
# share of the total weight makes the heavily weighted ones more likely to be sampled.
_N_SHARE_BINS = 2000

_FEATURES = ("emis_share", "tpp_share", "log10(n_practices)")


def cluster_pcn_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster networks into five segments by supplier mix and size.

    Writes ``networks``, and ``segments`` with each segment's centroid and size.
    """
    networks = segment_networks(read_member_suppliers(spark, data_dir))
    segments = aggregate(
        networks,
        ["segment"],
        "avg(emis_share) AS emis_share",
        "avg(tpp_share) AS tpp_share",
        "avg(log10(n_practices)) AS log10_practices",
        "count(*) AS n_pcns",
    )
    return Store(spark, output_dir).publish(networks=networks, segments=segments)[
        "networks"
    ]


def segment_networks(practices: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Assign segments by running k-means on the distinct profiles, weighted by network count.

    Segments are numbered in ascending order of their centroid's EMIS share.
    """
    networks = stage(
        compute_supplier_mix(practices).selectExpr(
            "pcn_code",
            "n_practices",
            "n_emis / n_practices AS emis_share",
            "n_tpp / n_practices AS tpp_share",
        )
    )
    points = networks.selectExpr(f"array({', '.join(_FEATURES)}) AS point")
    profiles = stage(
        aggregate(points, ["point"], "count(*) AS weight").orderBy("point")
    )
    squared_distances_sql = ", ".join(
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_FEATURES, centroid)
        )
        for centroid in _fit_centroids(profiles, n_segments)
    )
    distance_array_sql = f"CAST(array({squared_distances_sql}) AS array<double>)"
    nearest_centroid_sql = f"int(array_position({distance_array_sql}, array_min({distance_array_sql}))) - 1"
    return networks.selectExpr("*", f"{nearest_centroid_sql} AS segment")


def _fit_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    head_rows = profiles.head(k + 1)
    if len(head_rows) <= k:
        return sorted(row.point for row in head_rows)
    replica_counts = with_global_aggregates(profiles, total="sum(weight)").selectExpr(
        "*", f"int(ceil({_N_SHARE_BINS} * weight / total)) AS n_copies"
    )
    split_weight_sql = "explode(array_repeat(weight / n_copies, n_copies)) AS weight"
    train_df = stage(replica_counts.selectExpr("point", split_weight_sql))
    train_df = train_df.withColumn("features", array_to_vector("point"))

    def fit_kmeans(seed: int) -> tuple[int, float, list]:
        model = KMeans(k=k, initSteps=k, seed=seed, weightCol="weight", tol=1e-3).fit(
            train_df
        )
        n_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        return n_empty_clusters, model.summary.trainingCost, centroids

    restarts = [partial(fit_kmeans, seed) for seed in range(_N_RESTARTS)]
    return min(run_concurrently(profiles.sparkSession, *restarts))[-1]
