"""Farm similarity and clustering by crop mix, normalized for farm size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
)

from furrow.layout import CROP_COLUMNS
from furrow.operators.neighbours import nearest_neighbours
from furrow.operators.reshape import pivot_sum
from furrow.operators.sampling import DEFAULT_SEED
from furrow.plans.records import cultivated_crops
from furrow.sources.extracts import Extracts
from furrow.workspace import materialize, save_table

# Limit partition size: k-means caches vectors uncompressed and rescans them on every iteration.
PROFILES_PER_TASK = 200_000


def _normalized_crop_profiles(
    crops: DataFrame, keys: Sequence[str], norm_sql: str
) -> DataFrame:
    """Pivot hectares by crop for each key and divide them by the SQL expression ``norm_sql``."""
    hectares = pivot_sum(crops, keys, "crop_name", "ha", CROP_COLUMNS)
    share_exprs = (f"{crop} / norm AS {crop}" for crop in CROP_COLUMNS)
    return hectares.withColumn("norm", expr(norm_sql)).selectExpr(*keys, *share_exprs)


def _euclidean_norm_sql(coordinates: Sequence[str]) -> str:
    """Build SQL for the Euclidean norm, using ``hypot`` to avoid overflow and underflow."""
    return reduce("hypot({}, {})".format, coordinates)


def similar_farms(extracts: Extracts, num_peers: int = 5) -> DataFrame:
    """Return each farm's nearest peers by cosine similarity of crop hectares over all years."""
    profiles = _normalized_crop_profiles(
        cultivated_crops(extracts), ["farm_no"], _euclidean_norm_sql(CROP_COLUMNS)
    )
    vectors = profiles.select(
        col("farm_no").alias("id"), array(*CROP_COLUMNS).alias("vector")
    )
    return nearest_neighbours(vectors, num_peers).toDF(
        "farm_no", "place", "peer_farm_no", "similarity"
    )


def cluster_farm_profiles(
    extracts: Extracts, output: str, clusters: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster farm-years into farming types by k-means on their crop shares.

    Each cluster's mean profile and size are written to ``output``. ``distance`` is the Euclidean
    distance to the mean of the rows in the final cluster assignment.
    """
    keys = ["farm_no", "survey_year"]
    crops = cultivated_crops(extracts).filter(isnotnull("survey_year"))
    profiles = materialize(
        _normalized_crop_profiles(crops, keys, " + ".join(CROP_COLUMNS)), "profiles"
    )
    if not (profile_count := profiles.count()):
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(array(*CROP_COLUMNS)))
        kmeans = KMeans(
            k=clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster"
        )
        num_partitions = profile_count // PROFILES_PER_TASK
        needs_repartition = (
            num_partitions > profiles.sparkSession.sparkContext.defaultParallelism
        )
        training_df = (
            vectors.repartition(num_partitions, *keys) if needs_repartition else vectors
        )
        assignments = kmeans.fit(training_df).transform(vectors)

    cluster_stats = assignments.groupBy("cluster").agg(
        count("*").alias("farm_years"),
        *(avg(crop).alias(crop) for crop in CROP_COLUMNS),
    )
    saved_stats = save_table(cluster_stats, output, "farming_types")
    centroids = saved_stats.select("cluster", array(*CROP_COLUMNS).alias("centre"))
    offsets = [f"{crop} - centre[{index}]" for index, crop in enumerate(CROP_COLUMNS)]
    # Safe to broadcast: there are at most ``clusters`` centroids.
    return assignments.join(broadcast(centroids), "cluster", "left").selectExpr(
        *keys, "cluster", f"{_euclidean_norm_sql(offsets)} AS distance"
    )
