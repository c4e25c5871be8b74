"""Test k-means clustering of many farm crop profiles. All crop records are synthetic."""

from furrow.layout import CROP_NAMES
from furrow.models import crop_mix
from furrow.sources.extracts import Extracts


def test_kmeans_partition_count_scales_with_profile_count(spark, monkeypatch, tmp_path):
    def spy_fit(kmeans, vectors_df):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        return original_fit(kmeans, vectors_df)

    partition_counts = []
    original_fit = crop_mix.KMeans.fit
    expected_partitions = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(crop_mix.KMeans, "fit", spy_fit)
    monkeypatch.setattr(crop_mix, "PROFILES_PER_TASK", 50)
    first_label, second_label, *_ = {
        name: label for label, name in CROP_NAMES.items()
    }.values()
    crops_df = spark.sql(
        f"""SELECT id AS farm_no, 2021 AS survey_year, IF(id % 2 = 0, :one, :other) AS crop_label,
        '1.5' AS ha FROM range({50 * expected_partitions})""",
        {"one": first_label, "other": second_label},
    )
    clustered_df = crop_mix.cluster_farm_profiles(
        Extracts(lambda name: crops_df), str(tmp_path), clusters=2
    )
    assert partition_counts == [expected_partitions]
    assignments = (
        clustered_df.selectExpr("farm_no % 2", "cluster", "distance")
        .distinct()
        .collect()
    )
    assert sorted((row.cluster, row.distance) for row in assignments) == [
        (0, 0),
        (1, 0),
    ]
