"""Patient segmentation by clinic usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.plans import links
from wardflow.workspace import materialize, materialize_measured

_COUNT_COLUMNS = ("n_visits", "n_diagnoses", "n_medications")


def segment_patients_by_usage(
    patients: DataFrame, patient_links: DataFrame, n_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each patient's distinct link counts and a k-means `segment` fitted on the log counts.

    Many patients have identical counts, so clustering runs on the distinct combinations, weighted
    by frequency. Segments are numbered from lowest to highest usage.
    """
    link_counts = (
        patient_links.distinct().groupBy("patient_id").agg(*links.counts_by_kind())
    )
    usage = materialize(
        patients.select("patient_id").join(link_counts, "patient_id", "left").fillna(0)
    )
    weighted_points, metrics = materialize_measured(
        usage.groupBy(*_COUNT_COLUMNS).count().sortWithinPartitions(*_COUNT_COLUMNS),
        points=F.count("*"),
    )
    if metrics["points"] < 2:
        return usage.withColumn("segment", F.lit(0))

    kmeans = KMeans(k=n_segments, weightCol="count", seed=seed, maxIter=100, tol=1e-3)
    model = kmeans.fit(
        weighted_points.withColumn(
            "features", array_to_vector(F.array(*_feature_columns()))
        )
    )
    centers = sorted(
        (center.round(6).tolist() for center in model.clusterCenters()), key=sum
    )
    center_distances = [
        F.struct(
            _squared_distance(center).alias("distance"), F.lit(index).alias("number")
        )
        for index, center in enumerate(centers)
    ]
    return usage.withColumn(
        "segment", F.array_min(F.array(*center_distances)).getField("number")
    )


def _feature_columns() -> list[Column]:
    return [F.log1p(name) for name in _COUNT_COLUMNS]


def _squared_distance(center: list[float]) -> Column:
    return sum(
        (feature - coord) * (feature - coord)
        for feature, coord in zip(_feature_columns(), center)
    )
