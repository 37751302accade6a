"""Vehicle segmentation using k-means clustering."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymill.models import NotConvergedError
from policymill.sources.scratch import materialize

SEGMENT_COLUMNS = ("Power", "Cylinder_capacity", "Weight", "Value_vehicle")


def _standardized_logarithms(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    stats = [
        F.struct(
            F.avg(F.log(name)), F.stddev_pop(F.log(name)), F.min(name) < F.max(name)
        )
        for name in columns
    ]
    return [
        (F.log(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, df.agg(*stats).first())
    ]


def segment_vehicles(
    vehicles_df: DataFrame,
    num_segments: int = 8,
    columns: Sequence[str] = SEGMENT_COLUMNS,
    seed: int = 42,
    max_steps: int = 300,
) -> DataFrame:
    """Assign a `segment`, numbered from small vehicles to large, to dimension rows whose `columns` are all positive.

    Distances are computed on standardized logarithms, so doubling the weight has the same effect for a
    motorbike as for a van.
    """
    df = materialize(
        vehicles_df.select("vehicle_id", *columns).where(
            reduce(and_, [F.col(n) > 0 for n in columns])
        )
    )
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0))

    features = _standardized_logarithms(df, columns)
    # Many vehicles share the same specifications, so cluster the distinct points, weighted by count.
    counts_df = df.groupBy(*columns).count()
    points_df = materialize(
        counts_df.select(array_to_vector(F.array(*features)).alias("features"), "count")
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        solver="row",
        maxIter=max_steps + 1,
        tol=0.01,
    ).fit(points_df)
    if model.summary.numIter > max_steps:
        raise NotConvergedError(f"the segments still move after {max_steps} steps")
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )

    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return df.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
