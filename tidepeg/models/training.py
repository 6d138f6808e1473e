"""Helpers for reproducible Spark ML training."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    rint,
)

from tidepeg.scratch import Staged, cached

Centroids = list[tuple[float, ...]]

SEED = 7

# Fitted values are rounded to this precision to remove floating-point differences caused by summation order.
PARAMETER_DECIMALS = 6

_ROWS_PER_PARTITION = 100_000


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort within partitions by a unique key, deriving the partition count from ``row_count``.

    Seeded sampling is only reproducible with the same layout, so it must depend on the data and not on the session.
    """
    return df.repartition(
        row_count // _ROWS_PER_PARTITION + 1, key
    ).sortWithinPartitions(key)


def fit_centroids(
    df: DataFrame, features: Sequence[Column], k: int, cell_size: float
) -> Centroids:
    """Fit at most ``k`` k-means centroids and return them in ascending order.

    Rows are first binned into a grid, and k-means runs on the cells weighted by row count. Every row contributes,
    but the input is scanned only once and iteration cost depends on the number of cells rather than rows.
    """
    cell = array(
        *[rint(feature / cell_size) * cell_size for feature in features]
    ).alias("cell")
    with Staged(df.groupBy(cell).count()) as grid:
        if not grid.rows:
            return []
        cells = repartition_deterministically(grid.frame, "cell", grid.rows).withColumn(
            "features", array_to_vector("cell")
        )
        with cached(cells):
            model = KMeans(
                k=k, weightCol="count", seed=SEED, maxIter=100, tol=cell_size / 10
            ).fit(cells)
    return sorted(
        tuple(centroid.round(PARAMETER_DECIMALS).tolist())
        for centroid in model.clusterCenters()
    )


def refine_centroids(
    df: DataFrame,
    features: Sequence[Column],
    centroids: Centroids,
    tolerance: float = 0.005,
) -> Centroids:
    """Refine grid-based centroids by running k-means iterations on the original rows.

    With the returned centroids, at most a ``tolerance`` fraction of rows are closer to another cluster's mean than
    to their own.
    """
    prev_centroids: Centroids = []
    while True:
        cluster_id = nearest_centroid(features, centroids)
        mean = array(
            *[F.round(avg(feature), PARAMETER_DECIMALS) for feature in features]
        ).alias("mean")
        reassigned_count = count_if(
            ~cluster_id.eqNullSafe(nearest_centroid(features, prev_centroids))
        ).alias("moved")
        cluster_stats = sorted(
            df.groupBy(cluster_id)
            .agg(mean, reassigned_count, count("*").alias("size"))
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        ):
            return prev_centroids
        prev_centroids = centroids
        centroids = [tuple(row.mean) for row in cluster_stats]


def nearest_centroid(features: Sequence[Column], centroids: Centroids) -> Column:
    """Return the index of the nearest centroid by Euclidean distance."""
    distances = array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        ]
    )
    return (
        array_position(distances, array_min(distances.cast("array<double>"))) - 1
    ).cast("int")
