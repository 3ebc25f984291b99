"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starkeep.functions.clock import truncate_to_day
from starkeep.model.table import MONEY_SUM
from starkeep.plans.sales.orders import get_shipped_orders
from starkeep.sources.readers import Source
from starkeep.sources.scratch import materialize

MEASURES = ("recency_days", "order_count", "spend")

Centres = list[list[float]]


def _scaled_features(profiles: DataFrame) -> Column:
    """Return the log-transformed, standardized MEASURES as an array. Constant measures become 0."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in MEASURES
    ]
    stats = profiles.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    ).first()
    scaled = [
        (x - mean) / stddev if varies else lit(0.0)
        for x, (mean, stddev, varies) in zip(log_features, stats, strict=True)
    ]
    return array(*scaled)


def _nearest_centre(centres: Centres) -> Column:
    """Return the squared ``distance`` and ``segment`` index of the centre nearest to ``point``."""

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centre)
        )

    candidates = (
        struct(
            squared_distance(centre).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centre in enumerate(centres)
    )
    return array_min(array(*candidates))


def reseed_empty_clusters(
    points: DataFrame, centres: Centres, num_clusters: int
) -> Centres:
    """Return ``num_clusters`` centres such that no cluster is empty.

    Requires at least that many distinct points. The centre of an empty cluster is replaced by the
    point farthest from its assigned centre. A reseeded cluster always keeps that point, so the
    loop terminates after at most ``num_clusters`` replacements.
    """
    while True:
        nearest = _nearest_centre(centres)
        farthest = F.max(struct(nearest["distance"], "point"))
        farthest_by_segment = dict(
            points.groupBy(nearest["segment"]).agg(farthest).collect()
        )
        centres = [centres[segment] for segment in sorted(farthest_by_segment)]
        if len(centres) == num_clusters:
            return centres
        centres.append(max(farthest_by_segment.values()).point)


def _assign_segments(features: DataFrame, num_segments: int) -> DataFrame:
    """Cluster rows by running k-means on the distinct ``point`` values, weighted by row count."""
    points = features.groupBy("point").count()
    first_points = sorted(row.point for row in points.take(num_segments + 1))
    if len(first_points) <= num_segments:
        point_index = array_position(lit(first_points), col("point")) - 1
        return features.withColumn("segment", point_index.cast("int"))

    kmeans = KMeans(k=num_segments, weightCol="count", tol=0.02, maxIter=50, seed=0)
    model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
    centres = reseed_empty_clusters(
        points, [centre.tolist() for centre in model.clusterCenters()], num_segments
    )
    return features.withColumn("segment", _nearest_centre(centres)["segment"])


def customer_segments(source: Source, num_segments: int) -> DataFrame:
    """Return each buyer's MEASURES and ``segment``.

    Recency is relative to the latest shipped order across all customers.
    """
    buyers = materialize(
        get_shipped_orders(source)
        .groupBy("customer_id")
        .agg(
            F.max(truncate_to_day("order_date")).alias("last_day"),
            count("*").alias("order_count"),
            F.sum("subtotal").cast(MONEY_SUM).alias("spend"),
        )
    )
    (latest_order_date,) = buyers.agg(F.max("last_day")).first()
    profiles = buyers.withColumn(
        "recency_days", datediff(lit(latest_order_date), "last_day")
    )
    if latest_order_date is None:
        return profiles.select("customer_id", *MEASURES, lit(0).alias("segment"))

    features = profiles.withColumn("point", _scaled_features(profiles))
    return _assign_segments(features, num_segments).select(
        "customer_id", *MEASURES, "segment"
    )
