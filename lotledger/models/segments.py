"""Cluster listings into market segments by price, appraisal and discount."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.schema import ASSET_KEY
from lotledger.sources.scratch import materialize

_FEATURE_COLUMNS = ("log_price", "log_appraisal", "discount")


def segment_listings(
    snapshot: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return the k-means segment, segment size and centroid distance for each listing with complete pricing data."""
    valid_listings = snapshot.filter(
        (F.col("preco") > 0) & (F.col("valor_avaliacao") > 0)
    ).dropna(subset="desconto")
    raw_features = valid_listings.select(
        ASSET_KEY, F.log("preco"), F.log("valor_avaliacao"), "desconto"
    ).toDF(ASSET_KEY, *_FEATURE_COLUMNS)
    points = _standardize_features(materialize(raw_features))
    if points.isEmpty():
        assignments = points.withColumn("segment_no", F.lit(1))
    else:
        vectors = points.withColumn(
            "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.02).fit(vectors)
        assignments = model.transform(vectors).select(
            *points.columns, (F.col("prediction") + 1).alias("segment_no")
        )

    centroids = assignments.groupBy("segment_no").agg(
        F.count("*").alias("segment_size"),
        F.struct(
            *(F.avg(feature).alias(feature) for feature in _FEATURE_COLUMNS)
        ).alias("centre"),
    )
    distance = F.sqrt(
        sum(
            F.pow(F.col(feature) - F.col("centre")[feature], 2)
            for feature in _FEATURE_COLUMNS
        )
    )
    # Safe to broadcast: there is only one row per segment.
    with_centroids = assignments.join(F.broadcast(centroids), "segment_no")
    return with_centroids.select(
        ASSET_KEY, "segment_no", "segment_size", distance.alias("centre_distance")
    )


def _standardize_features(points: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features are set to 0."""
    stat_exprs = (
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in _FEATURE_COLUMNS
    )
    stats = points.agg(*stat_exprs).first()
    scaled = {
        feature: (
            (F.col(feature) - mean) / stddev if has_variance and stddev else F.lit(0.0)
        )
        for feature, (mean, stddev, has_variance) in zip(_FEATURE_COLUMNS, stats)
    }
    return points.withColumns(scaled)
