"""Property valuation model using only location and description features."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.descriptions import area_m2, bedrooms, property_kind
from lotledger.functions.numbers import clamp
from lotledger.functions.text import fold
from lotledger.models.scoring import ScoringResult, to_categorical_columns
from lotledger.operators.ordered import position, with_window_measures_by_key
from lotledger.operators.skew import salted_join
from lotledger.operators.summaries import summarize
from lotledger.schema import ASSET_KEY
from lotledger.sources.scratch import materialize

NUM_FOLDS = 5
MIN_EXAMPLES = 10

# Smoothing pseudo-count that shrinks a location's premium towards that of its parent location.
_PRIOR_EXAMPLES = 1.0
# Clip log residuals at this bound; larger ones mostly come from misparsed decimal or thousands separators.
_MAX_RESIDUAL = 1.5
_TYPICAL_AREA_M2 = 70.0
_MAX_LOG_AREA = 10.0
_MAX_LOG_VALUE = 700.0


def estimate_appraisals(snapshot: DataFrame) -> ScoringResult:
    """Compute an out-of-fold appraisal prediction for every listing.

    The log value is modelled as a regression on property type, area and bedrooms, plus a hierarchical
    location premium (state, city, neighbourhood, street). Listings are split into five folds, and each
    fold is scored by a model trained on the other four.
    """
    listings = materialize(_assign_folds(_extract_features(snapshot)))
    num_examples = listings.dropna(subset="label").count()
    if num_examples < MIN_EXAMPLES:
        scored = listings.withColumn("estimated_value", F.lit(None).cast("double"))
    else:
        listings = materialize(
            _with_ridge_predictions(listings, penalty=0.2 / num_examples)
        )
        log_value = F.col("building_values")[F.col("fold")] + F.col("premium")
        scored = listings.join(
            _compute_location_premiums(listings), ASSET_KEY
        ).withColumn(
            "estimated_value", F.exp(clamp(log_value, -_MAX_LOG_VALUE, _MAX_LOG_VALUE))
        )
    predictions = materialize(
        scored.select(ASSET_KEY, "valor_avaliacao", "estimated_value")
    )
    return ScoringResult(predictions, _quality(predictions))


def _extract_features(snapshot: DataFrame) -> DataFrame:
    description = F.col("descricao")
    log_area = clamp(
        F.log(area_m2(description) / _TYPICAL_AREA_M2), -_MAX_LOG_AREA, _MAX_LOG_AREA
    )
    location_levels = [
        F.col("uf"),
        F.col("cidade"),
        F.col("bairro"),
        F.regexp_extract("endereco", r"\A[^,;]*", 0),
    ]
    featurized = snapshot.select(
        ASSET_KEY,
        "valor_avaliacao",
        F.log("valor_avaliacao").alias("label"),
        F.coalesce(log_area, F.lit(0.0)).alias("log_area"),
        *to_categorical_columns(
            {
                "kind": F.concat_ws("/", property_kind(description), log_area.isNull()),
                "bedrooms": bedrooms(description),
            }
        ),
        F.array(
            *(F.coalesce(fold(level), F.lit("")) for level in location_levels)
        ).alias("path"),
    )
    location_hashes = F.array(
        *(
            F.xxhash64(F.slice("path", 1, depth + 1))
            for depth in range(len(location_levels))
        )
    )
    return featurized.withColumn("places", location_hashes).drop("path")


def _assign_folds(listings: DataFrame) -> DataFrame:
    """Assign `fold` round-robin in hash order, separately for labelled and unlabelled rows so no fold is empty."""
    hashed = listings.withColumns(
        {"is_example": F.isnotnull("label"), "draw": F.xxhash64(ASSET_KEY)}
    )
    numbered = with_window_measures_by_key(
        hashed, ["is_example"], ["draw", ASSET_KEY], fold=position()
    )
    return numbered.select(
        *listings.columns, (F.col("fold") % NUM_FOLDS).cast("int").alias("fold")
    )


def _with_ridge_predictions(listings: DataFrame, penalty: float) -> DataFrame:
    """Add `building_values`, an array with the ridge regression prediction from each fold's model."""
    hasher = FeatureHasher(
        inputCols=["log_area", "kind", "bedrooms"],
        outputCol="features",
        numFeatures=256,
    )
    df = hasher.transform(listings)
    examples = df.dropna(subset="label")
    for holdout_fold in range(NUM_FOLDS):
        estimator = LinearRegression(
            regParam=penalty,
            standardization=False,
            predictionCol=f"value_{holdout_fold}",
        )
        df = estimator.fit(examples.filter(F.col("fold") != holdout_fold)).transform(df)
    fold_predictions = F.array(
        *(f"value_{holdout_fold}" for holdout_fold in range(NUM_FOLDS))
    )
    return df.select(
        ASSET_KEY,
        "valor_avaliacao",
        "label",
        "fold",
        "places",
        fold_predictions.alias("building_values"),
    )


def _compute_location_premiums(listings: DataFrame) -> DataFrame:
    """Compute each listing's location premium from the other folds' residuals at each location level."""
    residual = clamp(F.col("label") - F.col("value"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    residual_stats = (
        listings.dropna(subset="label")
        .select("*", F.posexplode("building_values").alias("held_out", "value"))
        .filter(F.col("held_out") != F.col("fold"))
        .select(
            F.col("held_out").alias("fold"),
            F.explode("places").alias("place"),
            residual.alias("residual"),
        )
        .groupBy("fold", "place")
        .agg(F.sum("residual").alias("total"), F.count("*").alias("examples"))
    )
    listing_locations = listings.select(
        ASSET_KEY, "fold", F.posexplode("places").alias("depth", "place")
    )
    with_stats = salted_join(
        listing_locations, residual_stats, ["fold", "place"], "left"
    ).fillna(0, ["total", "examples"])

    def smooth_premium(parent_premium: Column, stats: Column) -> Column:
        return (stats["total"] + _PRIOR_EXAMPLES * parent_premium) / (
            stats["examples"] + _PRIOR_EXAMPLES
        )

    stats_by_depth = F.sort_array(
        F.collect_list(F.struct("depth", "total", "examples"))
    )
    return with_stats.groupBy(ASSET_KEY).agg(
        F.aggregate(stats_by_depth, F.lit(0.0), smooth_premium).alias("premium")
    )


def _quality(predictions: DataFrame) -> DataFrame:
    """Compute the log-scale mean absolute error of the model and of a median baseline."""
    examples = predictions.filter(F.col("valor_avaliacao") > 0)
    median = summarize(examples, [], medians={"median": "valor_avaliacao"}).scalar()
    log_actual = F.log("valor_avaliacao")
    return examples.withColumn("median", median).agg(
        F.count("*").alias("examples"),
        F.avg(F.abs(F.log("estimated_value") - log_actual)).alias("model_error"),
        F.avg(F.abs(F.log("median") - log_actual)).alias("median_error"),
    )
