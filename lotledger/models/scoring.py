"""Shared model utilities for binary classification and for publishing predictions with their quality metrics."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import clamp
from lotledger.operators.ordered import running_sum, with_window_measures_by_key
from lotledger.sources.scratch import materialize
from lotledger.sources.store import Store, Table

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 4096
_PENALTY_IN_EXAMPLES = 20


class ScoringResult(NamedTuple):
    """A model's predictions and a single row of quality metrics computed on held-out data."""

    predictions: DataFrame
    quality: DataFrame

    def publish(self, store: Store, name: str) -> DataFrame:
        """Overwrite the `<name>` and `<name>_quality` tables, log the metrics and return the stored predictions."""
        predictions_table = Table(name, self.predictions.schema)
        quality_table = Table(f"{name}_quality", self.quality.schema)
        with store.step() as step:
            step.replace(predictions_table, self.predictions)
            step.replace(quality_table, self.quality)
        log.info("Quality of %s: %s", name, store.read(quality_table).first().asDict())
        return store.read(predictions_table)


def bucketize(value: Column, width: float, min_bucket: int, max_bucket: int) -> Column:
    """Return the index of the value's fixed-width bucket. The outer buckets are unbounded, and nulls are preserved."""
    return clamp(F.floor(value / width), min_bucket, max_bucket)


def to_categorical_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to string columns, treating null as a separate category."""
    return [
        F.coalesce(value.cast("string"), F.lit("?")).alias(name)
        for name, value in features.items()
    ]


def predict_probability(
    training_rows: DataFrame,
    rows: DataFrame,
    features: list[str],
    label_col: str,
    probability_col: str,
) -> DataFrame:
    """Fit a logistic regression on the categorical `features` and add the predicted probability to `rows`.

    Training rows with the same features and label are first aggregated into one weighted row, so only that pass
    scales with the training set size. If either class is missing, every row gets the Laplace-smoothed positive rate.
    """
    weighted_rows = materialize(
        training_rows.groupBy(
            *features, F.col(label_col).cast("double").alias("label")
        ).count()
    )
    class_counts = dict(weighted_rows.groupBy("label").sum("count").collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        return rows.withColumn(
            probability_col, F.lit((class_counts.get(1.0, 0) + 1) / (total + 2))
        )

    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PENALTY_IN_EXAMPLES / total,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    scored = estimator.fit(hasher.transform(weighted_rows)).transform(
        hasher.transform(rows)
    )
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias(probability_col)
    )


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the exact ROC AUC and calibration metrics over rows with a non-null label."""
    counts_by_score = (
        predictions.dropna(subset=label_col)
        .groupBy(probability_col)
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
    )
    positives = F.col("hits").cast("double")
    negatives = F.col("misses")
    cumulative_counts = with_window_measures_by_key(
        counts_by_score, [], [probability_col], misses_so_far=running_sum(negatives)
    )
    negatives_below = F.col("misses_so_far") - negatives / 2
    num_examples = F.sum(F.col("hits") + negatives)
    return cumulative_counts.agg(
        F.coalesce(num_examples, F.lit(0)).alias("examples"),
        F.try_divide(
            F.sum(positives * negatives_below), F.sum(positives) * F.sum(negatives)
        ).alias("roc_area"),
        F.try_divide(F.sum(positives), num_examples).alias("actual_share"),
        F.try_divide(
            F.sum(F.col(probability_col) * (positives + negatives)), num_examples
        ).alias("mean_chance"),
    )
