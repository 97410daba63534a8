"""Delisting risk model for listed assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.descriptions import property_kind
from lotledger.functions.text import fold
from lotledger.functions.times import end_of_day
from lotledger.models.scoring import (
    ScoringResult,
    bucketize,
    to_categorical_columns,
    evaluate_predictions,
    predict_probability,
)
from lotledger.operators.asof import asof_join
from lotledger.schema import ASSET_KEY
from lotledger.sources.scratch import materialize

HORIZON_DAYS = 60


def predict_delistings(assets: DataFrame, history: DataFrame) -> ScoringResult:
    """Predict the probability that each asset listed 60 days before the data ends is delisted by the end date.

    The data is split into 60-day periods, counting back from the end date. Every asset listed at the
    start of a period is an example, with point-in-time features as of that day. The model trains on the
    earlier periods, whose labels were known at the cutoff, and scores the latest one.
    """
    end_date = F.lit(assets.agg(F.max("last_seen")).first()[0]).cast("date")
    latest_period = F.greatest(
        F.lit(1), F.ceil(F.datediff(end_date, "last_seen") / HORIZON_DAYS)
    ).cast("int")
    earliest_period = F.floor(F.datediff(end_date, "first_seen") / HORIZON_DAYS).cast(
        "int"
    )
    cutoff = F.col("cutoff_date")
    asset_periods = (
        assets.filter(latest_period <= earliest_period)
        .select(
            ASSET_KEY,
            "first_seen",
            "last_seen",
            property_kind(F.col("descricao")).alias("kind"),
        )
        .withColumn("period", F.explode(F.sequence(latest_period, earliest_period)))
        .withColumn("cutoff_date", F.date_sub(end_date, F.col("period") * HORIZON_DAYS))
        .withColumn("known_until", end_of_day(cutoff))
    )
    offers = history.select(
        ASSET_KEY, "observed_at", "observed_date", "desconto", "modalidade"
    )
    features = {
        "kind": F.col("kind"),
        "stage": fold(F.col("current.modalidade")),
        "discount_band": bucketize(F.col("current.desconto"), 10, -1, 7),
        "age_band": bucketize(F.datediff(cutoff, "first_seen"), 30, 0, 4),
        "quiet_band": bucketize(F.datediff(cutoff, "current.observed_date"), 30, 0, 3),
    }
    is_delisted = F.col("last_seen") < F.date_add(cutoff, HORIZON_DAYS)
    with_offers = asof_join(
        asset_periods, offers, [ASSET_KEY], "known_until", "observed_at"
    )
    examples = materialize(
        with_offers.select(
            ASSET_KEY,
            cutoff,
            "period",
            is_delisted.alias("delisted"),
            *to_categorical_columns(features)
        )
    )

    training_set = examples.filter(F.col("period") > 1)
    scoring_set = examples.filter(F.col("period") == 1)
    scored = predict_probability(
        training_set, scoring_set, list(features), "delisted", "delisting_chance"
    )
    predictions = materialize(
        scored.select(ASSET_KEY, cutoff, "delisted", "delisting_chance")
    )
    return ScoringResult(
        predictions, evaluate_predictions(predictions, "delisted", "delisting_chance")
    )
