"""Price drop prediction model for recent offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import fold
from lotledger.history.timeline import with_timeline_measures
from lotledger.models.scoring import (
    ScoringResult,
    bucketize,
    to_categorical_columns,
    evaluate_predictions,
    predict_probability,
)
from lotledger.operators.ordered import lead_struct, position, lag_struct
from lotledger.schema import ASSET_KEY
from lotledger.sources.scratch import materialize

HORIZON_DAYS = 30
SCORING_WINDOW_DAYS = 120


def predict_price_drops(history: DataFrame) -> ScoringResult:
    """Predict the probability that an offer's next change is a price drop within 30 days.

    Offers from the last 120 days are scored, using features from each offer and those before it. The model
    trains only on offers whose labels were known before the scoring window, so evaluation is out-of-time.
    """
    timeline = with_timeline_measures(
        history,
        before=lag_struct("preco", "modalidade", "observed_date"),
        after=lead_struct("preco", "observed_date"),
        offer_no=position(),
    )
    stage = fold(F.col("modalidade"))
    price_direction = F.signum(F.col("preco") - F.col("before.preco"))
    features = {
        "stage": stage,
        "arrival": F.concat_ws(
            "/",
            stage,
            price_direction,
            F.col("modalidade") == F.col("before.modalidade"),
        ),
        "offer_band": bucketize(F.col("offer_no"), 1, 1, 6),
        "discount_band": bucketize(F.col("desconto"), 10, -1, 7),
        "wait_band": bucketize(
            F.datediff("observed_date", "before.observed_date"), 20, 0, 4
        ),
    }
    days_to_next_change = F.datediff("after.observed_date", "observed_date")
    is_price_drop = (F.col("after.preco") < F.col("preco")) & (
        days_to_next_change <= HORIZON_DAYS
    )
    end_date = history.agg(F.max("observed_date")).scalar()
    offers = materialize(
        timeline.filter(F.col("preco") > 0).select(
            ASSET_KEY,
            "observed_at",
            F.coalesce(is_price_drop, F.lit(False)).alias("dropped"),
            F.datediff(end_date, "observed_date").alias("age"),
            *to_categorical_columns(features),
        )
    )

    age = F.col("age")
    training_set = offers.filter(age >= SCORING_WINDOW_DAYS + HORIZON_DAYS)
    scoring_set = offers.filter(age < SCORING_WINDOW_DAYS)
    scored = predict_probability(
        training_set, scoring_set, list(features), "dropped", "drop_chance"
    )
    known_label = F.when(age >= HORIZON_DAYS, F.col("dropped"))
    predictions = materialize(
        scored.select(
            ASSET_KEY, "observed_at", known_label.alias("dropped"), "drop_chance"
        )
    )
    return ScoringResult(
        predictions, evaluate_predictions(predictions, "dropped", "drop_chance")
    )
