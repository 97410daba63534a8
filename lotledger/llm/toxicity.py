"""Toxicity scoring with a convolutional network and per-language thresholds.

The network is trained on a bounded sample. Its accuracy varies by language, so Spark scores all examples outside
that sample and counts them by language and logit. Each language's threshold is calibrated to the logit at which
half of its texts are toxic. The language is always detected from the text itself.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    train_language_model,
)
from lotledger.llm.text_cnn import NetworkTrainingConfig, TextNetwork, fit_network
from lotledger.llm.texts import map_texts
from lotledger.llm.training import (
    SampleLimits,
    draw_sample,
    is_held_out,
    sigmoid,
    get_calibration_examples,
)

TOXICITY = pa.struct(
    [("score", pa.float64()), ("language", pa.string()), ("logit", pa.float64())]
)

_BINS_PER_LOGIT = 8
_MAX_LOGIT = 32.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. `sample` limits the network's training set, and one in `reserve_one_in` texts is held out.

    All texts outside the training set are used for calibration.
    """

    sample: SampleLimits = SampleLimits(max_rows=8000, max_bytes=24 << 20)
    network: NetworkTrainingConfig = NetworkTrainingConfig()
    language: LanguageTrainingConfig = LanguageTrainingConfig()
    reserve_one_in: int = 5
    seed: int = 0


@dataclass(frozen=True)
class Thresholds:
    """Per-language logits that map to a score of 0.5, defaulting to `common`. `slope` sets the sigmoid's steepness."""

    slope: float = 1.0
    common: float = 0.0
    by_language: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class ToxicityModel:
    """A network and its thresholds, or a `constant` score with no network if either label was missing in training."""

    languages: LanguageModel
    network: TextNetwork | None
    thresholds: Thresholds = field(default_factory=Thresholds)
    constant: float = 0.0

    def predict(self, data: bytes) -> tuple[float, str, float | None]:
        """Return the calibrated score, detected language and raw logit for a text."""
        language = self.languages.predict(data)[0]
        if self.network is None:
            return self.constant, language, None
        logit = self.network.logit(data)
        threshold = self.thresholds.by_language.get(language, self.thresholds.common)
        return (
            float(sigmoid(self.thresholds.slope * (logit - threshold))),
            language,
            logit,
        )


def train_toxicity_model(
    examples: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train a model on `text`, `label` (1 = toxic) and `lang`, which is only used to train language detection.

    With a single class the model always returns that label; with no labels it returns 0. Without any `lang` values,
    all texts share one threshold.
    """
    language_model = train_language_model(examples, config.language)
    is_holdout = is_held_out(config.reserve_one_in)
    sample = draw_sample(examples.filter(~is_holdout), config.sample, config.seed)
    if len(set(sample.labels)) < 2:
        return ToxicityModel(language_model, None, constant=float(any(sample.labels)))

    model = ToxicityModel(
        language_model,
        fit_network(sample.texts, sample.labels, config.network, config.seed),
    )
    clipped_logit = F.greatest(
        F.lit(-_MAX_LOGIT), F.least(F.lit(_MAX_LOGIT), "toxicity.logit")
    )
    calibration_df, weights = get_calibration_examples(examples, sample)
    bins = score_toxicity(calibration_df, model).groupBy(
        "toxicity.language",
        (F.round(clipped_logit * _BINS_PER_LOGIT) / _BINS_PER_LOGIT).alias("logit"),
        "label",
    )
    weighted_bins = [
        (language, logit, count * weights[label], count * weights[label] * label)
        for language, logit, label, count in sorted(bins.count().collect())
    ]
    return replace(model, thresholds=calibrate(weighted_bins))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `toxicity`, a struct of `score` (toxic if >= 0.5), `language` and `logit`.

    The convolution covers every word, with no truncation. Null and empty texts are scored as having no words.
    Identical texts get identical scores, all rows are preserved, and no shuffle is required.
    """
    return docs.withColumn("toxicity", map_texts("text", model.predict, TOXICITY))


def calibrate(bins: list[tuple[str, float, float, float]]) -> Thresholds:
    """Fit Platt scaling with per-language offsets to (language, logit, total count, toxic count) bins.

    A unit Gaussian prior shrinks languages with few examples towards the common threshold.
    """
    if not bins:
        return Thresholds()
    bin_languages, logits, counts, toxic_counts = map(np.array, zip(*bins))
    languages = np.unique(bin_languages)
    design = np.column_stack(
        [logits, np.ones(len(bins)), bin_languages[:, None] == languages]
    )
    coefs = prior = np.eye(design.shape[1])[0]

    def loss(params: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, design @ params)
            - toxic_counts @ design @ params
            + np.square(params - prior).sum() / 2
        )

    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (counts * probs * (1 - probs)) @ design + np.eye(
            len(prior)
        )
        newton_step = np.linalg.solve(
            hessian, (counts * probs - toxic_counts) @ design + coefs - prior
        )
        coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(20)), key=loss
        )

    slope, intercept, *offsets = coefs.tolist()
    slope = max(slope, 1e-3)
    by_language = {
        language: -(intercept + offset) / slope
        for language, offset in zip(languages.tolist(), offsets)
    }
    return Thresholds(slope, -intercept / slope, by_language)
