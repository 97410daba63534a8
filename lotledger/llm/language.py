"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Spark counts document frequencies over all training texts. The weights are fitted on a bounded sample by
follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose L1 penalty keeps them sparse. Spark then
calibrates the probabilities by temperature scaling over all texts outside that sample.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.rows import unique_column_name
from lotledger.llm.texts import code_points, map_texts, run_starts, tally_texts
from lotledger.llm.training import (
    SampleLimits,
    draw_sample,
    is_held_out,
    minibatches,
    get_calibration_examples,
)

UNDETERMINED = "und"

_MULTIPLIER = np.uint32(0x9E3779B1)
_SECTION_CHARS = 1 << 18
_TEMPERATURES = np.geomspace(1 / 16, 16, 65)


@dataclass(frozen=True)
class NgramConfig:
    """Settings for lowercased character n-grams of lengths 1 to `longest`, hashed to `2**bits` features."""

    longest: int = 3
    bits: int = 18

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices in the full text and their counts."""
        text = text.lower()
        if len(text) <= _SECTION_CHARS:
            features = np.sort(self._starting_in_section(text, 0))
            starts = run_starts(features)
            return (
                features[starts].astype(np.intp),
                np.append(starts, len(features))[1:] - starts,
            )
        sections = (
            self._starting_in_section(text, start)
            for start in range(0, len(text), _SECTION_CHARS)
        )
        counts = sum(
            np.bincount(features, minlength=1 << self.bits) for features in sections
        )
        return np.flatnonzero(counts), counts[counts > 0]

    def _starting_in_section(self, text: str, start: int) -> np.ndarray:
        characters = code_points(
            text[start : start + _SECTION_CHARS + self.longest - 1]
        )
        hashes = [characters * _MULTIPLIER]
        for length in range(1, self.longest):
            hashes.append((hashes[-1][:-1] ^ characters[length:]) * _MULTIPLIER)
        return np.concatenate(
            [ngram_hashes[:_SECTION_CHARS] for ngram_hashes in hashes]
        ) >> np.uint32(32 - self.bits)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for the language classifier.

    `sample` limits the training sample, `steps` is the number of single-example updates, and one in every
    `reserve_one_in` texts is held out.
    """

    grams: NgramConfig = NgramConfig()
    sample: SampleLimits = SampleLimits(max_rows=4000, max_bytes=16 << 20)
    steps: int = 12_000
    rate: float = 4.0
    l1: float = 0.02
    l2: float = 0.05
    reserve_one_in: int = 10
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language classifier. `rows` maps features to rows of `weights`; all-zero features share row 0."""

    languages: tuple[str, ...]
    grams: NgramConfig
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return one uncalibrated logit per language."""
        features, values = _tf_idf(text, self.grams, self.idf)
        return (values @ self.weights.take(self.rows[features], axis=0)).astype(float)

    def predict(self, data: bytes) -> tuple[str, float]:
        """Return the most likely language of a text and its probability."""
        text = data.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on rows with a non-null `lang` and a letter in `text`. With no such rows, the model has no languages."""
    valid_docs = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    examples = valid_docs.select("text", F.col("lang").alias("label"))
    in_holdout = is_held_out(config.reserve_one_in)
    sample = draw_sample(examples.filter(~in_holdout), config.sample, config.seed)
    if not sample.texts:
        sample = draw_sample(examples, config.sample, config.seed)
    languages = tuple(sorted(set(sample.labels)))
    idf = _inverse_document_frequencies(examples, config.grams)

    weights = _fit(
        sample.texts, [languages.index(label) for label in sample.labels], idf, config
    )
    is_nonzero = weights.any(axis=1)
    sparse_weights = np.vstack([np.zeros_like(weights[:1]), weights[is_nonzero]])
    model = LanguageModel(
        languages,
        config.grams,
        idf,
        (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32),
        sparse_weights,
    )
    return replace(
        model,
        temperature=_calibrate_temperature(
            model, *get_calibration_examples(examples, sample)
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite `lang_pred` and its probability `lang_score`, predicted from the full `text`.

    The result is `und` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically by language. All rows are preserved and no shuffle is required.
    """
    prediction_col = unique_column_name(docs, "guess")
    fields = pa.struct([("lang_pred", pa.string()), ("lang_score", pa.float64())])
    predictions = docs.withColumn(
        prediction_col, map_texts("text", model.predict, fields)
    )
    return predictions.withColumns(
        {field.name: F.col(prediction_col)[field.name] for field in fields}
    ).drop(prediction_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the original rows whose language is identified with a probability of at least `min_score`."""
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score)
    ).select("row.*")


def _tf_idf(
    text: str, ngram_config: NgramConfig, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = ngram_config.count(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, values / (np.sqrt(values @ values) or 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _inverse_document_frequencies(
    examples: DataFrame, ngram_config: NgramConfig
) -> np.ndarray:
    def accumulate_counts(doc_counts: np.ndarray, data: bytes) -> None:
        doc_counts[ngram_config.count(data.decode(errors="replace"))[0]] += 1
        doc_counts[-1] += 1

    doc_counts = tally_texts(examples, (1 << ngram_config.bits) + 1, accumulate_counts)
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _fit(
    texts: list[bytes],
    targets: list[int],
    idf: np.ndarray,
    config: LanguageTrainingConfig,
) -> np.ndarray:
    """Fit with FTRL-Proximal, deriving each weight in closed form from its linear and squared gradient accumulators."""

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        soft_thresholded = linear - linear.clip(-config.l1, config.l1)
        return -soft_thresholded / ((1 + np.sqrt(squared)) / config.rate + config.l2)

    linear_acc, squared_acc = np.zeros((2, len(idf), len(set(targets))), np.float32)
    batches = (
        minibatches(len(texts), 1, config.steps, np.random.default_rng(config.seed))
        if texts
        else ()
    )
    for (example_idx,) in batches:
        features, values = _tf_idf(
            texts[example_idx].decode(errors="replace"), config.grams, idf
        )
        linear, squared = linear_acc.take(features, axis=0), squared_acc.take(
            features, axis=0
        )
        weights = compute_weights(linear, squared)
        errors = _softmax(values @ weights)
        errors[targets[example_idx]] -= 1
        gradient = np.outer(values, errors)
        squared_acc[features] = new_squared = squared + gradient**2
        linear_acc[features] = (
            linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(squared)) / config.rate * weights
        )
    return compute_weights(linear_acc, squared_acc)


def _calibrate_temperature(
    model: LanguageModel, examples: DataFrame, class_weights: dict[str, float]
) -> float:
    """Return the temperature that minimises log loss.

    Label smoothing equivalent to one example keeps the temperature away from 0 when every prediction is correct.
    """

    def accumulate_loss_terms(sums: np.ndarray, data: bytes, label: str) -> None:
        logits = model.logits(data.decode(errors="replace"))
        sums[:3] += class_weights[label] * np.array(
            [1, logits[model.languages.index(label)], logits.mean()]
        )
        sums[3:] += class_weights[label] * np.logaddexp.reduce(
            logits[:, None] / _TEMPERATURES
        )

    sums = tally_texts(examples, 3 + len(_TEMPERATURES), accumulate_loss_terms, "label")
    total_weight, true_logit_sum, mean_logit_sum = sums[:3]
    if not total_weight or len(model.languages) < 2:
        return 1.0
    smoothing = 1 / (total_weight + 1)
    return float(
        _TEMPERATURES[
            (
                sums[3:]
                - ((1 - smoothing) * true_logit_sum + smoothing * mean_logit_sum)
                / _TEMPERATURES
            ).argmin()
        ]
    )
