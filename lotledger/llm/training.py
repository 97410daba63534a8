"""Shared classifier training utilities: labelled examples, bounded sampling and an optimizer."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.texts import utf8
from lotledger.operators.skew import lookup_join
from lotledger.sources.scratch import materialize

MAX_CLASSES = 256

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample, which also bound the amount of text collected to the driver.

    Texts larger than an eighth of `max_bytes` are excluded from training but are still scored normally.
    """

    max_rows: int
    max_bytes: int


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their labels. `population` is the distinct text count per label before sampling."""

    texts: list[bytes]
    labels: list[Any]
    population: dict[Any, int]

    @property
    def log_odds_correction(self) -> float:
        """The offset that adjusts a logit fitted on this binary sample to the population's class prior."""
        return math.log(
            self.population[1]
            / self.population[0]
            * self.labels.count(0)
            / self.labels.count(1)
        )


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, *extra_columns: str
) -> DataFrame:
    """Return `text`, `label` and `extra_columns` for documents with 0 or 1 in `label_column`; 1 takes precedence."""
    doc_labels = (
        labels.filter(F.col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_column).cast("int").alias("label"))
    )
    return materialize(
        lookup_join(
            docs.select("doc_id", "text", *extra_columns), doc_labels, ["doc_id"]
        ).drop("doc_id")
    )


def is_held_out(num_buckets: int) -> Column:
    """Flag one in `num_buckets` texts as held out for calibration. Duplicate texts fall in the same split."""
    return F.pmod(F.hash(utf8("text")), F.lit(num_buckets)) == 0


def draw_sample(examples: DataFrame, limits: SampleLimits, seed: int) -> Sample:
    """Sample distinct (`text`, `label`) examples within the limits, balancing classes as far as their sizes allow.

    Sampling is based on a hash of the text, so it is unaffected by duplicates or partitioning.
    """
    text = utf8("text")
    keyed = examples.select(
        "label",
        text.alias("text"),
        F.xxhash64(F.lit(seed), text).alias("key"),
        F.octet_length(text).alias("bytes"),
    ).filter(F.isnotnull("label") & (F.col("bytes") <= limits.max_bytes // 8))
    keys = materialize(keyed.drop("text").distinct())
    population = dict(keys.groupBy("label").count().head(MAX_CLASSES + 1))
    if len(population) > MAX_CLASSES:
        raise ValueError(f"The examples have more than {MAX_CLASSES} different labels.")
    if not population:
        return Sample([], [], {})

    class_size = F.create_map(
        *(F.lit(item) for entry in population.items() for item in entry)
    )[F.col("label")]
    approx_rank = ((F.col("key") / 2.0**64 + 0.5) * class_size).alias("turn")
    # `turn` approximates the rank within a class, so rows far beyond the limit can be pruned before sorting.
    candidates = keys.select(approx_rank, "label", "key", "bytes").filter(
        F.col("turn") < 2 * limits.max_rows + 100
    )
    ranked = candidates.orderBy("turn", "label").limit(limits.max_rows).toArrow()
    within_budget = ranked.slice(
        0,
        np.searchsorted(
            np.cumsum(ranked["bytes"].to_numpy()), limits.max_bytes, "right"
        ),
    )
    sampled_keys = F.broadcast(examples.sparkSession.createDataFrame(within_budget))
    rows = (
        keyed.join(sampled_keys, ["label", "key", "bytes"])
        .select("turn", "label", "text")
        .distinct()
        .toArrow()
    )
    sorted_rows = sorted(zip(*(column.to_pylist() for column in rows.columns)))
    return Sample(
        [text for _, _, text in sorted_rows],
        [label for _, label, _ in sorted_rows],
        population,
    )


def get_calibration_examples(
    examples: DataFrame, sample: Sample
) -> tuple[DataFrame, dict[Any, float]]:
    """Return the examples whose label is in the sample but whose text is not, along with their class weights.

    Balanced sampling depletes rare classes more than common ones. The weights average 1 and restore each class's
    proportion in the full set of examples.
    """
    digests = pa.array(
        [hashlib.sha256(text).hexdigest() for text in set(sample.texts)], pa.string()
    )
    train_digests = F.broadcast(
        examples.sparkSession.createDataFrame(pa.table({"fitted": digests}))
    )
    eligible = examples.select("text", "label").filter(
        F.col("label").isin(*set(sample.labels))
    )
    joined = eligible.join(
        train_digests, F.sha2(utf8("text"), 256) == F.col("fitted"), "left"
    )

    class_counts = joined.groupBy("label").agg(
        F.count("*").alias("total"), F.count_if(F.isnull("fitted")).alias("unfitted")
    )
    counts = class_counts.filter(F.col("unfitted") > 0).collect()
    total_count = sum(row.total for row in counts)
    calibration_count = sum(row.unfitted for row in counts)
    weights = {
        row.label: (row.total / total_count) / (row.unfitted / calibration_count)
        for row in counts
    }
    return joined.filter(F.isnull("fitted")).drop("fitted"), weights


def minibatches(
    num_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Return `steps` batches of example indices, sampled without replacement within each epoch."""
    indices = np.concatenate(
        [
            rng.permutation(num_examples)
            for _ in range(math.ceil(steps * batch_size / num_examples))
        ]
    )
    return iter(indices[: steps * batch_size].reshape(steps, batch_size))


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimizer with decoupled weight decay. Updates the parameters in place."""

    def __init__(
        self, parameters: Parameters, rate: float, weight_decay: float
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        """Apply one optimization step to all parameters."""
        self._steps += 1
        for name, param in self._parameters.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradients[name] - exp_avg)
            exp_avg_sq += 0.001 * (gradients[name] ** 2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-8)
            )
            param -= self._rate * (update + self._decay * param)
