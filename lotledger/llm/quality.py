"""Quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. A small network encodes every passage, gated
attention learns a weight for each one, and the score is computed from the attention-weighted encoding.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.llm.texts import hash_words, map_texts, split_sections
from lotledger.llm.training import (
    Adam,
    Parameters,
    SampleLimits,
    draw_sample,
    minibatches,
    sigmoid,
)

QUALITY = pa.struct([("score", pa.float64()), ("attention", pa.list_(pa.float32()))])

_WHITE_SPACE = (b"\n", b" \t\r\x0b\x0c")
_BYTE_GROUPS = (
    *_WHITE_SPACE,
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            *string.punctuation,
        )
    ),
    bytes(range(128, 256)),
    bytes(range(128)),
)
_GROUP_OF_BYTE = np.array(
    [[byte in group for group in _BYTE_GROUPS].index(True) for byte in range(256)],
    np.uint8,
)
_WORD_LENGTHS = 16
_WORD_SLOTS = 64


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings: `sample` limits the data, `steps` counts batches, and `passage_words` caps passage length."""

    sample: SampleLimits = SampleLimits(max_rows=4000, max_bytes=16 << 20)
    passage_words: int = 48
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 800
    batch: int = 32
    rate: float = 0.01
    decay: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Trained network parameters, or a `constant` fallback score if the training data did not have both classes."""

    passage_words: int
    parameters: Parameters | None
    constant: float = 0.5

    def predict(self, data: bytes) -> tuple[float, np.ndarray | None]:
        """Return a text's score and the attention weight of each passage, in order."""
        if self.parameters is None:
            return self.constant, None
        passages = extract_passage_features(data, self.passage_words)
        state = _forward(self.parameters, passages, np.array([len(passages)]))
        return float(sigmoid(float(state.logits[0]))), state.attention


def train_quality_model(
    examples: DataFrame, config: QualityTrainingConfig = QualityTrainingConfig()
) -> QualityModel:
    """Train a quality model on `text` and `label` (1 = good).

    With only one class, the model always predicts that label. With no examples, it always predicts 0.5.
    """
    sample = draw_sample(examples, config.sample, config.seed)
    if len(set(sample.labels)) < 2:
        return QualityModel(
            config.passage_words,
            None,
            float(sample.labels[0]) if sample.labels else 0.5,
        )

    bags = [
        extract_passage_features(text, config.passage_words) for text in sample.texts
    ]
    labels = np.array(sample.labels, np.float32)
    rng = np.random.default_rng(config.seed)
    params = _init_parameters(bags[0].shape[1], config, rng)
    optimizer = Adam(params, config.rate, config.decay)
    for batch in minibatches(len(bags), config.batch, config.steps, rng):
        optimizer.step(_gradients(params, [bags[i] for i in batch], labels[batch]))
    params["output_bias"] += sample.log_odds_correction
    return QualityModel(config.passage_words, params)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality`, a struct column of the `score` and per-passage `attention` weights.

    Long texts are not truncated. A null, empty or blank text is scored as a single passage with no words.
    Identical texts get the same score, every row is kept, and no shuffle is needed.
    """
    return docs.withColumn("quality", map_texts("text", model.predict, QUALITY))


def extract_passage_features(data: bytes, passage_words: int) -> np.ndarray:
    """Return one feature vector per passage: byte classes, word lengths, hashed words, repetition and size."""
    return np.concatenate(
        [
            _extract_section_features(section, passage_words)
            for section in split_sections(data)
        ]
    )


def _extract_section_features(data: bytes, passage_words: int) -> np.ndarray:
    groups = _GROUP_OF_BYTE.take(np.frombuffer(b" " + data + b" ", np.uint8))
    in_word = groups >= len(_WHITE_SPACE)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    hashes = hash_words(data.lower().split()).view(np.int64)

    num_passages = max(1, -(-len(hashes) // passage_words))
    word_offsets = np.arange(num_passages + 1) * len(hashes) // num_passages
    byte_offsets = np.concatenate([[0], starts[word_offsets[1:-1]], [len(data)]])
    word_counts = word_offsets[1:] - word_offsets[:-1]
    byte_counts = byte_offsets[1:] - byte_offsets[:-1]

    def normalized_histograms(
        values: np.ndarray, sizes: np.ndarray, bins: int
    ) -> np.ndarray:
        idx = np.arange(0, num_passages * bins, bins).repeat(sizes) + values
        return (
            np.bincount(idx, minlength=num_passages * bins).reshape(num_passages, bins)
            / np.maximum(sizes, 1)[:, None]
        )

    prev_hashes = np.append(0, hashes)[:-1]
    repeated_in_passage = _duplicate_mask(
        hashes + np.arange(num_passages).repeat(word_counts)
    )
    repetition = (
        (hashes == prev_hashes)
        + 2 * repeated_in_passage
        + 4 * _duplicate_mask(hashes + 31 * prev_hashes)
    )
    features = [
        normalized_histograms(groups[1:-1], byte_counts, len(_BYTE_GROUPS)),
        normalized_histograms(
            np.minimum(ends - starts, _WORD_LENGTHS) - 1, word_counts, _WORD_LENGTHS
        ),
        normalized_histograms(hashes % _WORD_SLOTS, word_counts, _WORD_SLOTS),
        normalized_histograms(repetition, word_counts, 8),
        word_counts[:, None] / passage_words,
    ]
    return np.sqrt(np.concatenate(features, axis=1, dtype=np.float32))


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = values.argsort()
    sorted_values = values[order]
    pair_starts = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate


class _ForwardState(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def _init_parameters(
    in_dim: int, config: QualityTrainingConfig, rng: np.random.Generator
) -> Parameters:
    dim = config.encoding_size
    attn_dim = config.attention_size
    shapes = {
        "encoder": (in_dim, dim),
        "content": (dim, attn_dim),
        "gate": (dim, attn_dim),
        "focus": (attn_dim,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape)
        for name, shape in (shapes | {"output": (dim,)}).items()
    }
    biases = {"encoder_bias": np.zeros(dim), "output_bias": np.zeros(1)}
    return {
        name: value.astype(np.float32) for name, value in (weights | biases).items()
    }


def _forward(
    params: Parameters, passages: np.ndarray, bag_sizes: np.ndarray
) -> _ForwardState:
    """Run the forward pass on the bags concatenated in `passages`."""
    starts = bag_sizes.cumsum() - bag_sizes
    encoded = np.tanh(passages @ params["encoder"] + params["encoder_bias"])
    content = np.tanh(encoded @ params["content"])
    gate = sigmoid(encoded @ params["gate"])
    attn_scores = (content * gate) @ params["focus"]
    exp_scores = np.exp(
        attn_scores - np.maximum.reduceat(attn_scores, starts).repeat(bag_sizes)
    )
    attention = exp_scores / np.add.reduceat(exp_scores, starts).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return _ForwardState(
        encoded,
        content,
        gate,
        attention,
        pooled,
        pooled @ params["output"] + params["output_bias"],
    )


def _gradients(
    params: Parameters, bags: list[np.ndarray], labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean log loss over `bags`."""
    passages = np.concatenate(bags)
    bag_sizes = np.array([len(bag) for bag in bags])
    encoded, content, gate, attention, pooled, logits = _forward(
        params, passages, bag_sizes
    )
    d_logits = (sigmoid(logits) - labels) / len(bags)
    d_passage_logits = d_logits.repeat(bag_sizes) * attention
    d_attn_scores = d_passage_logits * (
        (encoded - pooled.repeat(bag_sizes, axis=0)) @ params["output"]
    )
    d_gated = np.outer(d_attn_scores, params["focus"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_attn_input = d_content @ params["content"].T + d_gate @ params["gate"].T
    d_encoder = (np.outer(d_passage_logits, params["output"]) + d_attn_input) * (
        1 - encoded**2
    )
    return {
        "encoder": passages.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "focus": d_attn_scores @ (content * gate),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }
