"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

Uses k-max pooling (Kalchbrenner et al., 2014) to keep each filter's top k activations. Plain max pooling could not
distinguish a text with many predictive words from a long text that contains a single one by chance.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np

from lotledger.llm.texts import code_points, mix64, split_sections
from lotledger.llm.training import Adam, Parameters, minibatches, sigmoid

# Word characters are letters, marks and digits, plus all non-BMP code points, which share the last entry.
_IS_WORD_CHAR = np.array(
    [*(unicodedata.category(chr(cp))[0] in "LMN" for cp in range(0x10000)), True]
)
_POSITION_KEYS = mix64(mix64(np.arange(1, 65, dtype=np.uint64))) | np.uint64(1)
_PREFIX_LENGTHS = np.array([[4], [5], [6], [1 << 31]])
_PADDING_ROW = 0
_SLAB_WORDS = 1 << 14
_Z_SCORE_THRESHOLD = 4.0


@dataclass(frozen=True)
class NetworkTrainingConfig:
    """Hyperparameters for the text CNN.

    The network has `2**bits` embeddings of size `dimensions` and `filters` filters per width, and is trained for
    `steps` batches. Pooling keeps the top `maxima` activations per filter.
    """

    bits: int = 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    maxima: int = 3
    steps: int = 300
    batch: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.02
    decay: float = 0.1


@dataclass(frozen=True)
class TextNetwork:
    """A text CNN. Filters of all widths share one weight matrix, and `reach` masks each to its receptive field."""

    embeddings: np.ndarray
    reach: np.ndarray
    parameters: Parameters

    def __reduce__(self):
        """Serialize only the non-zero embeddings for the executors, since training leaves most at zero."""
        used = np.flatnonzero(self.embeddings.any(axis=1))
        return _unpack_network, (
            len(self.embeddings),
            used,
            self.embeddings[used],
            self.reach,
            self.parameters,
        )

    @property
    def widest(self) -> int:
        """The maximum filter width, in words."""
        return self.reach.shape[1] // self.embeddings.shape[1]

    @property
    def maxima(self) -> int:
        """The number of activations that k-max pooling keeps per filter."""
        return self.parameters["output"].shape[1]

    def logit(self, data: bytes) -> float:
        """Return the log odds of label 1 for a whole text."""
        return self.pool(self.rows_of(data))[0]

    def rows_of(self, data: bytes) -> np.ndarray:
        """Return the embedding row indices to sum for each word, one column per word, with trailing padding.

        The indices are hashes of the word and of its prefixes, which inflected forms share. With several hashes
        per word, a single collision cannot make two words indistinguishable.
        """
        hashes = mix64(
            np.hstack([_hash_prefixes(section) for section in split_sections(data)])
        )
        rows = np.full(
            (len(hashes), hashes.shape[1] + self.widest + self.maxima - 1),
            _PADDING_ROW,
            np.int32,
        )
        rows[:, : hashes.shape[1]] = hashes & np.uint64(len(self.embeddings) - 1)
        return rows

    def pool(self, rows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the logit, each filter's top-k activations after ReLU, and their window positions."""
        filters = self.parameters["filters"]
        output = self.parameters["output"]
        top_values = np.full(output.shape, -np.inf, filters.dtype)
        positions = np.zeros(output.shape, int)
        for start in range(0, rows.shape[1] - self.widest + 1, _SLAB_WORDS):
            vectors = self.embeddings.take(
                rows[:, start : start + _SLAB_WORDS + self.widest - 1], axis=0
            ).sum(axis=0)
            count = len(vectors) - self.widest + 1
            activations = (
                filters
                @ np.hstack(
                    [vectors[offset : offset + count] for offset in range(self.widest)]
                ).T
            )
            top_values, top_indices = _pop_top_k(
                np.hstack([top_values, activations]), self.maxima
            )
            prev_positions = np.take_along_axis(
                positions, top_indices % self.maxima, axis=1
            )
            positions = np.where(
                top_indices < self.maxima,
                prev_positions,
                top_indices - self.maxima + start,
            )
        pooled = np.maximum(top_values + self.parameters["filter_bias"][:, None], 0)
        return (
            float(np.vdot(pooled, output) + self.parameters["output_bias"][0]),
            pooled,
            positions,
        )

    def gradients(
        self, rows: np.ndarray, label: int
    ) -> tuple[Parameters, np.ndarray, np.ndarray]:
        """Return the parameter gradients, active embedding rows and embedding gradients for one text's log loss."""
        logit, pooled, positions = self.pool(rows)
        d_logit = float(sigmoid(logit)) - label
        d_conv = d_logit * self.parameters["output"] * (pooled > 0)
        active_rows = rows[:, positions[:, :, None] + np.arange(self.widest)]
        inputs = self.embeddings[active_rows].sum(axis=0)
        d_params = {
            "filters": (d_conv[:, :, None] * inputs.reshape(*pooled.shape, -1)).sum(
                axis=1
            )
            * self.reach,
            "filter_bias": d_conv.sum(axis=1),
            "output": d_logit * pooled,
            "output_bias": np.array([d_logit]),
        }
        return (
            d_params,
            active_rows,
            (d_conv[:, :, None] * self.parameters["filters"][:, None]).reshape(
                inputs.shape
            ),
        )


def fit_network(
    texts: list[bytes], labels: list[int], config: NetworkTrainingConfig, seed: int
) -> TextNetwork:
    """Train the embeddings, filters and output layer. `labels` must contain both classes, 0 and 1."""
    rng = np.random.default_rng(seed)
    network = _init_network(config, rng)
    examples = [network.rows_of(text) for text in texts]
    network.embeddings[:, 0] = _label_association_scores(
        examples, labels, len(network.embeddings)
    )

    optimizer = Adam(network.parameters, config.rate, config.decay)
    for batch in minibatches(len(examples), config.batch, config.steps, rng):
        network.embeddings[_PADDING_ROW] = 0
        d_params, active_rows, d_embeddings = zip(
            *(network.gradients(examples[i], labels[i]) for i in batch)
        )
        optimizer.step(
            {
                name: np.mean([grads[name] for grads in d_params], axis=0)
                for name in network.parameters
            }
        )
        updates = np.array(d_embeddings)[:, None] * (
            config.embedding_rate / config.batch
        )
        np.subtract.at(network.embeddings, np.array(active_rows), updates)
    network.embeddings[_PADDING_ROW] = 0
    return network


def _pop_top_k(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `count` values (descending) and column indices, overwriting them with -inf in `values`."""
    rows = np.arange(len(values))
    top_values = np.empty((len(values), count), values.dtype)
    top_indices = np.empty((len(values), count), int)
    for rank in range(count):
        top_indices[:, rank] = max_indices = values.argmax(axis=1)
        top_values[:, rank], values[rows, max_indices] = (
            values[rows, max_indices],
            -np.inf,
        )
    return top_values, top_indices


def _unpack_network(
    size: int, used: np.ndarray, vectors: np.ndarray, *layers
) -> TextNetwork:
    embeddings = np.zeros((size, vectors.shape[1]), vectors.dtype)
    embeddings[used] = vectors
    return TextNetwork(embeddings, *layers)


def _hash_prefixes(data: bytes) -> np.ndarray:
    """Hash every word at each prefix length by summing its case-folded code points weighted by position keys."""
    characters = code_points(f" {data.decode(errors='replace').casefold()} ")
    in_word = _IS_WORD_CHAR.take(characters, mode="clip")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    letters = characters[in_word]
    lengths = boundaries[1::2] - boundaries[::2]
    starts = lengths.cumsum() - lengths
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(
        letters
        * _POSITION_KEYS.take((np.arange(len(letters)) - starts.repeat(lengths)) & 63),
        out=sums[1:],
    )
    return (
        sums.take(starts + np.minimum(lengths, _PREFIX_LENGTHS))
        - sums[starts]
        + _PREFIX_LENGTHS.view(np.uint64)
    )


def _init_network(
    config: NetworkTrainingConfig, rng: np.random.Generator
) -> TextNetwork:
    """Initialize small random filters, giving the first a weight of 1 on the first embedding dimension of one word."""
    widths = np.repeat(config.widths, config.filters)
    mask = (
        np.arange(max(config.widths) * config.dimensions)
        < widths[:, None] * config.dimensions
    )
    params = {
        "filters": rng.normal(0, 0.1, mask.shape) * mask,
        "filter_bias": np.zeros(len(widths)),
        "output": rng.normal(0, 0.1, (len(widths), config.maxima)) / config.maxima,
        "output_bias": np.zeros(1),
    }
    params["filters"][0, 0] = params["output"][0] = 1
    embeddings = np.zeros((1 << config.bits, config.dimensions), np.float32)
    return TextNetwork(
        embeddings,
        mask,
        {name: value.astype(np.float32) for name, value in params.items()},
    )


def _label_association_scores(
    examples: list[np.ndarray], labels: list[int], size: int
) -> np.ndarray:
    """Score each embedding row's association with label 1, from 0 (no more than chance) to 1.

    Max pooling propagates gradients to only a few words per text; initializing with these scores directs them to
    the predictive words. The score measures how far the Wilson lower bound of the positive rate among texts
    containing the row exceeds the base rate across all texts.
    """
    counts = np.zeros((2, size), np.float32)
    for rows, label in zip(examples, labels):
        counts[label, rows.ravel()] += 1
    doc_freq = counts.sum(axis=0)
    z_squared = _Z_SCORE_THRESHOLD**2
    base_rate = sum(labels) / len(labels)
    margin = np.sqrt(
        z_squared * (counts[0] * counts[1] / np.maximum(doc_freq, 1) + z_squared / 4)
    )
    return np.maximum(
        (counts[1] + z_squared / 2 - margin) / (doc_freq + z_squared) - base_rate, 0
    ) / (1 - base_rate)
