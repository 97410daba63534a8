"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its
own bytes. Instead of merging pair by pair, the encoder therefore picks the longest token compatible with
the previous one and backtracks if there is none. Dead-end positions are recorded and never retried.
"""

import base64
import os
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.texts import map_texts

# Pre-tokenization pattern for the 50k rank files. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_MEMO_ENTRIES = 340_000
_CHARS_PER_ENTRY = 24
_DECODE_BATCH_ROWS = 256
_NO_MERGE = 1 << 62
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token's bytes to its rank, which is both its id and its merge priority."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file of base64-encoded tokens. Defaults to the multilingual file in `TOKENIZER_DIR`."""
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into `token_ids`, without truncation or special tokens. Requires no shuffle.

    Null or empty text yields an empty list. All rows are kept, including duplicates, and any existing
    `token_ids` column is replaced. Runtime is linear in the text length, even for a single very long word.
    """
    return docs.withColumn(
        "token_ids", map_texts("text", Encoder(vocabulary), pa.list_(pa.int32()))
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    The output is binary because a truncated sequence may end mid-character. A list that is null, or contains
    a null or unknown id, decodes to null.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    tokens = pa.array(map(tokens_by_id.get, range(unknown_id + 1)), pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        batch_starts = range(0, len(id_lists) or 1, _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                decode_batch(id_lists.slice(start, _DECODE_BATCH_ROWS))
                for start in batch_starts
            ]
        )

    return encoded.withColumn("decoded", decode_udf("token_ids"))


class _BoundedCache(dict):
    """A memoization cache that is cleared whenever it reaches capacity.

    Long string keys count as several entries, so memory stays bounded for very long words and scripts without spaces.
    """

    def __init__(self, compute: Callable) -> None:
        self._compute, self._room = compute, _MEMO_ENTRIES

    def __missing__(self, key):
        if len(self) >= self._room:
            self.clear()
            self._room = _MEMO_ENTRIES
        if isinstance(key, str):
            self._room -= len(key) // _CHARS_PER_ENTRY
        value = self[key] = self._compute(key)
        return value


class Encoder:
    """A per-task BPE encoder. Bytes are represented as Latin-1 characters so that the automaton can match them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._split = regex.compile(vocabulary.pattern).findall
        ranks = {
            token.decode("latin-1"): rank
            for token, rank in vocabulary.ranks.items()
            if token
        }
        self._piece_ids = _BoundedCache(
            make_backtracking_encoder(
                ranks, _BoundedCache(make_compatibility_check(ranks))
            )
        )

    def __reduce__(self):
        return type(self), (self._vocabulary,)

    def __call__(self, text: bytes) -> np.ndarray:
        pieces = self._split(text.decode(errors="replace"), concurrent=False)
        return np.frombuffer(
            b"".join(map(self._piece_ids.__getitem__, pieces)), np.intc
        )


def make_backtracking_encoder(
    ranks: dict[str, int], is_compatible: Mapping[int, bool]
) -> Callable[[str], bytes]:
    """Build a function that encodes a piece of text as packed ids. `is_compatible` is keyed by `left << 32 | right`."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    token_lengths = [0] * (max(ranks.values()) + 1)
    prefix_tokens = [_NO_TOKEN] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        automaton.add_word(token, rank)
        token_lengths[rank] = len(token)
        while (token := token[:-1]) and token not in ranks:
            continue
        prefix_tokens[rank] = ranks.get(token, _NO_TOKEN)
    longest_prefix = automaton.longest_prefix
    max_token_length = max(token_lengths)

    def encode_piece(text: str) -> bytes:
        piece = text if text.isascii() else text.encode().decode("latin-1")
        if piece in ranks:
            return array("i", [ranks[piece]]).tobytes()
        token_ids = []
        dead_ends = set()
        offset = 0
        prev_token = _NO_TOKEN
        while lookahead := piece[offset : offset + max_token_length]:
            length = longest_prefix(lookahead)
            while (token := ranks.get(lookahead[:length])) is None:
                length -= 1
            while (
                not is_compatible[prev_token << 32 | token]
                or offset + token_lengths[token] in dead_ends
            ):
                while (token := prefix_tokens[token]) == _NO_TOKEN:
                    dead_ends.add(offset)
                    token = token_ids.pop()
                    offset -= token_lengths[token]
                    prev_token = token_ids[-1] if token_ids else _NO_TOKEN
            token_ids.append(prev_token := token)
            offset += token_lengths[token]
        return array("i", token_ids).tobytes()

    return encode_piece


def make_compatibility_check(ranks: dict[str, int]) -> Callable[[int], bool]:
    """Build a predicate for whether BPE encodes the bytes of the pair `left << 32 | right` as exactly those two tokens.

    Both tokens' merges are replayed in rank order. The check fails if a merge across their boundary would apply first.
    """
    tokens_by_id = {rank: token for token, rank in ranks.items()}

    def get_merge_history(token_id: int) -> list[tuple[int, str, str]] | None:
        """Return each merge's rank and the first and last parts before it, or None if merges cannot produce the token."""
        parts, steps = list(tokens_by_id[token_id]), []
        while True:
            merges = (
                (ranks.get(first + second, _NO_MERGE), index)
                for index, (first, second) in enumerate(pairwise(parts))
            )
            rank, index = min(merges, default=(_NO_MERGE, 0))
            steps.append((rank, parts[0], parts[-1]))
            if rank == _NO_MERGE:
                return steps if len(parts) == 1 else None
            parts[index] += parts.pop(index + 1)

    merge_histories = _BoundedCache(get_merge_history)

    def is_compatible(pair: int) -> bool:
        right_history = merge_histories[pair & 0xFFFFFFFF]
        if not right_history or pair >> 32 == _NO_TOKEN:
            return bool(right_history)
        left_history = merge_histories[pair >> 32]
        left_index = 0
        right_index = 0
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_history[left_index],
                right_history[right_index],
            )
            boundary_rank = ranks.get(left_suffix + right_prefix, _NO_MERGE)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1

    return is_compatible
