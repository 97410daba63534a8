"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of `gram` characters gets a rolling hash, and of every `window` consecutive hashes the smallest is
kept with its position. So two texts that share `gram + window - 1` characters in a row share a fingerprint
inside that passage, while passages shorter than `gram` never match.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.texts import code_points, map_texts, mix64

FINGERPRINT = pa.struct(
    [("hashes", pa.list_(pa.int64())), ("positions", pa.list_(pa.int32()))]
)
COUNTED_FINGERPRINT = pa.struct([*FINGERPRINT, ("n_distinct", pa.int32())])
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WinnowingConfig:
    """The defaults find every shared passage of 50 characters and keep about one position in 16.

    Texts are read `segment` windows at a time, which bounds memory and does not change the result.
    """

    gram: int = 20
    window: int = 31
    segment: int = 1 << 15

    def __post_init__(self) -> None:
        if min(self.gram, self.window, self.segment) < 1:
            raise ValueError("gram, window and segment must be positive.")


def fingerprint(
    text: Column | str,
    winnowing: WinnowingConfig = WinnowingConfig(),
    counted: bool = False,
) -> Column:
    """A struct of the chosen `hashes` and their ascending `positions`, in code points from 0.

    Of equal hashes in a window the rightmost is chosen. A text shorter than a window counts as one window, and
    one shorter than a gram as one gram. A null or empty text has no hashes. A `counted` fingerprint also has the
    number of different hashes, `n_distinct`, which makes its `likeness` cheaper.
    """
    winnower = Winnower(winnowing)
    if counted:
        return map_texts(
            text,
            lambda texts: map(_with_distinct_count, winnower.each(texts)),
            COUNTED_FINGERPRINT,
            together=True,
        )
    return map_texts(text, winnower.each, FINGERPRINT, together=True)


def with_fingerprints(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add the `fingerprint` of each whole `text`, replacing a column of that name. Every row is kept."""
    return docs.withColumn("fingerprint", fingerprint("text", winnowing))


def fingerprint_similarity(
    left: Column, right: Column, counted: bool = False
) -> Column:
    """The Jaccard similarity of two fingerprints' sets of hashes; 1 if both are empty.

    If both are `counted`, the size of their union is known without building it.
    """
    shared = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    if counted:
        either = left["n_distinct"].cast("long") + right["n_distinct"] - shared
    else:
        either = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


class Winnower:
    """Fingerprints the texts of one task."""

    def __init__(self, winnowing: WinnowingConfig) -> None:
        self._settings = winnowing
        self._reach = winnowing.segment + winnowing.window + winnowing.gram - 2
        self._powers = np.cumprod(np.full(self._reach, _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(self._reach, pow(_BASE, -1, 1 << 64), np.uint64)
        )

    def __reduce__(self):
        return type(self), (self._settings,)

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        text = data.decode(errors="replace")
        settings = self._settings
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        hashes, positions, last = [], [], -1
        for start in range(
            0, max(1, len(text) - settings.gram - settings.window + 2), settings.segment
        ):
            rolled = self._rolling_hashes(
                code_points(text[start : start + self._reach])
            )
            minima = _window_minima(rolled, min(settings.window, len(rolled)))
            fresh = minima[minima + start > last]
            last = minima[-1] + start
            hashes.append(rolled[fresh])
            positions.append(fresh + start)
        return np.concatenate(hashes), np.concatenate(positions).astype(np.int32)

    def each(self, texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The fingerprints of many texts. Those that fit in a segment together share its NumPy calls."""
        one_window = self._settings.gram + self._settings.window - 1
        for bundle in _batch_by_bytes(texts, self._reach):
            if len(bundle) == 1:
                yield self(bundle[0])
                continue
            decoded = [data.decode(errors="replace") for data in bundle]
            shared = self._together(
                [text for text in decoded if len(text) >= one_window]
            )
            for data, text in zip(bundle, decoded):
                yield next(shared) if len(text) >= one_window else self(data)

    def _together(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Winnow texts of a window or more end to end, without the windows that reach from one into the next."""
        borders = [0, *accumulate(map(len, texts))]
        overhang = self._settings.gram + self._settings.window - 2
        rolled = self._rolling_hashes(code_points("".join(texts)))
        minima = _window_minima(
            rolled,
            self._settings.window,
            [slice(at - overhang, at) for at in borders[1:-1]],
        )
        hashes = rolled[minima]
        positions = minima.astype(np.int32)
        cuts = minima.searchsorted(borders).tolist()
        for start, first, end in zip(borders, cuts, cuts[1:]):
            yield hashes[first:end], positions[first:end] - start

    def _rolling_hashes(self, characters: np.ndarray) -> np.ndarray:
        """Polynomial hashes modulo 2**64, each the difference of two running sums moved back to position 0."""
        gram = min(self._settings.gram, len(characters))
        sums = np.zeros(len(characters) + 1, np.uint64)
        np.cumsum((characters + 1) * self._powers[: len(characters)], out=sums[1:])
        return mix64(
            (sums[gram:] - sums[:-gram]) * self._inverses[: len(sums) - gram]
        ).view(np.int64)


def _batch_by_bytes(texts: Iterable[bytes], most_bytes: int) -> Iterator[list[bytes]]:
    """Consecutive texts with at most so many bytes in all; a longer text stands alone."""
    bundle, size = [], 0
    for data in texts:
        if bundle and size + len(data) > most_bytes:
            yield bundle
            bundle, size = [], 0
        bundle.append(data)
        size += len(data)
    yield bundle


def _with_distinct_count(
    chosen: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, int]:
    ordered = np.sort(chosen[0])
    return *chosen, len(ordered) - np.count_nonzero(ordered[1:] == ordered[:-1])


def _window_minima(
    hashes: np.ndarray, window: int, gaps: Sequence[slice] = ()
) -> np.ndarray:
    """The distinct positions that are the rightmost minimum of some window, ascending.

    Windows that start in one of the `gaps` between two texts do not count.
    """
    if len(hashes) == window:
        return window - 1 - hashes[::-1].argmin(keepdims=True)
    lowest, covered = hashes, 1
    while covered < window:
        step = min(covered, window - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered = covered + step

    # The choice moves only where the minimum changes, or where the newest hash equals it.
    moves = hashes[window - 1 :] == lowest
    moves[1:] |= lowest[1:] != lowest[:-1]
    moves[0] = True
    for gap in gaps:
        moves[gap], moves[gap.stop] = False, True

    # A window has to be searched only if its newest hash is not the minimum.
    starts = np.flatnonzero(moves)
    chosen = starts + (window - 1)
    searched = np.flatnonzero(hashes[chosen] != lowest[starts])
    chosen[searched] -= sliding_window_view(hashes, window)[
        starts[searched], ::-1
    ].argmin(axis=1)
    return chosen
