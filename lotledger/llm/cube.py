"""The cube method of balanced sampling (Deville and Tillé, 2004) for one block of documents.

Inclusion probabilities are updated only along directions that preserve the expected document and word counts.
Each step continues until a probability reaches 0 or 1. Its sign is chosen at random, weighted so that every
document's inclusion probability is preserved in expectation.
"""

from itertools import product

import numpy as np

_TOLERANCE = 1e-10


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Update disjoint triples in vectorized steps until at most `max_undecided` (two or more) documents are undecided."""
    probs = probs.copy()
    while len(undecided := undecided_indices(probs)) > max_undecided:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _step_to_cube_face(probs[triples], directions, rng)
    return probs


def run_flight_phase_largest_first(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase on the largest documents first, leaving at most two small ones for the landing phase.

    Each step balances a pivot document against all other undecided documents.
    """
    probs = probs.copy()
    while len(undecided := undecided_indices(probs)) > 3:
        undecided_sizes = sizes[undecided]
        std_devs = np.sqrt(probs[undecided] * (1 - probs[undecided]))
        constraints = np.linalg.qr(
            np.column_stack([std_devs, std_devs * undecided_sizes])
        )[0]
        # A document whose probability is fixed by the constraints cannot be the pivot.
        pivot = np.where(
            (constraints**2).sum(axis=1) < 1 - 1e-6, undecided_sizes, -1
        ).argmax()
        direction = -constraints @ constraints[pivot]
        direction[pivot] += 1
        probs[undecided] = _step_to_cube_face(
            probs[None, undecided], (std_devs * direction)[None], rng
        )[0]
    return run_flight_phase(probs, sizes, 2, rng)


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few undecided probabilities to minimize word count error, breaking ties by document count error."""
    undecided = undecided_indices(probs)

    def compute_rounding_error(rounding: tuple[float, ...]) -> tuple[float, float]:
        delta = np.array(rounding) - probs[undecided]
        return round(abs(delta @ sizes[undecided]), 6), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=compute_rounding_error
    )
    return rounded


def _step_to_cube_face(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of probabilities to a face of the unit cube, randomly along or against its direction."""
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / np.abs(directions)).min(
            axis=1
        )
        backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )
