"""Markov chain absorption probabilities, computed by sparse Gaussian elimination."""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_absorption_probabilities(
    transitions: Iterable[tuple[str, str | None, float]], absorbing_stage: str
) -> dict[str, float]:
    """Return the absorption probability of each stage that can reach `absorbing_stage`.

    Transitions are (stage, target, probability) tuples, and `absorbing_stage` must have no outgoing transitions.
    Low-degree stages, such as rare misspellings, are eliminated one at a time, and the remaining dense system is
    solved as a matrix. Both steps are exact, regardless of how slowly the chain converges.
    """
    successors, predecessors = _build_reachable_graph(transitions, absorbing_stage)

    def elimination_cost(stage: str) -> int:
        return len(predecessors[stage]) * len(successors[stage])

    queue = sorted((elimination_cost(stage), stage) for stage in successors)
    eliminated = []
    while queue and queue[0][0] <= len(successors):
        queued_cost, stage = heapq.heappop(queue)
        if stage in successors and queued_cost == elimination_cost(stage):
            eliminated.append(
                (stage, _eliminate_stage(stage, successors, predecessors))
            )
            for neighbour in {*predecessors[stage], *eliminated[-1][1]} - {
                absorbing_stage
            }:
                heapq.heappush(queue, (elimination_cost(neighbour), neighbour))

    absorption_probs = _solve(successors, absorbing_stage)
    for stage, targets in reversed(eliminated):
        absorption_probs[stage] = sum(
            prob * absorption_probs[target] for target, prob in targets.items()
        )
    return absorption_probs


def _build_reachable_graph(
    transitions: Iterable[tuple[str, str | None, float]], absorbing_stage: str
) -> tuple[dict, dict]:
    """Build the successor and predecessor maps.

    Stages that cannot reach `absorbing_stage` are excluded to keep the system nonsingular.
    """
    incoming = defaultdict(dict)
    for stage, target, prob in transitions:
        incoming[target][stage] = prob
    successors, visited = {}, [absorbing_stage]
    for target in visited:
        for stage, prob in sorted(incoming[target].items()):
            if stage not in successors:
                visited.append(stage)
            successors.setdefault(stage, {})[target] = prob
    return successors, {stage: set(incoming[stage]) for stage in visited}


def _eliminate_stage(
    stage: str, successors: dict, predecessors: dict
) -> dict[str, float]:
    """Redirect a stage's incoming transitions to its targets, and return those targets with their probabilities."""
    outgoing = successors.pop(stage)
    exit_prob = 1 - outgoing.pop(stage, 0.0)
    targets = {target: prob / exit_prob for target, prob in outgoing.items()}
    predecessors[stage].discard(stage)
    for source in predecessors[stage]:
        entry_prob = successors[source].pop(stage)
        for target, prob in targets.items():
            successors[source][target] = (
                successors[source].get(target, 0.0) + entry_prob * prob
            )
    for target in targets:
        predecessors[target] |= predecessors[stage]
        predecessors[target].discard(stage)
    return targets


def _solve(successors: dict, absorbing_stage: str) -> dict[str, float]:
    stage_index = {
        stage: index for index, stage in enumerate([*successors, absorbing_stage])
    }
    matrix = np.eye(len(stage_index))
    is_absorbing = np.arange(len(stage_index)) == stage_index[absorbing_stage]
    for stage, targets in successors.items():
        matrix[stage_index[stage], [stage_index[target] for target in targets]] -= list(
            targets.values()
        )
    return dict(
        zip(
            stage_index,
            np.linalg.solve(matrix, is_absorbing.astype(float)).clip(0, 1).tolist(),
        )
    )
