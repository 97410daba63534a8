from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import cube, queries
from lotledger.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    weights_by_name,
    cyclic_weights,
)
from tests.llm.support import make_corpus_df
from tests.support import read_table, collect_sorted_tuples


def compute_expected_targets(sizes, weights, max_copies=3):
    """Allocate targets by weight, repeatedly capping sources that exceed their limit and redistributing the rest."""
    capped = {}
    while True:
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in targets
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_balanced(plan, documents):
    """Assert that `plan` balances `documents`, given as (doc_id, text, source), under cyclic source weights 1, 2, 3."""
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in documents
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    for source, rows in by_source.items():
        expected_copies = targets[source] / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert all(
            abs(row.copies - expected_copies) < 1
            and row.copies <= 3
            and row.taken == row.copies * row.size
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert abs(sum(row.copies for row in rows) - expected_copies * len(rows)) < 2


@pytest.mark.parametrize("spread", [1, 3, 5000])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(spread):
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 14)
    sizes = rng.integers(0, spread, 14).astype(float)
    partial_samples = (
        cube.run_flight_phase(probabilities, sizes, 8, rng) for _ in range(1500)
    )
    samples = np.array(
        [
            cube.run_flight_phase_largest_first(sample, sizes, rng)
            for sample in partial_samples
        ]
    )
    assert max(len(cube.undecided_indices(sample)) for sample in samples) <= 2
    assert np.allclose(samples @ sizes, probabilities @ sizes) and np.allclose(
        samples.sum(axis=1), probabilities.sum()
    )
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.045


def test_skewed_source_is_balanced_across_levels_regardless_of_partitioning(spark):
    rows = [
        (n, "w " * (n * n % 97), "hot" if n % 3 else f"s{n % 7}") for n in range(700)
    ]
    rows += [(5, "a repeated row", "hot")] * 200 + [
        (None, "one\ttwo\x0bthree four", None),
        (None, None, None),
    ]
    rows += [
        (900, "", "wordless"),
        (901, None, "wordless"),
        (902, "tiny", "Z"),
        (903, "word " * 100_000, "é"),
    ]
    docs = make_corpus_df(spark, [(n, text, None, source) for n, text, source in rows])
    docs = docs.withColumns(
        {
            name: F.lit("x")
            for name in ("size", "target", "draw", "chance", "block", "count")
        }
    )
    config = MixConfig(cyclic_weights((1, 2, 3)), block_rows=256)
    plan = plan_mix(docs, config).collect()
    assert_balanced(plan, rows)
    assert Counter(plan) == Counter(plan_mix(docs.repartition(3), config).collect())


def test_upsampling_repeats_entire_rows(spark):
    rows = [
        (1, "a b", "en", "up"),
        (1, "a b", "en", "up"),
        (None, "c d", None, "up"),
        (3, "e " * 6, "en", "out"),
    ]
    docs = make_corpus_df(spark, rows).withColumns(
        {"copies": F.lit("kept"), "row": F.lit(0)}
    )
    mixed_df = mix_sources(docs, MixConfig(weights_by_name({"up": 1})))
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "text", "copies")) == {
        (1, "a b", "kept"): 4,
        (None, "c d", "kept"): 2,
    }


def test_source_totals_approximate_targets_on_sample_data(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_balanced(
        plan,
        [
            (doc["doc_id"], doc["text"], doc["source"])
            for doc in read_table(sample_dir, "documents")
        ],
    )
    for source, target in {(row.source, row.target) for row in plan}:
        assert sum(row.taken for row in plan if row.source == source) == pytest.approx(
            target, rel=0.05
        )
