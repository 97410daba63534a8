"""Mix sources to target weights using balanced sampling.

Every document in a source has the same expected number of copies. The integer part is always included. The
fractional part is an inclusion probability that the cube method rounds while preserving the source's word and
document totals. Each source is hash-partitioned into blocks of bounded size, and undecided rows are merged into
fewer blocks level by level, so even a heavily skewed source is never processed in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm import cube
from lotledger.llm.rows import ROW_KEY, explode_repeats, row_hash, replicate_rows
from lotledger.llm.texts import WORD_PATTERN
from lotledger.operators.ordered import with_row_number
from lotledger.operators.skew import LookupTable
from lotledger.sources.scratch import materialize

# Adds a non-negative `weight` to a DataFrame that has one row per `source`, with `source_size` and `source_docs`.
Weighting = Callable[[DataFrame], DataFrame]

_MAX_UNDECIDED = 64
_LARGEST_FIRST_LIMIT = 512


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target `share` times the corpus word count, with at most `max_repeats` copies per document."""

    weighting: Weighting
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or self.max_repeats < 1
            or self.block_rows < 2 * _MAX_UNDECIDED
        ):
            raise ValueError(
                f"A mix needs share >= 0, max_repeats >= 1 and block_rows >= {2 * _MAX_UNDECIDED}."
            )


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name, using `default` for unlisted sources and the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(lookup, "source"), F.lit(float(default))),
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(
            sources.withColumn("unnamed", F.isnull("source")),
            [],
            ["unnamed", "source"],
            "place",
        )
        return ranked.withColumn(
            "weight",
            F.lit(list(map(float, weights)))[(F.col("place") - 1) % len(weights)],
        )

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `ROW_KEY`, `source`, `size`, `copies` and `taken`, and its source's `source_size` and `target`.

    Sizes are word counts, and `taken` is `copies * size`. A source's sampled word count differs from its target by
    at most half its largest document, and its sampled document count from the expected count by less than two.
    Null and empty texts have size 0, a source with no words gets no copies, and null is treated as a regular
    source. Duplicate rows are counted separately. Other columns are ignored. The result is deterministic for a
    given seed, regardless of partitioning.
    """
    doc_sizes = docs.select(
        "doc_id",
        row_hash(docs).alias("row_hash"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw"),
    )
    row_counts = materialize(doc_sizes.groupBy(*doc_sizes.columns).count())
    source_totals = row_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.sum("count").alias("source_docs"),
        F.max("count").alias("most_repeats"),
    )
    weighted = materialize(config.weighting(source_totals))
    max_docs, max_count = (
        value or 1
        for value in weighted.agg(F.max("source_docs"), F.max("most_repeats")).first()
    )
    sources = LookupTable.measure(_with_targets(weighted, config))

    # Rehash each duplicate row with its repeat number to distribute duplicates across blocks.
    rows = (
        explode_repeats(row_counts, max_count)
        .withColumn("draw", F.xxhash64("draw", "repeat"))
        .drop("repeat")
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = sources.join(rows, ["source"], null_safe=True).withColumns(
        {
            "whole": F.floor(rate),
            "chance": rate - F.floor(rate),
            "blocks": F.ceil(F.col("source_docs") / config.block_rows),
        }
    )
    decided = _round_probabilities(
        units, -(-max_docs // config.block_rows), config.block_rows // _MAX_UNDECIDED
    )
    copies = (F.col("whole") + F.col("chance")).cast("int")
    sampled_words = (copies * F.col("size")).alias("taken")
    return decided.select(
        *ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words,
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, replicating each row of `docs` according to `plan_mix` and keeping all columns."""
    copy_counts = materialize(
        plan_mix(docs, config).groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies"))
    )
    return replicate_rows(
        docs, copy_counts, copy_counts.agg(F.max("copies")).first()[0] or 0
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from sources that reach their cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total, capped, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (updated := (config.share * total - capped) / uncapped_weight)
            <= words_per_weight
        ):
            break
        words_per_weight = updated
    target = F.least(weight * words_per_weight, cap)
    return sources.select(
        "source", "source_size", "source_docs", target.alias("target")
    )


def _round_probabilities(units: DataFrame, max_blocks: int, fan_in: int) -> DataFrame:
    """Round every inclusion probability (`chance`) to 0 or 1, dividing the block count by `fan_in` at each level."""
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided = []
    while True:
        assigned = units.withColumn(
            "block", F.pmod(F.xxhash64("draw", "blocks"), "blocks")
        )
        balanced = materialize(
            assigned.groupBy("source", "block").applyInArrow(
                _balance_block, assigned.schema
            )
        )
        decided.append(balanced.filter(~is_undecided))
        if max_blocks == 1:
            return reduce(DataFrame.unionByName, decided)
        units = balanced.filter(is_undecided).withColumn(
            "blocks", F.ceil(F.col("blocks") / fan_in)
        )
        max_blocks = -(-max_blocks // fan_in)


def _balance_block(block: pa.Table) -> pa.Table:
    """Run the cube method's flight phase on a block, then the landing phase if its source has no other blocks."""
    block = block.sort_by([("draw", "ascending"), ("row_hash", "ascending")])
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng(
        [num_blocks, int(block["draw"].to_numpy().view(np.uint64).sum())]
    )
    probabilities = block["chance"].to_numpy()
    sizes = block["size"].to_numpy().astype(float)
    if num_blocks > 1:
        probabilities = cube.run_flight_phase(probabilities, sizes, _MAX_UNDECIDED, rng)
    else:
        probabilities = cube.run_flight_phase(
            probabilities, sizes, _LARGEST_FIRST_LIMIT, rng
        )
        probabilities = cube.run_landing_phase(
            cube.run_flight_phase_largest_first(probabilities, sizes, rng), sizes
        )
    return block.set_column(
        block.schema.get_field_index("chance"),
        block.field("chance"),
        pa.array(probabilities),
    )
