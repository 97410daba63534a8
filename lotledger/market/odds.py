"""Probability of reaching direct sale, modelling each state's stage transitions as an absorbing Markov chain."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.history.timeline import with_timeline_measures, profile_asset_groups
from lotledger.market import absorption
from lotledger.market.inventory import with_delisting_flag
from lotledger.operators.ordered import (
    lead_struct,
    group_sum,
    with_window_measures_by_key,
)
from lotledger.schema import ASSET_KEY, STAGES

TARGET_STAGE = STAGES["direct_sale"]


def compute_direct_sale_probabilities(
    history: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute the outgoing transition count and the probability of reaching direct sale per state and stage.

    Spark aggregates the transitions. Each state's linear system, with one equation per stage name, is then solved
    exactly in a single task.
    """

    def solve_state(transitions: pd.DataFrame) -> pd.DataFrame:
        probs = absorption.compute_absorption_probabilities(
            transitions[["modalidade", "target", "share"]].itertuples(index=False),
            TARGET_STAGE,
        )
        stages = transitions.drop_duplicates("modalidade")[
            ["uf", "modalidade", "moves"]
        ]
        return stages.assign(
            direct_sale_chance=[
                min(1.0, probs.get(stage, 0.0)) for stage in stages["modalidade"]
            ]
        )

    schema = "uf string, modalidade string, moves long, direct_sale_chance double"
    return stage_moves(history, assets).groupBy("uf").applyInPandas(solve_state, schema)


def stage_moves(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the transition probability (`share`) per state, stage and `target`.

    `moves` is the stage's total number of outgoing transitions. A null `target` means the asset was delisted.
    """
    stage_history = history.dropna(subset="modalidade")
    groups = profile_asset_groups(stage_history)
    next_stage = F.col("after.modalidade")
    transitions = with_timeline_measures(
        stage_history, groups, after=lead_struct("modalidade")
    )
    transitions = transitions.where(
        (F.col("modalidade") != TARGET_STAGE)
        & ~next_stage.eqNullSafe(F.col("modalidade"))
    )
    listing_status = with_delisting_flag(assets.dropna(subset="uf")).select(
        ASSET_KEY, "uf", "has_left"
    )
    counts = (
        groups.join(transitions, listing_status)
        .where(next_stage.isNotNull() | F.col("has_left"))
        .groupBy("uf", "modalidade", next_stage.alias("target"))
        .count()
    )
    totals = with_window_measures_by_key(
        counts, ["uf", "modalidade"], ["target"], moves=group_sum(F.col("count"))
    )
    return totals.withColumn("share", F.col("count") / F.col("moves")).drop("count")
