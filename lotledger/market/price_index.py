"""A repeat-price index based on Bailey, Muth and Nourse (1963)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.history.timeline import with_timeline_measures
from lotledger.operators.ordered import lag_struct
from lotledger.schema import ASSET_KEY


def compute_repeat_price_index(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Fit a monthly price index per state to pairs of consecutive prices for the same asset.

    Spark aggregates the pairs into a count and a sum per state and month pair, the sufficient statistics
    for least squares. Each task's problem size is therefore bounded by the number of months. A state's
    first month is the base (100), and months not connected to it by a chain of pairs are null.
    """
    prices = history.where(F.col("preco") > 0).withColumn(
        "month", F.trunc("observed_date", "month")
    )
    pairs = with_timeline_measures(prices, before=lag_struct("month", "preco")).where(
        F.col("month") != F.col("before.month")
    )
    month_pair_stats = (
        pairs.join(assets.select(ASSET_KEY, "uf").dropna(), ASSET_KEY)
        .groupBy(
            "uf", F.col("before.month").alias("earlier"), F.col("month").alias("later")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.sum(F.log("preco") - F.log("before.preco")).alias("log_change"),
        )
    )

    def fit_state_index(state_pdf: pd.DataFrame) -> pd.DataFrame:
        months, month_indices = np.unique(
            state_pdf[["earlier", "later"]].to_numpy(), return_inverse=True
        )
        earlier_idx, later_idx = month_indices.reshape(-1, 2).T
        pair_counts, log_changes = np.zeros((2, len(months), len(months)))
        pair_counts[earlier_idx, later_idx] = pair_counts[later_idx, earlier_idx] = (
            state_pdf["pairs"]
        )
        log_changes[earlier_idx, later_idx] = state_pdf["log_change"]

        connected = np.arange(len(months)) == 0
        while (frontier := pair_counts[connected].any(axis=0) & ~connected).any():
            connected |= frontier
        free_idx = np.flatnonzero(connected)[1:]

        normal_matrix = np.diag(pair_counts.sum(axis=0)) - pair_counts
        net_changes = log_changes.sum(axis=0) - log_changes.sum(axis=1)
        log_levels = np.where(connected, 0.0, np.nan)
        log_levels[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)], net_changes[free_idx]
        )
        return pd.DataFrame(
            {
                "uf": state_pdf["uf"].iloc[0],
                "month_start": months,
                "pairs": pair_counts.sum(axis=0).astype("int64"),
                "price_index": 100 * np.exp(log_levels),
            }
        )

    return month_pair_stats.groupBy("uf").applyInPandas(
        fit_state_index, "uf string, month_start date, pairs long, price_index double"
    )
