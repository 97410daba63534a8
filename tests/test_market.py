"""Tests for market analyses that plain SQL cannot express: linear system solutions and sketch estimates."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from lotledger import schema
from lotledger.market import absorption, odds, price_index, queries, sketches
from lotledger.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    asset,
    make_dataframe,
    make_listing,
    run_sql,
    collect_sorted_tuples,
)


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups.items()


def test_price_index_matches_least_squares_over_all_pairs(spark, data_dir):
    _, pairs = run_sql(
        data_dir,
        """SELECT uf, date_trunc('month', lag(observed_date) OVER w)::DATE AS earlier,
            date_trunc('month', observed_date)::DATE AS later, ln(preco / lag(preco) OVER w)
        FROM price_history JOIN asset_meta USING (numero_imovel) WHERE preco > 0 AND uf IS NOT NULL
        WINDOW w AS (PARTITION BY numero_imovel ORDER BY observed_at) QUALIFY earlier <> later""",
    )
    expected = []
    for uf, rows in group_rows(pairs):
        months = sorted({month for row in rows for month in row[:2]})
        design_matrix = np.array(
            [
                [(month == later) - (month == earlier) for month in months]
                for earlier, later, _ in rows
            ]
        )
        log_levels = np.linalg.lstsq(
            design_matrix, [row[2] for row in rows], rcond=None
        )[0]
        connected_months = {months[0]}
        for _ in months:
            connected_months |= {
                month
                for row in rows
                if connected_months & set(row[:2])
                for month in row[:2]
            }
        for month, log_level, pair_count in zip(
            months, log_levels - log_levels[0], abs(design_matrix).sum(axis=0)
        ):
            expected.append(
                (
                    uf,
                    month,
                    int(pair_count),
                    100 * math.exp(log_level) if month in connected_months else None,
                )
            )
    assert_same_rows(queries.repeat_price_index(spark, data_dir).collect(), expected)


def test_price_index_is_null_for_months_disconnected_from_base_month(spark):
    prices = [("a", 1, 100.0), ("a", 40, 50.0), ("b", 70, 10.0), ("b", 100, 20.0)]
    history = make_dataframe(
        spark,
        schema.HISTORY_SCHEMA,
        [
            make_listing(asset_id, day_number, preco=price)
            for asset_id, day_number, price in prices
        ],
    )
    index_df = price_index.compute_repeat_price_index(
        history,
        make_dataframe(
            spark, schema.ASSETS_SCHEMA, [asset(asset_id, uf="SP") for asset_id in "ab"]
        ),
    )
    assert [
        row[1] for row in collect_sorted_tuples(index_df, "month_start", "price_index")
    ] == [100.0, pytest.approx(50.0), None, None]


def test_direct_sale_probabilities_match_fixed_point_iteration(spark, data_dir):
    _, transitions = run_sql(
        data_dir,
        """WITH assets AS (SELECT *, last_seen < max(last_seen) OVER (PARTITION BY uf) AS gone FROM asset_meta)
        SELECT uf, modalidade, lead(modalidade) OVER (PARTITION BY numero_imovel ORDER BY observed_at) AS target
        FROM price_history JOIN assets USING (numero_imovel) WHERE modalidade IS NOT NULL AND uf IS NOT NULL
        QUALIFY modalidade <> 'Venda Direta' AND coalesce(target <> modalidade, gone)""",
    )
    expected = []
    for uf, rows in group_rows(transitions):
        transition_counts = {
            stage: Counter(target for (target,) in targets)
            for stage, targets in group_rows(rows)
        }
        probabilities = defaultdict(float, {"Venda Direta": 1.0})
        for _ in range(2000):
            for stage, targets in transition_counts.items():
                probabilities[stage] = (
                    sum(
                        probabilities[target] * count
                        for target, count in targets.items()
                    )
                    / targets.total()
                )
        expected += [
            (uf, stage, targets.total(), probabilities[stage])
            for stage, targets in transition_counts.items()
        ]
    assert_same_rows(queries.direct_sale_odds(spark, data_dir).collect(), expected)


def test_direct_sale_probabilities_with_transient_and_closed_cycles(spark):
    stage_paths = {
        "0": ["A", "B", "A", odds.TARGET_STAGE],
        "1": ["A", "C", "D", "C"],
        "2": ["B", odds.TARGET_STAGE],
        "3": ["B"],
        "4": ["B"],
    }
    rows = [
        make_listing(asset_id, day_number, modalidade=stage)
        for asset_id, path in stage_paths.items()
        for day_number, stage in enumerate(path)
    ]
    assets = make_dataframe(
        spark,
        schema.ASSETS_SCHEMA,
        [
            asset(asset_id, 1, 5 if asset_id in "34" else 9, uf="SP")
            for asset_id in stage_paths
        ],
    )
    result = odds.compute_direct_sale_probabilities(
        make_dataframe(spark, schema.HISTORY_SCHEMA, rows), assets
    )
    assert_same_rows(
        result.drop("uf").collect(),
        [("A", 3, 5 / 11), ("B", 4, 4 / 11), ("C", 1, 0.0), ("D", 1, 0.0)],
    )


def test_absorption_probabilities_are_exact_for_nearly_closed_cycle():
    transitions = [
        ("A", "B", 1.0),
        ("B", "A", 1 - 4e-6),
        ("B", "goal", 1e-6),
        ("B", None, 3e-6),
    ]
    assert absorption.compute_absorption_probabilities(
        transitions, "goal"
    ) == pytest.approx({"A": 0.25, "B": 0.25, "goal": 1}, rel=1e-9)


def test_absorption_solver_scales_to_thousands_of_stages():
    random_walk_transitions = [
        (f"{state}", f"{state + step}", 0.5)
        for state in range(1, 20_000)
        for step in (-1, 1)
    ]
    assert absorption.compute_absorption_probabilities(
        random_walk_transitions, "20000"
    ) == pytest.approx({f"{n}": n / 20_000 for n in range(1, 20_001)})

    cyclic_transitions = [
        (f"{n}", f"{(n * n + step) % 2500}", 0.3)
        for n in range(2500)
        for step in (1, 2, 3)
    ]
    probabilities = absorption.compute_absorption_probabilities(
        [*cyclic_transitions, *((f"{n}", "goal", 0.04) for n in range(2500))], "goal"
    )
    assert probabilities == pytest.approx(
        {**{f"{n}": 0.4 for n in range(2500)}, "goal": 1}
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """SELECT observed_at, if(grouping(uf) = 1, 'country', 'state'), uf, list(preco ORDER BY preco)
        FROM (SELECT DISTINCT * FROM listing_snapshots) WHERE preco IS NOT NULL GROUP BY observed_at, ROLLUP (uf)""",
    )
    prices_by_group = {row[:3]: row[3] for row in rows}
    estimates = queries.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(row[:4] for row in estimates) == Counter(
        (*key, len(prices)) for key, prices in prices_by_group.items()
    )
    for row in estimates:
        prices = prices_by_group[row[:3]]
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect.bisect_left(prices, row[name]) + 1,
                bisect.bisect_right(prices, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.01 * len(prices) + 1
                for rank in ranks
            )


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """SELECT kind, date_trunc(kind, observed_date)::DATE, uf,
            count(DISTINCT observed_date), count(DISTINCT numero_imovel)
        FROM (SELECT *, unnest(['week', 'month']) AS kind FROM listing_snapshots) GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4]
        for row in queries.approx_distinct_assets(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in rows}, rel=0.05, abs=2
    )


def test_daily_sketches_support_arbitrary_date_ranges(spark, sample_dir):
    _, rows = run_sql(
        sample_dir,
        """SELECT uf, count(DISTINCT numero_imovel) FROM listing_snapshots
        WHERE observed_date BETWEEN '2024-03-07' AND '2024-03-19' GROUP BY uf""",
    )
    daily_sketches = sketches.build_daily_asset_sketches(
        Tables(spark, sample_dir).snapshots
    )
    estimates = sketches.estimate_assets_between(
        daily_sketches, date(2024, 3, 7), date(2024, 3, 19)
    )
    assert dict(
        collect_sorted_tuples(estimates, "uf", "assets_estimate")
    ) == pytest.approx(dict(rows), rel=0.05, abs=2)
