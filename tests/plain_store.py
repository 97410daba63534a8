"""Pure-Python reference implementation of the daily job and store reports, used to validate the Spark jobs."""

from itertools import pairwise
from typing import NamedTuple

from lotledger.schema import (
    ASSET_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    ASSET_KEY,
    TRACKED_COLUMNS,
)
from tests.support import read_table


class Publication(NamedTuple):
    """Published tables keyed by asset ID. Each history entry is a list of rows, oldest first."""

    snapshot: dict
    history: dict
    assets: dict


def build_publications(folder, listings):
    """Return the initial table state, followed by the state after each run with rows in `listings`."""
    history = {}
    for row in sorted(
        read_table(folder, "price_history"), key=lambda row: row["observed_at"]
    ):
        history.setdefault(row[ASSET_KEY], []).append(row)
    publications = [
        Publication(
            {},
            history,
            {row[ASSET_KEY]: row for row in read_table(folder, "asset_meta")},
        )
    ]
    for run in sorted(
        read_table(folder, "scrape_runs"),
        key=lambda run: (run["started_utc"], run["run_id"]),
    ):
        if snapshot := {
            row[ASSET_KEY]: row for row in listings if row["run_id"] == run["run_id"]
        }:
            publications.append(
                _apply_snapshot(
                    snapshot,
                    dict(publications[-1].history),
                    dict(publications[-1].assets),
                )
            )
    return publications


def store_lifecycle_report(folder, publications):
    snapshot, history, assets = publications[-1]
    for asset_id, rows in history.items():
        for previous, current in pairwise(rows):
            prices = (previous["preco"], current["preco"])
            stages = (previous["modalidade"], current["modalidade"])
            event = (
                current["observed_at"],
                current["observed_date"],
                assets.get(asset_id, {}).get("uf"),
                *prices,
                *stages,
            )
            if stages[0] != stages[1]:
                yield asset_id, "stage_move", *event
            if None not in prices and prices[1] < prices[0]:
                yield asset_id, "price_drop", *event
    failed_states = {row["uf"] for row in read_table(folder, "state_sources")} - {
        row["uf"] for row in snapshot.values()
    }
    for asset_id, row in assets.items():
        if snapshot and asset_id not in snapshot and row["uf"] not in failed_states:
            price, stage = _values(
                history.get(asset_id, [{}])[-1], ("preco", "modalidade")
            )
            yield asset_id, "delisted", None, row["last_seen"], row[
                "uf"
            ], price, None, stage, None


def explore_published_store(folder, publications):
    snapshot, history, _ = publications[-1]
    has_prices = any((row["preco"] or 0) > 0 for row in snapshot.values())
    for asset_id in snapshot.keys() & {
        row[ASSET_KEY] for row in read_table(folder, "asset_lookups")
    }:
        row = snapshot[asset_id]
        passes_price_filter = not has_prices or 0 <= (row["preco"] or 0) <= 500_000
        if (
            row["uf"] in ("GO", "MG", "RJ", "SP")
            and (row["desconto"] or 0) >= 10
            and passes_price_filter
        ):
            current_values = _values(
                row, ("uf", "cidade", "preco", "desconto", "modalidade")
            )
            for step_no, history_row in list(
                enumerate(history.get(asset_id, ()), 1)
            ) or [(0, {})]:
                yield asset_id, step_no, *_values(
                    history_row, ("observed_date", *TRACKED_COLUMNS)
                ), *current_values


def roll_back_run(folder, publications):
    snapshot, history, assets = publications[-2:][0]
    for asset_id, row in assets.items():
        retained_count, original_count = (
            len(table.get(asset_id, ()))
            for table in (history, publications[-1].history)
        )
        yield *_values(
            row, ASSET_COLUMNS
        ), retained_count, original_count - retained_count, asset_id in snapshot


def _apply_snapshot(snapshot, history, assets):
    for asset_id, row in snapshot.items():
        observed_date = row["observed_date"]
        history_rows = history.get(asset_id, [])
        stored_asset = assets.get(
            asset_id, {"first_seen": observed_date, "last_seen": observed_date}
        )
        if observed_date < stored_asset["last_seen"]:
            continue
        assets[asset_id] = (
            stored_asset
            | {name: row[name] for name in (ASSET_KEY, *DESCRIPTIVE_COLUMNS)}
            | {"last_seen": observed_date}
        )
        if not history_rows or (
            row["observed_at"] > history_rows[-1]["observed_at"]
            and _values(row) != _values(history_rows[-1])
        ):
            history[asset_id] = [*history_rows, row]
    return Publication(snapshot, history, assets)


def _values(row, columns=TRACKED_COLUMNS):
    return [row.get(name) for name in columns]
