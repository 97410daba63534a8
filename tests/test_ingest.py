"""Validate ingestion and its audits against the pure-Python reference parser."""

import re
from collections import Counter, defaultdict

import pytest

from lotledger import schema
from lotledger.ingest import queries
from lotledger.ingest.records import has_valid_key, read_records
from lotledger.plans import queries as jobs
from lotledger.schema import ASSET_KEY, NUMERIC_COLUMNS, TRACKED_COLUMNS
from lotledger.sources.landing import land_files, scan_landed_files
from lotledger.sources.tables import Tables
from lotledger.streaming.queries import stream_ingest_files
from tests import plain_parser as plain
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_table,
    low_size_thresholds,
    collect_sorted_tuples,
)

# Synthetic list file with common data quality issues.
SAMPLE_FILE = "\r\n".join(
    [
        "Lista de Imóveis;;Gerada em 02/01/2024",
        "",
        " N° do imóvel;UF;Cidade;Endereço;Preço;Desconto;Descrição",
        ' 001 ;SP ; SANTOS ;"RUA A; 10";R$ 120.000,50;40%;Casa – 2 quartos',
        "002;;SANTOS;RUA B;a combinar;;N/A",
        " ;SP;SANTOS;RUA C;1,00;0;Casa",
        "004;SP;CAMPINAS",
        "005;SP;SANTOS;RUA E;1,00;0;Casa;extra",
        '006;SP; ;"RUA ""F""";1.234;;"duas',
        'linhas"',
        '007;SP;"SANTOS" SP;RUA G',
        '008;SP;"SANTOS',
        "009;SP;SANTOS",
    ]
).encode("cp1252")


def make_fetch(spark, payload):
    """Build a single-row fetch DataFrame, padding the synthetic payload to pass the minimum size check."""
    padded_payload = b" " * 200 + b"\n" + payload
    fetch = {
        "file_id": 1,
        "run_id": 1,
        "source_uf": "MG",
        "http_status": 200,
        "payload": padded_payload,
    }
    return make_dataframe(spark, schema.FETCHES_SCHEMA, [fetch])


def read_listings(fetches_df):
    return read_records(fetches_df).filter(has_valid_key())


def assert_same_dicts(actual_df, expected):
    assert expected
    assert_same_rows(
        actual_df.collect(),
        [[row[name] for name in actual_df.columns] for row in expected],
    )


def test_parses_valid_records_and_flags_malformed_records(spark):
    fetches_df = make_fetch(spark, SAMPLE_FILE)
    columns = (
        ASSET_KEY,
        "uf",
        "cidade",
        "bairro",
        "endereco",
        "preco",
        "desconto",
        "descricao",
    )
    assert collect_sorted_tuples(read_listings(fetches_df), *columns) == [
        ("001", "SP", "SANTOS", None, "RUA A; 10", 120000.5, 40.0, "Casa – 2 quartos"),
        ("002", None, "SANTOS", None, "RUA B", None, None, None),
        ("004", "SP", "CAMPINAS", None, None, None, None, None),
        ("006", "SP", "", None, 'RUA "F"', 1.234, None, "duas\r\nlinhas"),
    ]
    assert collect_sorted_tuples(
        read_records(fetches_df).dropna(subset="reason"),
        "record_no",
        "reason",
        "field_count",
    ) == [
        (3, "no_key", 7),
        (5, "too_many_fields", 8),
        (7, "broken_quote", None),
        (8, "broken_quote", None),
    ]


def test_file_with_undefined_cp1252_byte_falls_back_to_latin1(spark):
    listings_df = read_listings(
        make_fetch(spark, b"Numero do imovel;Descricao\n1;a\x96b\n2;\x81")
    )
    assert collect_sorted_tuples(listings_df, ASSET_KEY, "uf", "descricao") == [
        ("1", "MG", "a\x96b"),
        ("2", "MG", "\x81"),
    ]


@pytest.mark.parametrize(
    "label, appraisal",
    [
        (b'"Valor de\r\navaliacao"', 5.0),
        (b'"Valor de avaliacao', 5.0),
        (b'"Valor" de venda', None),
    ],
)
def test_multiline_header_requires_valid_quoting(spark, label, appraisal):
    fetches_df = make_fetch(
        spark,
        b"Numero do imovel;UF;"
        + label
        + b';Cidade\r\n1;SP;5;"SANTOS"\r\n2;RJ;5;NITEROI',
    )
    actual = collect_sorted_tuples(
        read_records(fetches_df),
        ASSET_KEY,
        "record_no",
        "valor_avaliacao",
        "cidade",
        "reason",
    )
    assert actual == [
        ("1", 1, appraisal, "SANTOS", None),
        ("2", 2, appraisal, "NITEROI", None),
    ]


def test_long_and_wide_records_are_not_truncated(spark):
    long_text = 'diz "oi";\n' * 100_000 + "fim"
    escaped_text = long_text.replace('"', '""')
    wide_record = ";".join(['"x"'] * 50_000)
    payload = (
        f'Numero do imovel;UF;Descricao\n1;SP;"{escaped_text}"\n{wide_record}'.encode()
        + b"\n " * 50_000
    )
    records_df = read_records(make_fetch(spark, payload))
    assert collect_sorted_tuples(
        records_df, "record_no", "field_count", "raw.descricao"
    ) == [(1, 3, long_text), (2, 50_000, "x")]


def test_parse_list_files(spark, data_dir):
    expected = [row for file in plain.parse_files(data_dir) for row in file.listings()]
    assert_same_dicts(queries.parse_list_files(spark, data_dir), expected)


@pytest.mark.parametrize("query", [jobs.ingest_snapshots, stream_ingest_files])
def test_snapshots(spark, data_dir, query):
    assert_same_dicts(query(spark, data_dir), plain.snapshot_rows(data_dir))


def test_ingest_report(spark, data_dir):
    fetches = read_table(data_dir, "raw_files")
    files = plain.parse_files(data_dir)
    expected = []
    for run_id in set(plain.run_times(data_dir)) & {
        fetch["run_id"] for fetch in fetches
    }:
        for uf in (state["uf"] for state in read_table(data_dir, "state_sources")):
            state_files = [
                file
                for file in files
                if (file.fetch["run_id"], file.fetch["source_uf"]) == (run_id, uf)
            ]
            keyless_file_count = sum(
                ASSET_KEY not in file.columns for file in state_files
            )
            reason_counts = Counter(
                reason for file in state_files for _, _, reason in file.classified()
            )
            status = (
                "failed"
                if not state_files
                else "parse_error" if keyless_file_count == len(state_files) else "ok"
            )
            fetch_count = sum(
                (fetch["run_id"], fetch["source_uf"]) == (run_id, uf)
                for fetch in fetches
            )
            malformed_count = (
                reason_counts["broken_quote"] + reason_counts["too_many_fields"]
            )
            expected.append(
                (
                    run_id,
                    uf,
                    status,
                    fetch_count,
                    len(state_files),
                    keyless_file_count,
                    malformed_count,
                    reason_counts[None],
                )
            )
    assert_same_rows(queries.ingest_report(spark, data_dir).collect(), expected)


def test_list_file_profile(spark, data_dir):
    expected = [
        file.fetch
        | {
            "size_bytes": len(file.fetch["payload"]),
            "file_encoding": file.encoding,
            "header_line": file.header_line or 0,
            "header_found": file.header_line is not None,
            "header_fields": len(file.labels),
            "known_columns": len(set(file.columns) - {None}),
            "has_key": ASSET_KEY in file.columns,
        }
        for file in plain.parse_files(data_dir)
    ]
    assert_same_dicts(queries.list_file_profile(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    file_counts = Counter()
    shadowed_counts = Counter()
    for file in plain.parse_files(data_dir):
        for label in set(file.labels) - {""}:
            column = plain.resolve_column_name(label)
            key = (file.fetch["run_id"], label, column)
            file_counts[key] += 1
            shadowed_counts[key] += bool(column) and file.columns.index(
                column
            ) < file.labels.index(label)
    expected = [(*key, file_counts[key], shadowed_counts[key]) for key in file_counts]
    assert_same_rows(queries.header_drift(spark, data_dir).collect(), expected)


def test_rejected_records(spark, data_dir):
    expected = [
        file.fetch
        | {
            "record_no": record_no,
            "reason": reason,
            "field_count": fields and len(fields),
        }
        for file in plain.parse_files(data_dir)
        for record_no, fields, reason in file.classified()
        if reason
    ]
    assert_same_dicts(
        queries.rejected_records(spark, data_dir).drop("record_text"), expected
    )


def test_number_parse_audit(spark, data_dir):
    values_by_pattern = defaultdict(list)
    for row in (row for file in plain.parse_files(data_dir) for row in file.keyed()):
        for name in NUMERIC_COLUMNS:
            values_by_pattern[
                name, row[name] and re.sub("[0-9]+", "9", row[name].strip())
            ].append(plain.to_number(row[name]))
    expected = []
    for key, values in values_by_pattern.items():
        parsed = [value for value in values if value is not None]
        expected.append(
            (
                *key,
                len(values),
                len(parsed),
                min(parsed, default=None),
                max(parsed, default=None),
            )
        )
    assert_same_rows(queries.number_parse_audit(spark, data_dir).collect(), expected)


def test_state_backfill_audit(spark, data_dir):
    expected = [
        file.fetch
        | {
            "listing_rows": len(states),
            "backfilled": all(row["uf"] is None for row in file.keyed()),
            "null_uf_rows": states.count(None),
            "foreign_uf_rows": sum(
                uf not in (None, file.fetch["source_uf"]) for uf in states
            ),
        }
        for file in plain.parse_files(data_dir)
        if (states := [row["uf"] for row in file.listings()])
    ]
    assert_same_dicts(queries.state_backfill_audit(spark, data_dir), expected)


def test_duplicate_key_conflicts(spark, data_dir):
    expected = [
        (
            *key,
            len(rows),
            len({row["source_uf"] for row in rows}),
            len({tuple(row[name] for name in TRACKED_COLUMNS) for row in rows}),
            rows[0]["file_id"],
            rows[0]["preco"],
            min(
                (row["preco"] for row in rows if row["preco"] is not None), default=None
            ),
            max(
                (row["desconto"] for row in rows if row["desconto"] is not None),
                default=None,
            ),
        )
        for key, rows in plain.records_by_asset(data_dir).items()
        if len(rows) > 1
    ]
    assert_same_rows(
        queries.duplicate_key_conflicts(spark, data_dir).collect(), expected
    )


def test_snapshot_best_discount(spark, data_dir):
    expected = []
    for rows in plain.records_by_asset(data_dir).values():
        max_discount_row = max(
            rows, key=lambda row: (row["desconto"] is not None, row["desconto"] or 0)
        )
        expected.append(max_discount_row | {"is_first": max_discount_row is rows[0]})
    assert_same_dicts(queries.snapshot_best_discount(spark, data_dir), expected)


def test_recover_utf8_files(spark, data_dir):
    utf8_fetches = [
        fetch
        for fetch in plain.accepted(data_dir)
        if not fetch["payload"].isascii()
        and fetch["payload"].decode("utf-8", "ignore").encode() == fetch["payload"]
    ]
    expected = [
        row
        for fetch in utf8_fetches
        for row in plain.parse_file(fetch, "utf-8-sig").listings()
    ]
    assert_same_dicts(queries.recover_utf8_files(spark, data_dir), expected)


def test_daily_refresh_matches_row_by_row_reference(spark, data_dir):
    history = sorted(
        read_table(data_dir, "price_history"), key=lambda row: row["observed_at"]
    )
    latest_by_asset = {row[ASSET_KEY]: row for row in history}
    history_count = len(history)
    last_seen = {
        row[ASSET_KEY]: row["last_seen"] for row in read_table(data_dir, "asset_meta")
    }
    fetched_run_ids = {row["run_id"] for row in read_table(data_dir, "raw_files")}
    snapshots = plain.snapshot_rows(data_dir)
    expected = []
    for run_id, observed_at in plain.run_times(data_dir).items():
        rows, new_count, changed_count = (
            [row for row in snapshots if row["run_id"] == run_id],
            0,
            0,
        )
        for row in (
            row
            for row in rows
            if observed_at.date() >= last_seen.get(row[ASSET_KEY], observed_at.date())
        ):
            last_seen[row[ASSET_KEY]], previous = (
                observed_at.date(),
                latest_by_asset.get(row[ASSET_KEY]),
            )
            if not previous or (
                observed_at > previous["observed_at"]
                and any(row[name] != previous[name] for name in TRACKED_COLUMNS)
            ):
                (
                    latest_by_asset[row[ASSET_KEY]],
                    history_count,
                    new_count,
                    changed_count,
                ) = (
                    row,
                    history_count + 1,
                    new_count + (not previous),
                    changed_count + bool(previous),
                )
        if run_id in fetched_run_ids:
            status = "published" if rows else "aborted"
            expected.append(
                (
                    run_id,
                    observed_at,
                    status,
                    len(rows),
                    new_count,
                    changed_count,
                    history_count,
                    len(last_seen),
                )
            )
    with low_size_thresholds(spark):
        assert_same_rows(jobs.daily_refresh(spark, data_dir).collect(), expected)


def test_landed_files_round_trip(spark, messy_dir, tmp_path):
    fetches_df = Tables(spark, messy_dir).fetches
    successful_df = fetches_df.filter("http_status = 200 AND payload IS NOT NULL").drop(
        "file_path"
    )
    landing_dir = str(tmp_path / "listas de março")
    assert land_files(fetches_df, landing_dir) == successful_df.count()
    assert collect_sorted_tuples(
        scan_landed_files(spark, landing_dir).drop("file_path")
    ) == collect_sorted_tuples(successful_df)
