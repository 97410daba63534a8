import os
from datetime import timezone
from pathlib import Path

import pytest

from lotledger.cli import main
from lotledger.plans.tracking import HISTORY, get_archive
from lotledger.schema import ASSET_KEY, SNAPSHOT_SCHEMA
from lotledger.sources.csv_export import read_export
from tests.scenario import snapshot_rows
from tests.support import (
    make_dataframe,
    make_timestamp,
    collect_sorted_tuples,
    write_tables,
)

HEADER = "N° do imóvel;UF;Endereço;Preço;Desconto;Descrição\n"


@pytest.fixture
def run(spark, store, capsys):
    def run_command(*args, exit_code=0):
        assert main([*map(str, args), "--store", store.root]) == exit_code
        return "".join(capsys.readouterr())

    return run_command


def write_list_file(landing_dir, run_id, uf, *records, header=HEADER):
    """Write a synthetic list file to the landing directory."""
    path = Path(landing_dir, f"run_{run_id}", f"Lista_imoveis_{uf}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        header + "".join(f"{record};{'x' * 200}\n" for record in records),
        encoding="cp1252",
    )


def test_end_to_end_ingest_overview_timeline_and_export(spark, run, store, tmp_path):
    data_dir = write_tables(
        tmp_path,
        scrape_runs=[
            {"run_id": run_id, "started_utc": make_timestamp(29 + run_id, 11)}
            for run_id in (1, 2)
        ],
        state_sources=[{"uf": "SP", "source_rank": 1}, {"uf": "SE", "source_rank": 2}],
    )
    landing_dir = tmp_path / "landed"
    write_list_file(landing_dir, 1, "SE", "01;;RUA ERRADA;1,00;0", "02;;AV. B;50,00;10")
    write_list_file(landing_dir, 1, "SP", "01;;RUA (A);2.000.000,00;0")
    assert "published" in run("refresh", "--data", data_dir, "--landed", landing_dir)

    write_list_file(landing_dir, 2, "SP", "01;;RUA (A);R$ 1.234.567,89;40%")
    assert "failed" in run(
        "ingest", "--data", data_dir, "--landed", landing_dir, "--runs", 2
    )
    assert "30/01/2024 08:00" in run("overview")
    run("track")
    output = run(
        "overview",
        "--states",
        "SP",
        "--min-discount",
        30,
        "--search",
        "(a",
        "--literal-search",
    )
    assert all(text in output for text in ("31/01/2024 08:00", "R$ 1,234,568", "40%"))
    assert "No listing passes" in run("overview", "--max-price", 10)
    assert "Preço (R$)" in run("listings")
    assert "RUA (A) — " in run("card", "01")
    assert run("timeline", "01").count("2024-01-3") == 2

    run("export", tmp_path / "export")
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path / "export"))
    ) == collect_sorted_tuples(get_archive(store).latest())


def test_analysis_and_extract_commands_read_from_store(spark, run, tmp_path):
    runs = [
        {"run_id": run_id, "started_utc": make_timestamp(run_id, 11)}
        for run_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, scrape_runs=runs, state_sources=[{"uf": "SP", "source_rank": 1}]
    )
    records_by_run = {
        1: ["01;SP;SANTOS;100;1º Leilão", "02;SP;ITU;50;1º Leilão"],
        2: ["01;SP;SANTOS;60;2º Leilão", "03;RJ;PARATY;9;"],
    }
    for run_id, records in records_by_run.items():
        write_list_file(
            tmp_path / "landed",
            run_id,
            "SP",
            *records,
            header="N° do imóvel;UF;Cidade;Preço;Modalidade;Descrição\n",
        )
        run("refresh", "--data", data_dir, "--landed", tmp_path / "landed")
        run("hand-over", "extract", tmp_path / "extract")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "extract")), ASSET_KEY, "price_cuts"
    ) == [("01", 1), ("03", 0)]

    def run_and_read(command, *options):
        run(command, *options, "--output", tmp_path / command)
        return spark.read.parquet(str(tmp_path / command))

    assert collect_sorted_tuples(
        run_and_read("facets", "--states", "RJ"), "facet_value"
    ) == [("2º Leilão",), ("PARATY",), ("RJ",), ("SP",)]
    assert collect_sorted_tuples(
        run_and_read("price-drops"), ASSET_KEY, "drop_brl"
    ) == [("01", 40)]
    assert collect_sorted_tuples(
        run_and_read("stage-moves"), ASSET_KEY, "to_stage"
    ) == [("01", "2º Leilão")]
    assert collect_sorted_tuples(run_and_read("delisted"), ASSET_KEY, "last_preco") == [
        ("02", 50)
    ]
    assert collect_sorted_tuples(
        run_and_read("drilldown", "01", "03", "--min-price", 10), ASSET_KEY, "preco"
    ) == [("01", 60), ("01", 100)]


def test_refresh_requires_only_landing_dir(run, store, tmp_path):
    for uf in ("SE", "SP"):
        write_list_file(tmp_path, 1, uf, "01;;RUA A;1,00;0")
    for path in tmp_path.glob("run_1/*"):
        landed_at = make_timestamp(5, hour=2).replace(tzinfo=timezone.utc).timestamp()
        os.utime(path, (landed_at, landed_at))
    run("refresh", "--landed", tmp_path)
    assert collect_sorted_tuples(
        get_archive(store).latest(), ASSET_KEY, "uf", "observed_at"
    ) == [("01", "SP", make_timestamp(4, hour=23))]


def test_missing_data_is_reported(run):
    assert "There is no snapshot" in run("overview")
    assert "There is no snapshot" in run("track", exit_code=1)
    assert "no snapshots to rebuild" in run("rebuild-history", "replay", exit_code=1)


def test_rebuild_history_merges_late_arriving_snapshot(spark, run, store, tmp_path):
    data_dir = write_tables(tmp_path, listing_snapshots=snapshot_rows(1, 2, 3))
    inbox_dir = tmp_path / "inbox"
    make_dataframe(spark, SNAPSHOT_SCHEMA, snapshot_rows(1, 3)).write.parquet(
        str(inbox_dir)
    )
    run("stream", "changes", "--inbox", inbox_dir, "--data", data_dir)
    run("archive", "--data", data_dir)
    run("catch-up")
    assert (
        collect_sorted_tuples(store.read(HISTORY), ASSET_KEY).count(("reverting",)) == 1
    )
    run("rebuild-history", "merge-late")
    assert (
        collect_sorted_tuples(store.read(HISTORY), ASSET_KEY).count(("reverting",)) == 3
    )


def test_query_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "facet_values",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "facets"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "facets")).count() > 0
