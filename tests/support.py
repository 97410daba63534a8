"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lotledger import schema
from lotledger.operators.skew import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING

TABLES = {
    "raw_files": schema.FETCHES_SCHEMA,
    "scrape_runs": schema.RUNS_SCHEMA,
    "state_sources": schema.STATES_SCHEMA,
    "listing_snapshots": schema.SNAPSHOT_SCHEMA,
    "legacy_snapshots": schema.LEGACY_SNAPSHOT_SCHEMA,
    "price_history": schema.HISTORY_SCHEMA,
    "asset_meta": schema.ASSETS_SCHEMA,
    "asset_lookups": schema.LOOKUPS_SCHEMA,
    "geocode_cache": schema.GEOCODES_SCHEMA,
    "saved_filters": schema.SAVED_FILTERS_SCHEMA,
}


def day(number):
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def make_timestamp(day_number, hour=8):
    return datetime(2024, 1, 1, hour) + timedelta(days=day_number - 1)


def make_listing(number, day_number=1, hour=8, **fields):
    """Build a snapshot or history row. Omitted fields become null."""
    time_fields = {
        "observed_at": make_timestamp(day_number, hour),
        "observed_date": day(day_number),
    }
    return {"numero_imovel": number, **time_fields, **fields}


def asset(number, first_day=1, last_day=1, **fields):
    return {
        "numero_imovel": number,
        "first_seen": day(first_day),
        "last_seen": day(last_day),
        **fields,
    }


def make_arrow_table(table_schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def make_dataframe(spark, table_schema, rows):
    return spark.createDataFrame(make_arrow_table(table_schema, rows), table_schema)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name, table_schema in TABLES.items():
        pq.write_table(
            make_arrow_table(table_schema, rows_by_table.get(table_name, ())),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floating-point rounding in sums."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def low_size_thresholds(spark, max_rows=8):
    """Temporarily lower size thresholds so small tables exercise the skew-handling and non-broadcast paths."""
    return settings(
        spark, {GROUP_ROWS_SETTING: str(max_rows), BROADCAST_BYTES_SETTING: "0"}
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
