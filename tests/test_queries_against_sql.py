"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest
from pyspark.sql import DataFrameWriter

from lotledger.catalog import all_queries, get_reference_sql
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    low_size_thresholds,
    write_tables,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_no_unwanted_operators(df):
    plan = get_executed_plan(df)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]


@pytest.fixture(autouse=True)
def check_the_plan_of_every_write(monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_no_unwanted_operators(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)


def assert_query_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    expected_columns, expected_rows = run_sql(
        data_dir, get_reference_sql(QUERIES[name])
    )
    assert_no_unwanted_operators(result_df)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)
    return expected_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_data_with_skew_handling(spark, messy_dir, name):
    with low_size_thresholds(spark):
        assert assert_query_matches_sql(spark, name, messy_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, data_dir)
    elif name == "overview_text":
        assert "no snapshot" in QUERIES[name](spark, data_dir).first().notice
    else:
        assert QUERIES[name](spark, data_dir).collect() == []
