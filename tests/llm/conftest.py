import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_executed_plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that the test writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
