"""Intermediate tables, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources import folders

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_block", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder below `spark.checkpoint.dir`, inside one folder per application."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_root(spark).rstrip('/')}/lotledger-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike an RDD checkpoint, Parquet allows downstream column pruning and gives the optimizer
    size statistics for join planning.
    """
    folder = new_scratch_path(rows.sparkSession, "table")
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(folder)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that `materialize` wrote inside the block."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            file_system, hadoop_path = folders.resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file:{Path(tempfile.mkdtemp(prefix='lotledger-')).resolve()}"
