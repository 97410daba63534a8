"""Publish tables to fixed paths for downstream tools that read plain Parquet rather than a store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources import folders

_OWN_FOLDER = "_LOTLEDGER"


def hand_over(df: DataFrame, target: str) -> DataFrame:
    """Replace the contents of `target` with `df` using `next_version`, and read back the result."""
    with next_version(df.sparkSession, target) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(target)


@contextmanager
def next_version(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that replaces `target` when the block exits without an error.

    A failed write leaves the previous version in place. Replaced versions are kept in `<target>.versions/` for a
    retention policy to expire. Raises `FileExistsError` if `target` is a non-empty folder not written by lotledger.
    """
    target = target.rstrip("/")
    target_exists = folders.exists(spark, target)
    if (
        target_exists
        and folders.find(spark, target, "*")
        and not folders.exists(spark, f"{target}/{_OWN_FOLDER}")
    ):
        raise FileExistsError(f"{target} holds files that lotledger did not write.")

    version_prefix = f"{target}.versions/{datetime.now(timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{version_prefix}-new"
    folders.touch(spark, f"{version_prefix}-new/{_OWN_FOLDER}")
    if target_exists:
        folders.move(spark, target, f"{version_prefix}-replaced")
    try:
        folders.move(spark, f"{version_prefix}-new", target)
    except Exception:
        if target_exists:
            folders.move(spark, f"{version_prefix}-replaced", target)
        raise
