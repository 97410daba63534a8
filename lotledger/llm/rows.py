"""Row keys and helpers for joining results computed on narrow DataFrames back to the full corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ("doc_id", "row_hash")
REPEATS_PER_RUN = 1 << 14


def non_text_columns(docs: DataFrame) -> list[Column]:
    """Return all columns except `text`, quoting their names to handle special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]


def row_hash(docs: DataFrame) -> Column:
    """Hash all columns of a row. Together with `doc_id`, the hash identifies a row and its exact duplicates."""
    return F.xxhash64(
        F.xxhash64("text"),
        *(F.xxhash64(column.cast("string")) for column in non_text_columns(docs)),
    )


def row_sort_key(*extra_columns: str) -> Column:
    """Return the row key as a struct that sorts by `doc_id`, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY, *extra_columns)


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    docs: DataFrame, attributes: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join `attributes`, which must have at most one row per `ROW_KEY`, to `docs` as the struct column `name`."""
    struct_col = F.col(name)
    join_condition = (row_hash(docs) == struct_col["row_hash"]) & F.col(
        "doc_id"
    ).eqNullSafe(struct_col["doc_id"])
    return docs.join(attributes.select(F.struct("*").alias(name)), join_condition, how)


def explode_repeats(df: DataFrame, max_count: int) -> DataFrame:
    """Explode each row into `count` copies, replacing `count` (which must be positive) with a 1-based `repeat` index.

    If `max_count` exceeds `REPEATS_PER_RUN`, each row's runs of copies after the first are repartitioned across
    the cores before being exploded, so that no single task generates a large part of the corpus.
    """
    count = F.col("count").cast("long")
    start = F.col("repeat")
    runs = df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), count, F.lit(REPEATS_PER_RUN)))
    )
    if max_count > REPEATS_PER_RUN:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        runs = runs.filter(start == 1).unionByName(
            runs.filter(start > 1).repartition(parallelism, "row_hash", "repeat")
        )
    end = F.least(count, start + (REPEATS_PER_RUN - 1))
    return runs.withColumn("repeat", F.explode(F.sequence(start, end))).drop("count")


def replicate_rows(
    docs: DataFrame, copy_counts: DataFrame, max_copies: int = 1
) -> DataFrame:
    """Return exactly `copies` rows for each `ROW_KEY` in `copy_counts`, regardless of duplicates in `docs`."""
    keys = ["row_hash", "identity"]
    id_struct = F.struct("doc_id").alias("identity")
    deduped = docs.select(
        row_hash(docs).alias("row_hash"), id_struct, F.struct("*").alias("row")
    ).dropDuplicates(keys)
    selected = deduped.join(
        copy_counts.filter(F.col("copies") > 0).select("row_hash", id_struct, "copies"),
        keys,
    )
    return explode_repeats(
        selected.withColumnRenamed("copies", "count"), max_copies
    ).select("row.*")
