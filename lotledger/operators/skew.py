"""Data skew detection and skew-aware joins using salting or broadcasting."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.sources.scratch import materialize

GROUP_ROWS_SETTING = "spark.lotledger.maxGroupRows"
TASK_ROWS_SETTING = "spark.lotledger.rowsPerTask"
BROADCAST_BYTES_SETTING = "spark.lotledger.maxBroadcastBytes"

DEFAULT_MAX_GROUP_ROWS = 100_000
DEFAULT_ROWS_PER_TASK = 500_000
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
MAX_PIECES = 4096
_SAMPLED_ROWS_PER_GROUP = 32
_MAX_PUSHDOWN_KEYS = 256
_MAX_COLLECTED_KEY_ROWS = 8192
# Up to this many skewed groups are inlined in the query plan as literals; larger sets are materialized as a table.
_MAX_INLINED_GROUPS = 1024


@dataclass(frozen=True)
class Groups:
    """A table's grouping keys and the skewed groups detected by sampling.

    `heavy` identifies the skewed groups by key hash, either in a tuple or, if there are many, in a table with
    their sizes. `partitions` is the partition count for the non-skewed groups, or None if Spark's default is
    sufficient. The estimate affects only how work is distributed, never the results, so it can be reused for
    any table derived from the sampled one.
    """

    keys: tuple[str, ...]
    heavy: "tuple[int, ...] | LookupTable" = ()
    piece_rows: float = math.inf
    most_pieces: int = 1
    partitions: int | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], group_size_bound: float = math.inf
    ) -> "Groups":
        """Sample the key columns to detect groups larger than `spark.lotledger.maxGroupRows`.

        Skewed groups are split into buckets of half that size, or larger if the total would exceed `MAX_PIECES`
        buckets. Sampling is skipped if `group_size_bound`, a known upper bound on rows per group, is within the limit.
        Otherwise the sample also sets the partition count for non-skewed groups, using `spark.lotledger.rowsPerTask`.
        """
        max_rows = int(
            rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
        if group_size_bound <= max_rows:
            return cls(tuple(keys))
        rows_per_task = int(
            rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / min(max_rows, rows_per_task))
        # The rollup adds a grand total row with a null group, which estimates the table's row count.
        group_sizes = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .select(_hash_keys(keys).alias("_group"))
            .rollup("_group")
            .agg((F.count("*") / fraction).alias("_size"))
            .filter(F.isnull("_group") | (F.col("_size") > max_rows))
        )
        size_by_group = dict(group_sizes.head(_MAX_INLINED_GROUPS + 2))
        if len(size_by_group) <= _MAX_INLINED_GROUPS + 1:
            total_rows = size_by_group.pop(None, 0)
            skewed_groups = tuple(size_by_group)
            skewed_rows = sum(size_by_group.values())
            max_size = max(size_by_group.values(), default=1)
        else:
            group_sizes = materialize(group_sizes)
            total_rows = group_sizes.filter(F.isnull("_group")).first()["_size"]
            skewed_groups = LookupTable.measure(
                group_sizes.filter(F.isnotnull("_group"))
            )
            skewed_rows, max_size = skewed_groups.rows.agg(
                F.sum("_size"), F.max("_size")
            ).first()
        rows_per_bucket = max(max_rows / 2, skewed_rows / MAX_PIECES)
        partitions = _choose_shuffle_partitions(
            rows.sparkSession, math.ceil((total_rows - skewed_rows) / rows_per_task)
        )
        return cls(
            tuple(keys),
            skewed_groups,
            rows_per_bucket,
            math.ceil(max_size / rows_per_bucket),
            partitions,
        )

    def sized_for(self, spark: SparkSession, row_count: int) -> "Groups":
        """Return a copy with `partitions` sized for `row_count` rows, or `self` if sampling detected skew."""
        if self.heavy:
            return self
        rows_per_task = int(
            spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )
        return replace(
            self,
            partitions=_choose_shuffle_partitions(
                spark, math.ceil(row_count / rows_per_task)
            ),
        )

    @property
    def fingerprint(self) -> Column:
        """The key hash that identifies a row's group in `heavy`."""
        return _hash_keys(self.keys)

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add `_pieces`, the bucket count for each row's group, or null if the group is not skewed."""
        if isinstance(self.heavy, tuple):
            return rows.withColumn(
                "_pieces", F.when(self.fingerprint.isin(*self.heavy), self.most_pieces)
            )
        hashed_df = rows.withColumn("_group", self.fingerprint)
        if self.heavy.is_small:
            joined_df = self.heavy.join(hashed_df, ["_group"], "left")
        else:
            num_salts = F.lit(self.most_pieces)
            joined_df = _add_salt(hashed_df, num_salts).join(
                _explode_salts(self.heavy.rows, num_salts), ["_group", "_salt"], "left"
            )
        return joined_df.withColumn(
            "_pieces", F.ceil(F.col("_size") / self.piece_rows)
        ).drop("_group", "_size", "_salt")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into a (non-skewed, skewed) pair of DataFrames."""
        flagged_df = self.with_pieces(rows)
        return flagged_df.filter(F.isnull("_pieces")).drop(
            "_pieces"
        ), flagged_df.filter(F.isnotnull("_pieces")).drop("_pieces")

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition non-skewed rows by key if `partitions` is set. No shuffle occurs if already partitioned this way."""
        return (
            rows.repartition(self.partitions, *self.keys) if self.partitions else rows
        )

    def distinct(self, rows: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Deduplicate rows. If no group is skewed, downstream operations on these keys reuse the shuffle and sort.

        The sort order is `order_by`, followed by the remaining columns from left to right.
        """
        if not self.heavy:
            return _deduplicate_by_sort(self.distribute(rows), self.keys, order_by)
        if not self.partitions:
            return rows.distinct()
        non_skewed_df, skewed_df = self.split(rows)
        return _deduplicate_by_sort(
            self.distribute(non_skewed_df), self.keys, order_by
        ).unionByName(skewed_df.distinct())

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join `rows` to a table with few rows per key. Supports inner joins and all left join types.

        Rows in skewed groups are salted with a content hash, so the salt is deterministic across task retries.
        Matching rows in `other` are replicated for every salt value.
        """
        if not self.heavy:
            return join_on(rows, other, self.keys, how, null_safe)
        num_salts = F.coalesce("_pieces", F.lit(1))
        aligned_df = other.withColumns(
            {key: F.col(key).cast(rows.schema[key].dataType) for key in self.keys}
        )
        salted_df = _add_salt(self.with_pieces(rows), num_salts).drop("_pieces")
        replicated_df = _explode_salts(self.with_pieces(aligned_df), num_salts).drop(
            "_pieces"
        )
        return join_on(
            salted_df, replicated_df, (*self.keys, "_salt"), how, null_safe
        ).drop("_salt")


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner or left join on shared key columns. With `null_safe`, null keys match each other."""
    if not null_safe:
        return rows.join(other, list(keys), how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join two large tables, salting any join keys that are skewed in `rows`."""
    return Groups.measure(rows, keys).join(rows, other, how, null_safe)


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join to a derived, typically small table. Broadcast it if it fits the size limit, otherwise use a salted join."""
    return LookupTable.measure(materialize(other)).join(rows, keys, how, null_safe)


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with precomputed size statistics, reusable across joins."""

    rows: DataFrame
    is_small: bool
    row_count: int

    @classmethod
    def measure(cls, rows: DataFrame) -> "LookupTable":
        """Check the size of a stored or materialized table against `spark.lotledger.maxBroadcastBytes`."""
        max_bytes = int(
            rows.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        )
        size_bytes, row_count = rows.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*")))), F.count("*")
        ).first()
        return cls(rows, (size_bytes or 0) <= max_bytes, row_count)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join `rows` (left side) to this table (right side)."""
        if self.is_small:
            return join_on(rows, F.broadcast(self.rows), keys, how, null_safe)
        return salted_join(rows, self.rows, keys, how, null_safe)


def build_key_prefilter(
    keys: DataFrame, are_distinct: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters a large table by join key, so that unmatched rows are not shuffled.

    `keys` must have one column. A small key set becomes a pushed-down predicate, which lets Parquet skip row groups.
    A larger set is applied as a broadcast semi join. If it is too large to broadcast, no rows are filtered out.
    Keys over the broadcast limit are first deduplicated and measured again, unless `are_distinct` is set.
    """
    key_lookup = LookupTable.measure(keys)
    if key_lookup.row_count <= _MAX_COLLECTED_KEY_ROWS:
        distinct_keys = {key for (key,) in keys.collect()}
        if len(distinct_keys) <= _MAX_PUSHDOWN_KEYS:
            return lambda rows: rows.filter(F.col(*keys.columns).isin(distinct_keys))
    if not key_lookup.is_small and not are_distinct:
        key_lookup = LookupTable.measure(materialize(keys.distinct()))
    return lambda rows: (
        key_lookup.join(rows, keys.columns, "left_semi")
        if key_lookup.is_small
        else rows
    )


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input with few files and partitions so that expensive per-row work uses every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        len(rows.inputFiles()) >= parallelism
        or rows.rdd.getNumPartitions() >= parallelism
    ):
        return rows
    return rows.repartition(parallelism, key)


def _choose_shuffle_partitions(spark: SparkSession, required: int) -> int | None:
    """Return the larger of `required` and the configured shuffle partition count, or None if the default suffices.

    Spark never adds shuffle partitions, and coalesces them to as few as one per core based on compressed size, a poor
    proxy for memory use in hash tables and sorts. The default suffices only if even that minimum meets `required`.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def _deduplicate_by_sort(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `rows.distinct()`, using one sort instead of two hash aggregations."""
    remaining_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    window = Window.partitionBy(*keys).orderBy(
        [*order_by, *remaining_cols] or list(keys)
    )
    # Adding zero normalizes -0.0 to 0.0, so the result does not depend on which duplicate is kept.
    normalized_floats = {
        name: F.col(name) + F.lit(0).cast(dtype)
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    flagged_df = rows.withColumns(normalized_floats).withColumn(
        "_is_copy", F.row_number().over(window) > F.rank().over(window)
    )
    return flagged_df.filter(~F.col("_is_copy")).drop("_is_copy")


def _add_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), num_salts))


def _explode_salts(rows: DataFrame, num_salts: Column) -> DataFrame:
    return rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts.cast("long") - 1))
    )


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)
