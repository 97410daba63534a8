"""Write a stream to a store, with one commit per micro-batch."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotledger.operators.skew import join_on
from lotledger.sources.scratch import materialize, temporary_tables
from lotledger.sources.store import Step, Store, Table


def start_idempotent_sink(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Step, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch, committing its writes atomically with the batch ID.

    After a restart, Spark retries a batch with the same ID. The batch is skipped if already committed, and is
    otherwise reprocessed against the same committed tables. With a trigger interval in `every`, such as
    `5 minutes`, the query keeps running; without one, it stops after processing the available data.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = Step(store)
        if batch_id > step.marker.notes.get(last_batch_key, -1):
            with temporary_tables(store.spark):
                process_batch(step, batch_df)
            step.marker.notes[last_batch_key] = batch_id
            step.publish()

    writer = stream.writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{store.root}/_checkpoints/{name}")


def read_matching_partitions(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Read the stored partitions that the rows of `df` belong to. All other partitions are pruned."""
    return store.read(
        table, [part for (part,) in df.select(table.part()).distinct().collect()]
    )


def deduplicate_across_batches(
    step: Step, state_table: Table, df: DataFrame
) -> DataFrame:
    """Record and return the distinct rows not seen in earlier batches, matching on the columns of `state_table`.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict deduplication state. The state
    is stored in Parquet instead, where each batch reads only the partitions it touches.
    """
    seen_df = read_matching_partitions(step.store, state_table, df)
    new_df = materialize(
        df.distinct().join(seen_df, state_table.schema.names, "left_anti")
    )
    step.add(state_table, new_df)
    return new_df


def merge_partial_aggregates(
    step: Step,
    table: Table,
    partial_aggs: DataFrame,
    merge_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge a batch's partial aggregates, one row per key, into the stored rows with the same keys."""
    partial_aggs = materialize(partial_aggs)
    partitions_df = read_matching_partitions(step.store, table, partial_aggs)
    stored_aggs = join_on(
        partitions_df,
        partial_aggs.select(*table.keys),
        table.keys,
        "left_semi",
        null_safe=True,
    )
    agg_exprs = (
        merge_func(name).alias(name) for name, merge_func in merge_funcs.items()
    )
    step.add(
        table,
        stored_aggs.unionByName(partial_aggs).groupBy(*table.keys).agg(*agg_exprs),
    )
