"""Helpers for writing streams to tables.

Every job in this package returns a ``DataStreamWriter``. The caller sets the checkpoint location
and trigger, or uses `run_available_now`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelindex.sinks.table import KeyedTable
from reelindex.workspace import scratch_scope, stored


def foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and a batch id that is stable across replays.

    Each batch is passed through ``reduce``, materialized, and read back in the caller's session.
    This way stateful operators run once per batch, and the handler's joins get adaptive query
    execution, which streaming queries may lack.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(stored(reduce(batch_df), spark), f"{query_id}/{batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_updates(aggregate_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the updates of a streaming aggregate into ``table``. Batch replays are idempotent."""
    table.create(aggregate_df.schema)
    return aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def start_available(writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
    """Start a query that resumes from the checkpoint, processes all available data, and stops."""
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Call `start_available` and block until the query terminates."""
    start_available(writer, checkpoint_path).awaitTermination()
