"""Write streams to stored tables with exactly-once semantics.

Spark replays an interrupted micro-batch with the same batch ID and the same rows. Stored table commits are
idempotent by batch ID, so no rows are lost or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from foldsmith.session import session_settings
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.stored_table import StoredTable

# Keep state on disk in RocksDB with changelog checkpointing. Disable row count tracking to avoid a read per write.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_micro_batches(
    stream: DataFrame,
    output: JobFolder,
    batch_fn: Callable[[DataFrame, int], object],
    *,
    large_state: bool = False
) -> None:
    """Process all available input, calling `batch_fn(batch_df, batch_id)` on each micro-batch's new or updated rows.

    With `large_state`, state is stored in RocksDB rather than on the heap. Explicit session settings take precedence.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
    )
    defaults = {
        name: value
        for name, value in _LARGE_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    # A query takes a copy of the session's settings when it starts.
    with session_settings(spark, defaults if large_state else {}):
        query = writer.start(checkpointLocation=output.path("checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregates: DataFrame,
    output: JobFolder,
    table: StoredTable,
    *,
    large_state: bool = False
) -> None:
    """Upsert the updated rows from each micro-batch of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(batch_id, batch_df):
            # The batch is already committed to the table, but Spark only saves its state once the rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    run_micro_batches(aggregates, output, upsert_batch, large_state=large_state)
