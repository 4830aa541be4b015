"""Helpers for running streaming queries that upsert into a keyed table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertone.sources.files import join_path
from tickertone.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class LiveTable:
    """A target table and the streaming query that updates it."""

    table: KeyedTable
    query: StreamingQuery

    def wait(self) -> None:
        """Block until the query terminates, raising its exception if it failed."""
        self.query.awaitTermination()

    def final_rows(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.wait()
        return self.table.read()


def start_upsert_stream(
    table: KeyedTable,
    updates_df: DataFrame,
    interval: str | None,
    process_batch: Callable[[DataFrame, str], None] | None = None,
) -> LiveTable:
    """Upsert each micro-batch into ``table``, or pass it to ``process_batch`` with an ID that is stable across replays.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates. The checkpoint is stored in the table directory,
    so restarting on the same table resumes the query.
    """
    handler = process_batch or (lambda batch_df, _: table.upsert(batch_df))

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        """Use the table session's AQE setting: stateful streams disable AQE, but writes need it to size tasks."""
        stream_conf = batch_df.sparkSession.conf
        aqe_key = "spark.sql.adaptive.enabled"
        original_value = stream_conf.get(aqe_key)
        stream_conf.set(aqe_key, table.spark.conf.get(aqe_key))
        try:
            handler(batch_df, f"stream-{batch_id}")
        finally:
            stream_conf.set(aqe_key, original_value)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        updates_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_aqe)
        .option("checkpointLocation", join_path(table.location, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )
    return LiveTable(table, query)
