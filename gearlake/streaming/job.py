"""A streaming job that connects an input stream to a lake table sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gearlake.streaming.sinks import AppendSink, MergeSink


@dataclass(frozen=True)
class StreamJob:
    """Pass each micro-batch of ``stream`` and its key to ``handle``, which writes to ``result``.

    Call :meth:`catch_up` on a schedule, or start :meth:`writer` to run continuously. The checkpoint
    is stored in the result table's directory, so a job on the same lake resumes where it stopped.
    """

    stream: DataFrame
    result: AppendSink | MergeSink
    handle: Callable[[DataFrame, str], None]

    def writer(self) -> DataStreamWriter:
        """Return the configured stream writer, ready for a trigger and ``start()``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._on_batch
        )
        return writer.option(
            "checkpointLocation", f"{self.result.table.path}/checkpoint"
        )

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, then stop and return the result table."""
        self.writer().trigger(availableNow=True).start().awaitTermination()
        if not self.result.table.exists():
            self.handle(
                self.stream.sparkSession.createDataFrame([], self.stream.schema),
                "empty",
            )
        return self.result.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Include the query ID in the batch key so a new query is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.handle(batch_df, f"{query_id}/{batch_id}")
