"""Output sinks for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.sources.batch_tables import BatchTable, KeyedTable
from txnrisk.sources.folders import COMMIT_LOG, Folder
from txnrisk.sources.queue_files import queue_stream_writer, resolve_stream_folder
from txnrisk.sources.topics import JsonLinesTopic, WritableTopic
from txnrisk.streaming.runner import Output

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class OutputFactory:
    """Creates outputs checkpointed at `checkpoints/NAME` or `checkpoints/NAME/RUN_ID`."""

    checkpoints: str
    run_id: str | None = None

    def table(self, name: str, df: DataFrame, path: str) -> Output:
        """Append to a Parquet table, exactly once."""
        return self._files(
            name, df, df.writeStream.format("parquet").option("path", path), path
        )

    def topic(self, name: str, messages: DataFrame, topic: WritableTopic) -> Output:
        """Publish the `value` column: exactly once to a file-backed topic, at least once to a broker."""
        writer = topic.stream_writer(messages)
        if isinstance(topic, JsonLinesTopic):
            return self._files(name, messages, writer, topic.path)
        return Output(name, writer, self.checkpoint(name))

    def queue(self, name: str, records: DataFrame, path: str) -> Output:
        """Append to the CSV label queue, exactly once."""
        stream_path = resolve_stream_folder(records.sparkSession, path).path
        return self._files(
            name, records, queue_stream_writer(records, stream_path), stream_path
        )

    def preview(self, df: DataFrame, num_rows: int = PREVIEW_ROWS) -> Output:
        """Print the first rows of each batch, untruncated. Spark's console sink would collect the whole batch first."""
        return self.batches(
            "preview", df, lambda batch_df, _: batch_df.show(num_rows, truncate=False)
        )

    def changed_groups(
        self, name: str, aggregated: DataFrame, table: BatchTable | KeyedTable
    ) -> Output:
        """Write the aggregation groups updated by each micro-batch, exactly once."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # A replayed batch must still be computed, or the aggregation state would miss its updates.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.write(batch_df, batch_id)

        writer = aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
        return Output(name, writer, self.checkpoint(name), table.batch_log)

    def batches(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        batch_log: str | None = None,
    ) -> Output:
        """Pass each micro-batch of a stateless stream and its batch ID to `process_batch`, at least once."""
        return Output(
            name,
            df.writeStream.foreachBatch(process_batch),
            self.checkpoint(name),
            batch_log,
        )

    def checkpoint(self, name: str) -> str:
        return "/".join(filter(None, [self.checkpoints, name, self.run_id]))

    def _files(
        self, name: str, df: DataFrame, writer: DataStreamWriter, path: str
    ) -> Output:
        # Create the commit log up front so that readers ignore files from uncommitted batches.
        commit_log = (Folder(df.sparkSession, path) / COMMIT_LOG).create()
        return Output(name, writer, self.checkpoint(name), commit_log.path)
