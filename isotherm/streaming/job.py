"""Base class and shared helpers for the streaming jobs."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from isotherm.errors import StreamFinishedError
from isotherm.functions.clock import timestamp_literal
from isotherm.sources import files
from isotherm.sources.tables import (
    BatchLog,
    MergeOnReadTable,
    CopyOnWriteTable,
    VersionedFolder,
)
from isotherm.workspace import persisted, session_setting

logger = logging.getLogger(__name__)

# Exceeds any valid record timestamp by more than any job's watermark delay and window length.
_END_OF_TIME = "10001-01-01"


class StreamJob:
    """A streaming job that stores its checkpoints and outputs in one folder.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped. Without one it processes
    all available data and exits, which suits a scheduler. Either way, a job on the same folder resumes
    from the last checkpoint. Spark may then replay the last batch, so every sink either
    skips batches that it has already applied or is idempotent.

    ``late_rows`` counts the rows dropped by a watermark across this instance's runs.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval
        self.late_rows = 0
        self._closing = False
        self._outputs: dict[str, VersionedFolder] = {}

    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on its input streams."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the job's main output as written so far."""
        raise NotImplementedError

    def run(self, *streams: DataFrame) -> None:
        """Start the job and await termination. If one of its queries fails, the others are stopped."""
        queries = self.start(*streams)
        last_batch_ids = dict.fromkeys(queries, -1)
        try:
            terminated = False
            while not terminated:
                terminated = all([query.awaitTermination(1) for query in queries])
                last_batch_ids = {
                    query: self._count_late_rows(query, batch_id)
                    for query, batch_id in last_batch_ids.items()
                }
        finally:
            for query in queries:
                query.stop()

    def finish(self, *streams: DataFrame) -> None:
        """Process the remaining input, then flush all results still waiting on the watermark.

        This marks the input as complete, so the job cannot be restarted. If interrupted, call it again.
        """
        if files.exists(self.spark, self._end("_FINISHED")):
            raise StreamFinishedError(f"The job in {self.folder} has been finished")
        self.interval = None
        if not files.exists(self.spark, self._end("declared")):
            self.run(*streams)
            files.create_text_atomically(
                self.spark, self._end("declared"), "The input is complete."
            )
        self._closing = True
        try:
            self.run(*streams)
        finally:
            self._closing = False
        files.create_text_atomically(self.spark, self._end("_FINISHED"), "")

    def _until_finished(self, stream: DataFrame) -> DataFrame:
        """Union the stream with a far-future heartbeat that advances the watermark once ``finish`` is called."""
        files.create_folder(self.spark, self._end(""))
        heartbeat = [
            timestamp_literal(_END_OF_TIME) if dtype == "timestamp_ntz" else lit(None)
            for _, dtype in stream.dtypes
        ]
        return stream.union(self.spark.readStream.text(self._end("")).select(heartbeat))

    def _end(self, name: str) -> str:
        return f"{self.folder}/end/{name}"

    def _count_late_rows(self, query: StreamingQuery, last_batch_id: int) -> int:
        """Add rows dropped after ``last_batch_id`` to ``late_rows`` and return the latest non-empty batch ID."""
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                if dropped := sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ):
                    self.late_rows += dropped
                    logger.warning(
                        "Batch %d dropped %d rows that came too late",
                        last_batch_id,
                        dropped,
                    )
        return last_batch_id

    def _log(self, name: str, *partition_by: str) -> BatchLog:
        return self._outputs.setdefault(
            name, BatchLog(self.spark, f"{self.folder}/{name}", partition_by)
        )

    def _table(self, name: str, partition_expr: Column) -> CopyOnWriteTable:
        return self._outputs.setdefault(
            name, CopyOnWriteTable(self.spark, f"{self.folder}/{name}", partition_expr)
        )

    def _folded(
        self,
        name: str,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> MergeOnReadTable:
        return self._outputs.setdefault(
            name,
            MergeOnReadTable(
                self.spark, f"{self.folder}/{name}", partition_expr, merge_fn
            ),
        )

    def _sink(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its ID."""
        if not self._closing and files.exists(self.spark, self._end("declared")):
            raise StreamFinishedError(
                f"The input of the job in {self.folder} has been declared complete"
            )
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )

    def _append(self, name: str, stream: DataFrame) -> StreamingQuery:
        """Start a query that appends a stream to the named batch log."""
        batch_log = self._log(name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_log.has_applied(batch_id):
                consume_batch(batch_df)
            else:
                batch_log.append(batch_df, batch_id)

        return self._sink(name, stream, write_batch)

    def _upsert(
        self,
        name: str,
        aggregates: DataFrame,
        table: CopyOnWriteTable,
        key_cols: Sequence[str],
    ) -> StreamingQuery:
        """Start a query that upserts streaming aggregates into a table."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_applied(batch_id):
                consume_batch(batch_df)
            else:
                with persisted(batch_df):
                    table.upsert(batch_df, key_cols, batch_id)

        # A no-data micro-batch would only evict old state, which the next batch does anyway.
        with session_setting(
            self.spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
        ):
            return self._sink(name, aggregates, write_batch, "update")


def consume_batch(batch_df: DataFrame) -> None:
    """Write an already applied batch to the no-op sink. Spark commits state only when the batch is consumed."""
    batch_df.write.format("noop").mode("append").save()
