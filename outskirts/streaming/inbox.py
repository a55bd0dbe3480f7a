"""Streaming file ingestion with exactly-once writes to output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from outskirts.session import changed_settings
from outskirts.sources.tables import SCHEMAS

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A landing directory for a raw table's files, with its streaming options.

    Logs may also use the ``text`` format. ``state_partitions`` defaults to the session's shuffle partition
    count; Spark fixes it on a job's first run and never changes it.
    """

    inbox_dir: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    poll_seconds: float | None = None
    state_partitions: int | None = None

    def rows(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the raw table's declared schema plus a ``source_file`` column.

        ``line_id`` is null for text files, because lines cannot be numbered when a file is split across tasks.
        """
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        source_file = "_metadata.file_path AS source_file"
        if self.file_format == "text":
            return reader.text(self.inbox_dir).selectExpr(
                "bigint(NULL) AS line_id", "value AS line", source_file
            )
        return reader.load(
            self.inbox_dir, self.file_format, SCHEMAS[table_name]
        ).selectExpr("*", source_file)

    def append(
        self, stream_df: DataFrame, job_dir: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append a stream's rows to the Parquet table ``<job_dir>/rows`` and return that table."""
        output_path = f"{job_dir}/rows"
        writer = (
            stream_df.writeStream.format("parquet")
            .option("path", output_path)
            .partitionBy(*partition_by)
        )
        _await_termination(self._start(writer, job_dir))
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(output_path)

    def update(
        self,
        stream_df: DataFrame,
        job_dir: str,
        write_batch: Callable[[DataFrame], object],
    ) -> None:
        """Run a streaming aggregation in update mode, passing each micro-batch's changed groups to ``write_batch``.

        A restart may replay the last batch with the same totals, so the write must be idempotent, e.g. an upsert.
        """
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: write_batch(batch_df)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        # A streaming query copies the session config when it starts.
        with changed_settings(stream_df.sparkSession, shuffle_conf):
            query = self._start(writer, job_dir)
        _await_termination(query)

    def _start(self, writer: DataStreamWriter, job_dir: str) -> StreamingQuery:
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        return writer.option("checkpointLocation", f"{job_dir}/progress").start()


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
