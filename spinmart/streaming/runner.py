"""Run streaming queries that write to the warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinmart import filesystem
from spinmart.schemas import EVENT_COLUMNS, to_ddl
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

BatchWriter = Callable[[Warehouse, DataFrame, str], None]


@dataclass(frozen=True)
class StreamTarget:
    """The target warehouse and checkpoint location of a streaming query.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it
    processes the available data and stops. Either way, a restart resumes from ``checkpoint``.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None

    def prepare(self, *tables: Table) -> None:
        """Create any missing tables so that they can be read before the first micro-batch."""
        for table in tables:
            self.warehouse.create(table)

    def start(
        self, stream_df: DataFrame, batch_writer: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``batch_writer(warehouse, batch_df, load_id)`` for each micro-batch of ``stream_df``.

        Retries are idempotent: after a failure, Spark replays the uncommitted batch with the same
        rows. It gets the same load ID, so it replaces anything written by the failed attempt.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so include the query ID to keep load IDs unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_writer(self.warehouse, batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


def read_event_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of typed events from the Parquet files arriving under ``input_dir``."""
    reader = spark.readStream.schema(to_ddl(EVENT_COLUMNS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(filesystem.escape_glob(input_dir), recursiveFileLookup=True)
