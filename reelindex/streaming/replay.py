"""Replay archived tables through a streaming job, for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelindex.files import Folder
from reelindex.functions import literals
from reelindex.sources.parquet import ParquetTables, read_table_stream
from reelindex.streaming.batches import start_available
from reelindex.workspace import make_unique_path

# Maps each replayable table to its arrival timestamp column.
ARRIVAL_TIME_COLUMNS = {
    "change_feed": "received_at",
    "bulk_responses": "received_at",
    "incoming_docs": "sent_at",
    "catalogue_edits": "committed_at",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 64 * 1024 * 1024


class StreamReplayer:
    """Replays tables in arrival order, split into a few roughly equal chunks (deliveries).

    The job stops after each delivery and resumes from its checkpoint for the next, as it would
    under a scheduler. Its streams run in a dedicated Spark session.
    """

    def __init__(self, archive: ParquetTables, deliveries: int = 3) -> None:
        if deliveries < 2:
            raise ValueError("a replay needs at least two deliveries")
        self.archive = archive
        self.deliveries = deliveries
        self._folder = Folder(archive.spark, make_unique_path(archive.spark, "replay"))
        self._tables: list[str] = []
        self._session = archive.spark.newSession()
        for name, value in (
            archive.spark.conf.getAll.items() - self._session.conf.getAll.items()
        ):
            if self._session.conf.isModifiable(name) or not name.startswith("spark."):
                self._session.conf.set(name, value)

    def stream(self, table_name: str) -> DataFrame:
        """Stage a table's rows for replay and return the stream that will read them."""
        df = self.archive[table_name]
        arrival_column = ARRIVAL_TIME_COLUMNS[table_name]
        quantiles = ", ".join(
            f"{index} / {self.deliveries}" for index in range(1, self.deliveries)
        )
        bounds = (
            df.selectExpr(
                f"percentile_approx({arrival_column}, array({quantiles}))"
            ).first()[0]
            or []
        )
        bucket_terms = (
            f" + if({arrival_column} > {literals.timestamp(bound)}, 1, 0)"
            for bound in bounds
        )
        bucketed_df = self.archive.spread(table_name).selectExpr(
            "*", f"0{''.join(bucket_terms)} AS delivery"
        )
        bucketed_df.write.partitionBy("delivery").parquet(
            f"{self._folder.path}/waiting/{table_name}"
        )
        self._folder.make(f"inbox/{table_name}")
        self._tables.append(table_name)
        return read_table_stream(
            self._session, table_name, f"{self._folder.path}/inbox/{table_name}"
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Move the staged deliveries to the input folder in order, running the job after each."""
        for index in range(self.deliveries):
            for table_name in self._tables:
                partition_path = f"{table_name}/delivery={index}"
                if self._folder.exists(f"waiting/{partition_path}"):
                    self._folder.rename(
                        f"waiting/{partition_path}", f"inbox/{partition_path}"
                    )
            self._start(writer).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, capping its state partitions according to the archive's size.

        A streaming query fixes its shuffle partition count from the session at startup and never
        coalesces partitions, and each partition writes files in every batch.
        """
        spark = self._session
        configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        total_bytes = sum(map(self.archive.size, self._tables))
        target_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_PARTITION
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            min(int(configured_partitions), target_partitions),
        )
        try:
            return start_available(writer, f"{self._folder.path}/checkpoint")
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, configured_partitions)
