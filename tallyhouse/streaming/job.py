"""Shared file source, checkpointing and query startup for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.runtime import CODEGEN_CONF, session_settings
from tallyhouse.sources.partitions import overwrite_all
from tallyhouse.sources.schemas import SCHEMAS

# Per-order state outgrows the heap, so store it on disk in RocksDB. With changelog
# checkpointing, each batch uploads only its state changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the table's declared schema.

    ``maxFileAge`` is raised because by default Spark skips files modified over a week before the
    newest one, which could drop late files that are moved into the directory.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


@dataclass
class StreamJob(ABC):
    """Base class for streaming jobs that store their output table and checkpoint in ``folder``.

    Restarting with the same folder resumes the job. If ``every`` is a trigger interval such as
    ``"5 minutes"``, it runs until stopped; otherwise it ends once caught up. ``partitions``
    overrides the session's shuffle partition count, which stateful queries fix at the first start.
    """

    spark: SparkSession
    folder: str
    _: KW_ONLY
    every: str | None = None
    partitions: int | None = None

    @property
    def path(self) -> str:
        """The Parquet directory of the job's output table."""
        return f"{self.folder}/rows"

    def read(self) -> DataFrame:
        """Read the output table as of the last completed batch."""
        return self.spark.read.parquet(self.path)

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the job on the raw input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. Spark may replay the batch after a restart."""

    def _run(
        self,
        stream_df: DataFrame,
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        conf = CODEGEN_CONF | (_STATE_STORE_CONF if large_state else {})
        if self.partitions is not None:
            conf["spark.sql.shuffle.partitions"] = self.partitions
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with session_settings(self.spark, conf):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def _land(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch to Parquet. Even a replayed batch must run to update the state."""
        staging_path = f"{self.folder}/incoming"
        overwrite_all(batch_df, staging_path)
        return self.spark.read.schema(batch_df.schema).parquet(staging_path)
