"""Base class for streaming jobs: a file source, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from kithgraph.runtime import files
from kithgraph.runtime.frames import digest
from kithgraph.runtime.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    On restart, Spark replays the last uncommitted batch with the same batch ID. Every write is keyed by that ID,
    so a new job instance on the same folder resumes without losing or duplicating rows.
    """

    source_schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Jobs that use Spark's state store aggregate here."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output table as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on a stream matching ``source_schema``. ``trigger`` is passed to Spark's stream writer."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._process_and_tidy)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def watch(self, input_path: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files arriving in ``input_path``."""
        reader = self.spark.readStream.schema(self.source_schema)
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
            input_path
        )

    def catch_up(self, input_path: str, max_files_per_batch: int = 1000) -> None:
        """Process the files added to ``input_path`` since the last run, then stop."""
        self.start(
            self.watch(input_path, max_files_per_batch), availableNow=True
        ).awaitTermination()

    def backfill(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replay stored rows through the job's input folder, running the query once per batch, and return the result.

        Each batch is identified by its index in ``batches`` and a content digest, and is published atomically and
        exactly once. An interrupted backfill can therefore be rerun with the same input.
        """
        input_path = f"{self.folder}/inbox"
        for index, batch in enumerate(batches):
            with files.staging_folder(self.spark, self.folder) as staging:
                observation = Observation()
                batch.observe(
                    observation, expr(f"{digest(batch)} AS digest")
                ).write.parquet(f"{staging}/rows")
                if not files.exists(
                    self.spark,
                    target_path := f"{input_path}/{index}-{observation.get['digest']}",
                ):
                    files.move(self.spark, f"{staging}/rows", target_path)
            self.catch_up(f"{input_path}/*")
        return self.result()

    def _process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)
