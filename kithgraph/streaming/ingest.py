"""Ingest a contact stream into a validated, deduplicated table partitioned by day."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.functions.times import utc_date_sql
from kithgraph.operators.temporal.contacts import validate_contacts, valid_contacts
from kithgraph.runtime import files
from kithgraph.runtime.scratch import store
from kithgraph.runtime.threads import run_concurrently
from kithgraph.sources.tables import SCHEMAS
from kithgraph.sources.versioned import BatchLog
from kithgraph.streaming.job import StreamJob

_MESSAGE_KEY = [*PAIR_COLUMNS, "ts"]


class ContactIngest(StreamJob):
    """Writes deduplicated messages to ``<folder>/messages/day=.../batch=...`` and invalid rows to ``quarantine``.

    Messages are deduplicated on sender, receiver and timestamp. Duplicates can arrive arbitrarily late, so the output
    table serves as the deduplication state: each batch is anti-joined against only the day partitions it affects.
    """

    source_schema = SCHEMAS["contacts"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._messages = f"{folder}/messages"
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", self.source_schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's new messages. A replayed batch overwrites its own partitions."""
        messages = (
            valid_contacts(batch)
            .distinct()
            .selectExpr("*", f"{utc_date_sql('ts')} AS day")
        )
        incoming, _ = run_concurrently(
            self.spark,
            lambda: store(
                messages, days="transform(collect_set(day), day -> string(day))"
            ),
            lambda: self.quarantine.write(
                batch_id, validate_contacts(batch).filter("ts IS NULL").drop("ts")
            ),
        )
        affected_days = {f"day={day}" for day in incoming.totals["days"]} & set(
            files.list_child_names(self.spark, self._messages)
        )
        existing = self._read(
            [f"{self._messages}/{day}" for day in sorted(affected_days)]
        ).filter(f"batch < {batch_id}")
        new_messages = incoming.frame.join(
            existing, _MESSAGE_KEY, "left_anti"
        ).selectExpr("*", f"{batch_id}L AS batch")
        writer = new_messages.hint("rebalance", "day").write.partitionBy("day", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._messages
        )

    def result(self) -> DataFrame:
        """Return ``(src, dst, ts, day)``."""
        return self._read(
            [self._messages] if files.exists(self.spark, self._messages) else []
        ).drop("batch")

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            "src bigint, dst bigint, ts bigint, day date, batch bigint"
        )
        return (reader.option("basePath", self._messages) if paths else reader).parquet(
            *paths
        )
