"""Refresh a stored table of link scores as daily contact deliveries are ingested."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.temporal.contacts import validate_contacts
from kithgraph.operators.temporal.snapshots import ZeroWidthError
from kithgraph.plans.link_prediction import score_contacts
from kithgraph.runtime.frames import aggregate, digest, union_by_name
from kithgraph.runtime.scratch import scratch_scope
from kithgraph.settings import PredictionSettings
from kithgraph.sources.tables import SCHEMAS
from kithgraph.sources.versioned import BatchLog

logger = logging.getLogger(__name__)

_CHANGE_TYPE = "CASE WHEN old_score IS NULL THEN 'insert' WHEN new_score IS NULL THEN 'delete' ELSE 'update' END AS change"


class PredictionStore:
    """The ingested contacts and their link scores, stored in ``folder``.

    Snapshots are numbered backwards from the latest contact, so a delivery can shift every boundary and change every
    score. The scores are therefore fully recomputed from the stored contacts and merged with the stored scores in a
    single write. Each version of the table also serves as its change log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: PredictionSettings = PredictionSettings(),
    ):
        self._settings = settings
        self._contacts = BatchLog(
            spark, f"{folder}/contacts", f"{SCHEMAS['contacts']}, ts bigint"
        )
        self._ledger = BatchLog(
            spark, f"{folder}/ledger", "delivered_on date, digest decimal(38, 0)"
        )
        self._scores = BatchLog(
            spark,
            f"{folder}/scores",
            "src bigint, dst bigint, old_score double, new_score double",
        )

    def take_in(
        self, deliveries: DataFrame, may_be_too_short: bool = False
    ) -> DataFrame:
        """Ingest raw contacts, recompute the scores and merge them into the stored scores.

        Returns ``(src, dst, old_score, new_score, change)``, where ``change`` is ``insert``, ``update`` or ``delete``.
        A day may arrive in several batches. Its rows are skipped only if they exactly match one of its earlier batches
        or all of them combined, so a repeated call is a no-op and returns no rows. A log too short for its windows
        raises ZeroWidthError, or produces no scores if ``may_be_too_short`` is set.
        """
        self._add(deliveries)
        version = max(self._contacts.numbers(), default=None)
        if version is None or version in self._scores.numbers():
            return self._scores.read([]).selectExpr("*", _CHANGE_TYPE)
        with scratch_scope(deliveries.sparkSession):
            old_scores = self.scores()
            new_scores = self._fresh_scores(may_be_too_short)
            combined_df = union_by_name(
                old_scores.withColumnRenamed("score", "old_score"),
                new_scores.withColumnRenamed("score", "new_score"),
            )
            self._scores.write(
                version,
                aggregate(
                    combined_df,
                    PAIR_COLUMNS,
                    old_score="max(old_score)",
                    new_score="max(new_score)",
                ),
            )
        return self._scores.read([version]).selectExpr("*", _CHANGE_TYPE)

    def scores(self) -> DataFrame:
        """Return the current ``(src, dst, score)``."""
        latest_scores = self._scores.read(self._scores.numbers()[-1:])
        return latest_scores.filter("new_score IS NOT NULL").selectExpr(
            *PAIR_COLUMNS, "new_score AS score"
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows from all deliveries in their raw form."""
        return self._contacts.read().filter("ts IS NULL").drop("ts")

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded score versions, for a retention job to delete."""
        return self._scores.paths(self._scores.numbers()[:-1])

    def _add(self, deliveries: DataFrame) -> None:
        validated_df = validate_contacts(deliveries).withColumn(
            "contact_time", expr("if(ts IS NULL, contact_time, NULL)")
        )
        validated_df = validated_df.to(self._contacts.read([]).schema)
        batch_ids = self._contacts.numbers()
        if batch_ids and (duplicate_days := self._repeated_days(validated_df)):
            logger.info(
                "skipping the deliveries of %s, which were taken in before",
                ", ".join(map(str, duplicate_days)),
            )
            validated_df = validated_df.filter(
                col("delivered_on").isNull() | ~col("delivered_on").isin(duplicate_days)
            )
        if not validated_df.isEmpty():
            self._contacts.write(len(batch_ids), validated_df)

    def _repeated_days(self, validated_df: DataFrame) -> list:
        """Backfill missing batches into the ledger, then return the delivery dates whose digest matches the ledger."""
        for batch_id in set(self._contacts.numbers()) - set(self._ledger.numbers()):
            self._ledger.write(
                batch_id, _compute_daily_digests(self._contacts.read([batch_id]))
            )
        batch_digests = self._ledger.read()
        known_digests = batch_digests.union(
            aggregate(batch_digests, ["delivered_on"], digest="sum(digest)")
        )
        return sorted(
            day
            for day, _ in _compute_daily_digests(validated_df)
            .join(known_digests, known_digests.columns, "left_semi")
            .collect()
        )

    def _fresh_scores(self, may_be_too_short: bool) -> DataFrame:
        try:
            return score_contacts(
                self._contacts.read().filter("ts IS NOT NULL"), self._settings
            )
        except ZeroWidthError as exc:
            if not may_be_too_short:
                raise
            logger.warning("no scores yet: %s", exc)
            return self.scores().limit(0)


def _compute_daily_digests(validated_df: DataFrame) -> DataFrame:
    return aggregate(validated_df, ["delivered_on"], digest=digest(validated_df))
