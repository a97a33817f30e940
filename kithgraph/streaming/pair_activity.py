"""Per-pair aggregations over a contact stream."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.functions.times import SECONDS_PER_DAY, week_index_sql, utc_date_sql
from kithgraph.operators.graph.edges import normalize_pairs
from kithgraph.operators.temporal.bursts import (
    DEFAULT_GAP_SECONDS,
    aggregate_burst_fragments,
    with_burst_end,
)
from kithgraph.operators.temporal.contacts import valid_contacts
from kithgraph.operators.temporal.snapshots import (
    compute_decayed_weights,
    filter_growing_links,
    compute_snapshot_deltas,
)
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import materialize, store
from kithgraph.settings import PredictionSettings, require_count, require_number
from kithgraph.sources.tables import SCHEMAS
from kithgraph.sources.versioned import KeyedTable
from kithgraph.streaming.job import StreamJob

_LONG_BURSTS = 2**31


class DailyPairCounts(StreamJob):
    """Counts contacts per unordered pair and UTC day. Late rows count toward their event date.

    The state is unbounded and no day is ever final, so counts are kept in the table instead of Spark's state store.
    """

    source_schema = SCHEMAS["contacts"]
    _KEYS = ("day", *PAIR_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "day date, src bigint, dst bigint, contacts bigint"
        week_expr = "floor(unix_date(day) / 7)"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, self._KEYS, week_expr
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's counts to the stored counts, reading only the affected week partitions."""
        contacts = valid_contacts(batch).selectExpr(
            f"{utc_date_sql('ts')} AS day", *ORDERED_PAIR
        )
        incoming = self._counts.probe(
            aggregate(contacts, self._KEYS, contacts="count(1)")
        )
        combined = incoming.frame.unionByName(
            self._counts.matching(incoming, before=batch_id)
        )
        self._counts.upsert(
            batch_id, aggregate(combined, self._KEYS, contacts="sum(contacts)")
        )

    def result(self) -> DataFrame:
        """Return ``(day, src, dst, contacts)``."""
        return self._counts.read()


class WeeklyTemporalGraph(StreamJob):
    """Maintains the time-weighted contact graph, using calendar weeks as snapshots so their boundaries stay fixed.

    Each pair's weight is stored as of its last active week. Decay for later weeks is a plain multiplication applied at
    read time, so a batch rewrites only the pairs it contains and inactive pairs need no updates.
    """

    source_schema = SCHEMAS["contacts"]

    def __init__(
        self, spark: SparkSession, folder: str, decay: float = PredictionSettings.decay
    ):
        super().__init__(spark, folder)
        require_number("decay", decay)
        self._decay = decay
        self._weekly = KeyedTable(
            spark,
            f"{folder}/weekly",
            "src bigint, dst bigint, week bigint, contacts bigint",
            [*PAIR_COLUMNS, "week"],
            PAIR_COLUMNS,
        )
        self._weights = KeyedTable(
            spark,
            f"{folder}/weights",
            "src bigint, dst bigint, last_week bigint, weight double, magnitude double",
            PAIR_COLUMNS,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch to the weekly counts and recompute the weights of the affected pairs."""
        keys = [*PAIR_COLUMNS, "week"]
        contacts = valid_contacts(batch).selectExpr(
            *ORDERED_PAIR, f"{week_index_sql('ts')} AS week"
        )
        batch_counts = aggregate(contacts, keys, contacts="count(1)", changed="true")
        incoming = self._weekly.probe(
            batch_counts.withColumnRenamed("week", "arrived_in")
        )
        combined = union_by_name(
            incoming.frame.withColumnRenamed("arrived_in", "week"),
            self._weekly.matching(incoming, before=batch_id),
        )
        weekly_counts = materialize(
            aggregate(
                combined, keys, contacts="sum(contacts)", changed="bool_or(changed)"
            )
        )
        self._weekly.upsert(batch_id, weekly_counts.filter("changed"))

        with_last_week = weekly_counts.selectExpr(
            "*", "max(week) OVER (PARTITION BY src, dst) AS last_week"
        )
        deltas = compute_snapshot_deltas(
            with_last_week.selectExpr("*", "last_week - week AS snapshot")
        )
        self._weights.upsert(
            batch_id, compute_decayed_weights(deltas, self._decay, ["last_week"])
        )

    def result(self) -> DataFrame:
        """Return the links ``(src, dst, weight)`` as of the week of the latest contact."""
        weights = self._weights.read()
        latest_week = weights.selectExpr("coalesce(max(last_week), 0)").first()[0]
        decay_expr = f"pow({double_literal(self._decay)}, {latest_week} - last_week)"
        decayed = weights.selectExpr(
            *PAIR_COLUMNS,
            f"weight * {decay_expr} AS weight",
            f"abs(magnitude * {decay_expr}) AS magnitude",
        )
        return filter_growing_links(decayed)


class LinkRegister(StreamJob):
    """Tracks the first and last contact time and the initial sender for each pair of distinct ids.

    The state is one row per pair, so it is kept in Spark's state store and batches never need to read the table.
    """

    source_schema = SCHEMAS["contacts"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "src bigint, dst bigint, first_ts bigint, last_ts bigint, opened_by bigint"
        )
        self._register = KeyedTable(spark, f"{folder}/register", schema, PAIR_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate per pair. If both ids sent a message at the earliest timestamp, ``opened_by`` is the smaller id."""
        contacts = normalize_pairs(valid_contacts(stream), "ts", "src AS sender")
        return aggregate(
            contacts,
            PAIR_COLUMNS,
            first_ts="min(ts)",
            last_ts="max(ts)",
            opened_by="min(struct(ts, sender)).sender",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the pairs updated by the batch. A replayed batch is still consumed so the state store advances."""
        if batch_id in self._register.versions():
            batch.write.format("noop").mode("overwrite").save()
        self._register.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        """Return ``(src, dst, first_ts, last_ts, opened_by)``."""
        return self._register.read()


class ContactBursts(StreamJob):
    """Sessionizes each pair's contacts into bursts separated by more than ``gap_seconds`` of inactivity.

    A late row can extend a burst or merge two, which Spark's session windows support only within a watermark. Bursts
    are partitioned by end week, except that bursts longer than a day share a dedicated partition. A row can therefore
    affect only that partition and the weeks around its timestamp.
    """

    source_schema = SCHEMAS["contacts"]
    _KEYS = (*PAIR_COLUMNS, "first_ts", "last_ts")

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = DEFAULT_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        require_count("gap", gap_seconds)
        self._gap = gap_seconds
        schema = (
            "src bigint, dst bigint, first_ts bigint, last_ts bigint, contacts bigint"
        )
        partition_expr = f"if(last_ts - first_ts > {SECONDS_PER_DAY}, {_LONG_BURSTS}, {week_index_sql('last_ts')})"
        self._bursts = KeyedTable(
            spark, f"{folder}/bursts", schema, self._KEYS, partition_expr
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into its pairs' stored bursts, deleting the old row of any burst that was extended."""
        week_bounds = week_index_sql(f"first_ts - {self._gap}"), week_index_sql(
            f"last_ts + {self._gap + SECONDS_PER_DAY}"
        )
        fragments = aggregate_burst_fragments(valid_contacts(batch), self._gap)
        incoming = store(
            fragments, weeks=f"flatten(collect_set(sequence({', '.join(week_bounds)})))"
        )
        candidates = self._bursts.read(
            before=batch_id, parts=[_LONG_BURSTS, *incoming.totals["weeks"]]
        )
        existing = materialize(
            candidates.join(incoming.frame, list(PAIR_COLUMNS), "left_semi")
        )
        sessionized = with_burst_end(union_by_name(incoming.frame, existing), self._gap)
        merged = aggregate(
            sessionized,
            [*PAIR_COLUMNS, "burst_end"],
            first_ts="min(first_ts)",
            contacts="sum(contacts)",
        )
        combined = union_by_name(
            merged.withColumnRenamed("burst_end", "last_ts"),
            existing.withColumnRenamed("contacts", "had"),
        )
        compared = aggregate(
            combined, self._KEYS, contacts="max(contacts)", had="max(had)"
        )
        self._bursts.upsert(
            batch_id,
            compared.filter("contacts IS DISTINCT FROM had"),
            deleted="contacts IS NULL",
        )

    def result(self) -> DataFrame:
        """Return ``(src, dst, first_ts, last_ts, contacts)``."""
        return self._bursts.read()
