"""Versioned Parquet tables that stay consistent if an incremental job fails mid-write.

Storage is append-only: files are never overwritten or deleted. Each write attempt goes to a new folder, and a batch is
committed once Spark writes its ``_SUCCESS`` marker there. Retrying a committed batch is a no-op, which gives restarted
jobs exactly-once semantics. Each table supports a single writer at a time.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache, cached_property
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession

from kithgraph.runtime import files
from kithgraph.runtime.scratch import StoredTable, store

BUCKETS_SETTING = "spark.kithgraph.stateBuckets"
DEFAULT_BUCKETS = 8

# Approximate total number of hash slots across a table's buckets. Each bucket's files are sorted by slot.
_SLOTS = 1 << 16
# Parquet keeps min/max slot statistics per page. A lookup pushes down at most this many slot ranges, and small pages
# limit how much data is read outside them.
_MAX_SLOT_RANGES = 128
_PAGE_ROWS = 2048


class BatchLog:
    """An append-only log of numbered, atomically committed batches with the DDL ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | None = None):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._finished: dict[int, str] = {}

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        for name in files.list_child_names(self._spark, self._folder):
            number = name.partition("-")[0]
            is_new = number.isdigit() and int(number) not in self._finished
            if is_new and files.exists(self._spark, f"{self._folder}/{name}/_SUCCESS"):
                self._finished[int(number)] = f"{self._folder}/{name}"
        return sorted(self._finished)

    def write(
        self,
        number: int,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Write a batch with the given Parquet ``options``, unless that batch number is already committed."""
        if number not in self.numbers():
            path = f"{self._folder}/{number:010d}-{uuid.uuid4().hex}"
            writer = rows.write.options(**options).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(path, partitionBy=list(partition_by) or None)
            self._finished[number] = path

    def paths(self, numbers: Iterable[int]) -> list[str]:
        """Return the paths of the given committed batches."""
        numbers = list(numbers)
        if not self._finished.keys() >= set(numbers):
            self.numbers()
        return [self._finished[number] for number in numbers]

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = self.paths(self.numbers() if numbers is None else numbers)
        return self._spark.read.load(paths, format="parquet", schema=self._schema)


class KeyedTable:
    """A partitioned merge-on-read table with primary key ``keys`` that supports upserts and deletes.

    Each version stores only its changed rows, and reads return the latest row per key. A partition is compacted into a
    snapshot after ``compact_every`` changes, which bounds the number of versions a reader has to merge.
    A batch reads, writes and compacts only the partitions it affects.

    ``partition`` is either an integer SQL expression over the keys, such as a week index, or the key columns to
    hash-bucket by (all keys by default). The bucket count is fixed from ``spark.kithgraph.stateBuckets`` when the table
    is first used. Each bucket's files are sorted by a secondary hash (the slot), so small lookups can skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partition: str | Sequence[str] | None = None,
        compact_every: int = 16,
    ):
        self._spark, self._folder = spark, folder
        self._schema = f"{schema}, _version bigint, _deleted boolean, _slot int"
        self._changes = BatchLog(spark, f"{folder}/changes")
        self._snapshots = BatchLog(spark, f"{folder}/snapshots")
        self._columns = [field.split()[0] for field in schema.split(", ")]
        self._keys = list(keys)
        self._layout = partition or keys
        self._compact_every = compact_every
        self._parts_in = cache(self._list_parts)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._changes.numbers()

    def upsert(self, version: int, rows: DataFrame, deleted: str = "false") -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching the SQL predicate ``deleted`` delete their key.

        Versions must be increasing. An already committed version is left unchanged.
        """
        versions = self.versions()
        if version not in versions and version < max(versions, default=version):
            raise ValueError(f"version {version} cannot follow version {versions[-1]}")
        self._write(self._changes, version, rows, deleted)
        layers = self._layers(
            version + 1, self._parts_in(*self._changes.paths([version]))
        )
        if parts_to_compact := [
            part for part, paths in layers.items() if len(paths) > self._compact_every
        ]:
            self._write(
                self._snapshots,
                version,
                self.read(version + 1, parts=parts_to_compact),
                "false",
            )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in the given version."""
        return self._live(
            self._scan(self._parts_in(*self._changes.paths([version])).values())
        )

    def probe(self, rows: DataFrame) -> StoredTable:
        """Materialize rows containing the partition keys, recording their ``parts`` and ``slots`` in ``totals``."""
        return store(
            rows,
            parts=f"collect_set({self._partition})",
            slots=f"collect_set({self._slot})",
        )

    def matching(self, probe: StoredTable, before: int | None = None) -> DataFrame:
        """Read the rows matching a :meth:`probe` on the key columns it has. Other rows are dropped before merging."""
        layers = self._layers(before, probe.totals["parts"]).values()
        join_keys = [key for key in self._keys if key in probe.frame.columns]
        candidates = self._scan(
            (path for paths in layers for path in paths), probe.totals["slots"]
        )
        matched = candidates.join(
            probe.frame.select(*join_keys), join_keys, "left_semi"
        )
        return self._live(
            self._newest(matched)
            if any(len(paths) > 1 for paths in layers)
            else matched
        )

    def around(self, probe: StoredTable, before: int | None = None) -> DataFrame:
        """Read a superset of the rows that share partition keys with a :meth:`probe`, without joining to it."""
        return self.read(before, probe.totals["parts"], probe.totals["slots"])

    def read(
        self,
        before: int | None = None,
        parts: Iterable[int] | None = None,
        slots: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the latest state, or the state ``before`` a version, with best-effort partition and slot pruning."""
        layers = self._layers(before, parts).values()
        base = self._scan((paths[0] for paths in layers), slots)
        if not (change_paths := [path for paths in layers for path in paths[1:]]):
            return self._live(base)
        changes = self._scan(change_paths, slots)
        return self._live(
            base.join(changes, self._keys, "left_anti").unionByName(
                self._newest(changes)
            )
        )

    def superseded_paths(self) -> list[str]:
        """Return the paths no longer needed for reads or restarts, which a retention job can delete."""
        retained_states = (
            self._layers(before) for before in (None, *self.versions()[-1:])
        )
        retained_paths = {
            path
            for layers in retained_states
            for paths in layers.values()
            for path in paths
        }
        batch_paths = self._snapshots.paths(
            self._snapshots.numbers()
        ) + self._changes.paths(self.versions()[:-1])
        return [
            path
            for batch_path in batch_paths
            for path in self._parts_in(batch_path).values()
            if path not in retained_paths
        ]

    @cached_property
    def _partition(self) -> str:
        if isinstance(self._layout, str):
            return f"bigint({self._layout})"
        return f"pmod(xxhash64({', '.join(self._layout)}), {self._buckets})"

    @cached_property
    def _slot(self) -> str:
        if isinstance(self._layout, str):
            return "int(NULL)"
        slots_per_bucket = max(_SLOTS // self._buckets, 1)
        return f"int({self._partition} * {slots_per_bucket} + pmod(hash({', '.join(self._layout)}), {slots_per_bucket}))"

    @cached_property
    def _buckets(self) -> int:
        metadata_dir = f"{self._folder}/buckets"
        if not files.list_child_names(self._spark, metadata_dir):
            files.write_text(
                self._spark,
                f"{metadata_dir}/{self._spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))}",
                "",
            )
        return int(files.list_child_names(self._spark, metadata_dir)[0])

    def _write(
        self, log: BatchLog, version: int, rows: DataFrame, deleted: str
    ) -> None:
        metadata_exprs = (
            f"{version}L AS _version",
            f"{deleted} AS _deleted",
            f"{self._partition} AS part",
        )
        partitioned = rows.selectExpr(
            *self._columns, *metadata_exprs, f"{self._slot} AS _slot"
        ).hint("rebalance", "part")
        parquet_options = {"parquet.page.row.count.limit": _PAGE_ROWS}
        log.write(
            version,
            partitioned.sortWithinPartitions("part", "_slot"),
            ["part"],
            **parquet_options,
        )

    def _list_parts(self, batch_path: str) -> dict[int, str]:
        names = (
            name
            for name in files.list_child_names(self._spark, batch_path)
            if name.startswith("part=")
        )
        return {
            int(name.removeprefix("part=")): f"{batch_path}/{name}" for name in names
        }

    def _layers(
        self, before: int | None, parts: Iterable[int] | None = None
    ) -> dict[int, list[str]]:
        """Return each partition's paths, oldest first: its latest applicable snapshot, then any later changes.

        Batches are listed newest first, stopping as soon as every requested partition has a snapshot.
        """
        logs = (self._changes, self._snapshots)
        requested = None if parts is None else set(parts)
        batches = sorted(
            (number, is_snapshot)
            for is_snapshot, log in enumerate(logs)
            for number in log.numbers()
        )
        layers, resolved = defaultdict(list), set()
        while batches and resolved != requested:
            number, is_snapshot = batches.pop()
            if before is None or number < before:
                part_paths = self._parts_in(*logs[is_snapshot].paths([number]))
                for part in (
                    part_paths.keys()
                    if requested is None
                    else part_paths.keys() & requested
                ) - resolved:
                    layers[part].insert(0, part_paths[part])
                    resolved |= {part} if is_snapshot else set()
        return layers

    def _scan(
        self, paths: Iterable[str], slots: Sequence[int] | None = None
    ) -> DataFrame:
        rows = self._spark.read.load(list(paths), format="parquet", schema=self._schema)
        ranges = _compute_slot_ranges(slots or ())
        if not ranges or sum(last - first for first, last in ranges) > _SLOTS // 4:
            return rows
        return rows.filter(f"_slot IS NULL OR {_build_range_predicate(ranges)}")

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY _version DESC) AS _age"
        return rows.selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT _deleted").select(*self._columns)


def _compute_slot_ranges(slots: Iterable[int]) -> list[tuple[int, int]]:
    """Cover the slots with at most ``_MAX_SLOT_RANGES`` inclusive ranges, splitting at the largest gaps."""
    sorted_slots = sorted(slots)
    gaps = sorted(
        nlargest(
            _MAX_SLOT_RANGES - 1,
            pairwise(sorted_slots),
            key=lambda gap: gap[1] - gap[0],
        )
    )
    bounds = [*sorted_slots[:1], *chain(*gaps), *sorted_slots[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate matching the slot ranges, as a balanced tree of ORs."""
    if len(ranges) == 1:
        return "(_slot >= {} AND _slot <= {})".format(*ranges[0])
    return f"({_build_range_predicate(ranges[: len(ranges) // 2])} OR {_build_range_predicate(ranges[len(ranges) // 2 :])})"
