"""Table swaps for a folder of Parquet tables.

Live tables are stored in ``<name>``, new tables are staged in ``_staging-<token>``, and replaced tables are backed up
in ``_previous/<token>``. The journal consists of small marker files in ``_swaps``.
"""

from collections import defaultdict

from pyspark.sql import SparkSession

from kithgraph.runtime import files
from kithgraph.sources.swaps import (
    PLANNED,
    Swap,
    Swapper,
    generate_token,
    extract_token,
)

# Object stores move a folder file by file, so a table can be partially moved. Between these two markers, any files in
# a table's live path belong to the new version; before and after, they belong to the old one.
_CLEARED, _WITHDRAWN = "cleared", "withdrawn"


class FolderSwapper(Swapper):
    """Swaps the tables in ``folder``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def paths_to_read(self, name: str) -> list[str]:
        """Return the paths of a table's last committed version, even while a swap is in progress."""
        for swap in self.open_swaps([name]):
            backup_path = self.aside(extract_token(swap.id), name)
            locations = (
                [backup_path]
                if _holds_new_tables(swap)
                else [backup_path, self.live(name)]
            )
            paths_by_file = {
                file: f"{location}/{file}"
                for location in locations
                for file in files.list_child_names(self._spark, location)
            }
            return [
                path for file, path in paths_by_file.items() if not file.startswith("_")
            ] or [backup_path]
        return [self.live(name)]

    def live(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def staged(self, token: str, name: str) -> str:
        return f"{files.staging_path(self._folder, token)}/{name}"

    def aside(self, token: str, name: str) -> str:
        return f"{self._folder}/_previous/{token}/{name}"

    def exists(self, location: str) -> bool:
        return files.exists(self._spark, location)

    def apply(self, swap: Swap) -> None:
        for source, target in self.moves_out(swap):
            files.move(self._spark, source, target)
        self.note(swap.id, _CLEARED)
        for source, target in self.moves_in(swap):
            files.move(self._spark, source, target)

    def revert(self, swap: Swap) -> None:
        if _holds_new_tables(swap):
            self._take_back(swap, self.moves_in(swap))
            self.note(swap.id, _WITHDRAWN)
        self._take_back(swap, self.moves_out(swap))

    def note(self, swap_id: str, marker: str, payload: str = "") -> None:
        files.write_text(
            self._spark, f"{self._folder}/_swaps/{swap_id}.{marker}", payload
        )

    def marks(self) -> dict[str, set[str]]:
        markers_by_swap = defaultdict(set)
        for file in files.list_child_names(self._spark, f"{self._folder}/_swaps"):
            swap_id, _, marker = file.partition(".")
            markers_by_swap[swap_id].add(marker)
        return {
            swap_id: markers
            for swap_id, markers in markers_by_swap.items()
            if PLANNED in markers
        }

    def plan(self, swap_id: str) -> str:
        return files.read_text(
            self._spark, f"{self._folder}/_swaps/{swap_id}.{PLANNED}"
        )

    def _take_back(self, swap: Swap, moves: list[tuple[str, str]]) -> None:
        """Undo ``moves``. For a partial move, restore the source's missing files and move duplicates to a backup path."""
        spark = self._spark
        for source, target in moves:
            if not self.exists(target):
                continue
            if not self.exists(source):
                files.move(spark, target, source)
                continue
            for file in sorted(
                {*files.list_child_names(spark, target)}
                - {*files.list_child_names(spark, source)}
            ):
                files.move(spark, f"{target}/{file}", f"{source}/{file}")
            if self.exists(target):
                files.move(
                    spark,
                    target,
                    self.aside(extract_token(swap.id), f"_spare-{generate_token()}"),
                )


def _holds_new_tables(swap: Swap) -> bool:
    return _CLEARED in swap.marks and _WITHDRAWN not in swap.marks
