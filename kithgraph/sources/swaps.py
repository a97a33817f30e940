"""Atomic multi-table swaps for storage that can only rename one table at a time.

A swap writes its plan to a journal at the destination, moves the old tables to backup locations, moves the new ones
in, and writes a ``done`` marker. That marker is the commit point: until it exists, the old tables remain the current
version, wherever they are stored. A failed swap reverts its moves. If its process dies first, any later process can
revert them from the journal.

The journal is append-only, and no step deletes a table. Swaps of different tables may run concurrently; each table
assumes a single writer at a time.
"""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

logger = logging.getLogger(__name__)

PLANNED = "planned"
DONE = "done"
UNDONE = "undone"


class RollbackError(ValueError):
    """There is no publication to roll back, or the tables that it replaced cannot all be brought back."""


@dataclass(frozen=True)
class Swap:
    """One entry in a destination's journal.

    Attributes:
        id: A sequence number plus a random token that identifies the staging and backup locations.
        outgoing: Tables moved to their backup locations.
        incoming: Tables moved to their live locations.
        reverts: For a rollback, the id of the publication being rolled back.
        marks: Progress markers recorded in the journal.
    """

    id: str
    outgoing: tuple[str, ...]
    incoming: tuple[str, ...]
    reverts: str | None = None
    marks: frozenset[str] = frozenset()

    @property
    def tables(self) -> set[str]:
        """The names of all tables affected by this swap."""
        return {*self.outgoing, *self.incoming}

    @property
    def state(self) -> str:
        """``done``, ``undone``, or ``open`` if the swap is in progress or was interrupted."""
        return next(
            (marker for marker in (DONE, UNDONE) if marker in self.marks), "open"
        )


def generate_token() -> str:
    """Generate a random token for naming a new swap's staging and backup locations."""
    return uuid.uuid4().hex[:10]


def extract_token(swap_id: str) -> str:
    """Return the random token from a swap id."""
    return swap_id.partition("-")[2]


class Swapper(ABC):
    """Base class for the swap protocol. Subclasses define table locations, journal storage and how tables are moved."""

    def publish(self, token: str, names: Collection[str]) -> Swap:
        """Replace the tables in ``names`` with the versions staged under ``token``."""
        self.recover(names)
        return self._run(token, names, names)

    def roll_back(self, name: str | None = None) -> Swap:
        """Roll back the latest active publication, or the latest one that includes the table ``name``.

        Tables it replaced are restored, and tables it added are moved to backup locations. Each further call rolls
        back one more publication.
        """
        committed = [swap for swap in self.history() if swap.state == DONE]
        reverted_ids = {swap.reverts for swap in committed}
        active = [
            swap
            for swap in committed
            if not swap.reverts and swap.id not in reverted_ids
        ]
        target = next(
            (swap for swap in reversed(active) if name is None or name in swap.tables),
            None,
        )
        if target is None:
            raise RollbackError(
                f"there is no publication{f' of {name}' if name else ''} to roll back"
            )
        if newer_ids := [
            swap.id
            for swap in active
            if swap.id > target.id and swap.tables & target.tables
        ]:
            raise RollbackError(
                f"publication {newer_ids[-1]} has replaced tables of {target.id}; roll that back first"
            )
        self.recover(target.tables)
        if missing := [
            table
            for table in target.outgoing
            if not self.exists(self.aside(extract_token(target.id), table))
        ]:
            raise RollbackError(
                f"the tables that publication {target.id} replaced were not kept: {', '.join(missing)}"
            )
        return self._run(generate_token(), target.incoming, target.outgoing, target.id)

    def recover(self, names: Iterable[str] | None = None) -> list[Swap]:
        """Revert and return the interrupted swaps, optionally only those that affect ``names``."""
        return [self._undo(swap) for swap in reversed(self.open_swaps(names))]

    def history(self) -> list[Swap]:
        """List all swaps, oldest first."""
        return self._read(self.marks())

    def open_swaps(self, names: Iterable[str] | None = None) -> list[Swap]:
        """List the swaps that are neither done nor undone, optionally only those that affect ``names``."""
        swaps = self._read(
            {
                swap_id: markers
                for swap_id, markers in self.marks().items()
                if not markers & {DONE, UNDONE}
            }
        )
        return (
            swaps
            if names is None
            else [swap for swap in swaps if swap.tables.intersection(names)]
        )

    def moves_out(self, swap: Swap) -> list[tuple[str, str]]:
        """Return the ``(source, target)`` pairs that move outgoing tables to their backup locations."""
        return [
            (self.live(name), self.aside(extract_token(swap.id), name))
            for name in swap.outgoing
        ]

    def moves_in(self, swap: Swap) -> list[tuple[str, str]]:
        """Return the ``(source, target)`` pairs that move incoming tables to their live locations."""
        get_location, source_swap_id = (
            (self.aside, swap.reverts) if swap.reverts else (self.staged, swap.id)
        )
        return [
            (get_location(extract_token(source_swap_id), name), self.live(name))
            for name in swap.incoming
        ]

    def _run(
        self,
        token: str,
        to_back_up: Iterable[str],
        incoming: Iterable[str],
        reverts: str | None = None,
    ) -> Swap:
        sequence_number = 1 + int(max(self.marks(), default="0").partition("-")[0])
        outgoing = tuple(name for name in to_back_up if self.exists(self.live(name)))
        swap = Swap(
            f"{sequence_number:08d}-{token}", outgoing, tuple(incoming), reverts
        )
        try:
            self.note(
                swap.id,
                PLANNED,
                json.dumps(
                    {"out": swap.outgoing, "in": swap.incoming, "reverts": reverts}
                ),
            )
            self.apply(swap)
            self.note(swap.id, DONE)
        except BaseException:
            if not self._settle(swap):
                raise
        logger.info(
            "swap %s put in place: %s", swap.id, ", ".join(swap.incoming) or "nothing"
        )
        return replace(swap, marks=frozenset({PLANNED, DONE}))

    def _settle(self, swap: Swap) -> bool:
        """Revert a failed swap unless its commit marker was written despite the error. Return whether it committed."""
        try:
            self.recover(swap.tables)
            return DONE in self.marks().get(swap.id, ())
        except Exception:
            logger.exception(
                "swap %s stays open; recovery or the next publication will take it back",
                swap.id,
            )
            return False

    def _undo(self, swap: Swap) -> Swap:
        self.revert(swap)
        if missing := [
            name for name in swap.outgoing if not self.exists(self.live(name))
        ]:
            raise OSError(
                f"swap {swap.id} cannot find the tables that it set aside: {', '.join(missing)}"
            )
        self.note(swap.id, UNDONE)
        logger.warning(
            "took back the unfinished swap %s of %s",
            swap.id,
            ", ".join(sorted(swap.tables)),
        )
        return replace(swap, marks=swap.marks | {UNDONE})

    def _read(self, markers_by_swap: dict[str, set[str]]) -> list[Swap]:
        """Load swaps from the journal. Truncated plans are skipped, as no table moves until the plan is complete."""
        swaps = []
        for swap_id in sorted(markers_by_swap):
            try:
                plan = json.loads(self.plan(swap_id))
            except json.JSONDecodeError:
                continue
            outgoing = tuple(plan["out"])
            incoming = tuple(plan["in"])
            swaps.append(
                Swap(
                    swap_id,
                    outgoing,
                    incoming,
                    plan["reverts"],
                    frozenset(markers_by_swap[swap_id]),
                )
            )
        return swaps

    @abstractmethod
    def live(self, name: str) -> str:
        """Return the live location of a table, which is the one readers use."""

    @abstractmethod
    def staged(self, token: str, name: str) -> str:
        """Return the staging location of a new table."""

    @abstractmethod
    def aside(self, token: str, name: str) -> str:
        """Return the backup location of a replaced table."""

    @abstractmethod
    def exists(self, location: str) -> bool:
        """Return whether a table exists at ``location``."""

    @abstractmethod
    def apply(self, swap: Swap) -> None:
        """Execute a swap's moves."""

    @abstractmethod
    def revert(self, swap: Swap) -> None:
        """Undo the moves applied so far. Must be safe to retry after an interruption."""

    @abstractmethod
    def note(self, swap_id: str, marker: str, payload: str = "") -> None:
        """Append a marker to the journal."""

    @abstractmethod
    def marks(self) -> dict[str, set[str]]:
        """Return the journal's markers, keyed by swap id."""

    @abstractmethod
    def plan(self, swap_id: str) -> str:
        """Return the JSON plan stored with a swap's ``planned`` marker."""
