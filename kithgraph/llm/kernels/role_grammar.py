"""A generalised LR (GLR) parser that finds the minimum-cost repair of a sequence of roles.

The parser explores every conflict in the grammar's LR(0) automaton, and every edit, on a graph-structured stack in
which competing stacks share their lower nodes. Stacks with the same top state parse the remaining input identically,
so only the one with the smallest ``(cost, audit)`` is kept. The audit string has one letter per edit: ``K`` (keep),
``D`` (delete), ``I`` (insert) or ``R`` (reassign the role).

Each row is encoded as one symbol: ``s``, ``u`` or ``a`` for system, user or assistant and ``o`` for any other role,
uppercase if its text is truncated, or ``x`` if it must be deleted. ``$`` marks the end of the conversation.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

END, UNUSABLE = "$", "x"
ROLE_NAMES = {"u": "user", "a": "assistant"}

# Nonterminals: C is a conversation (empty or a sequence of exchanges), X is a sequence of exchanges, and P is the
# prefix of an exchange (empty, a system turn, or earlier exchanges).
_START_RULE = ("Goal", "C$")
_RULES = (("C", ""), ("C", "X"), ("X", "Pua"), ("P", ""), ("P", "s"), ("P", "X"))
_TERMINALS = "sua$"


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for keeping a truncated row. Keeping any other row is free."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3


class Node(NamedTuple):
    """A stack node: an automaton state and a link to the node below it."""

    state: int
    below: "Node | None"


class ParseHead(NamedTuple):
    """The best path so far to a top state, with the initials of the roles shifted along it."""

    cost: int
    audit: str
    roles: str
    node: Node


class Transition(NamedTuple):
    """The best path through a segment of rows between two states. ``rank`` is the sort position of its audit string."""

    entry: int
    exit: int
    cost: int
    rank: int


def _build_automaton() -> tuple[list[dict[str, int]], list[list[tuple[str, int]]]]:
    """Build the LR(0) item sets. Return each state's moves by symbol, and its reductions as ``(lhs, rhs length)``."""

    def compute_closure(
        items: list[tuple[str, str, int]],
    ) -> list[tuple[str, str, int]]:
        for _, rhs, dot in items:
            items += [
                (*rule, 0)
                for rule in _RULES
                if rule[0] == rhs[dot : dot + 1] and (*rule, 0) not in items
            ]
        return sorted(items)

    states = [compute_closure([(*_START_RULE, 0)])]
    moves = []
    for items in states:
        moves.append({})
        for symbol in sorted({rhs[dot] for _, rhs, dot in items if dot < len(rhs)}):
            next_items = compute_closure(
                [
                    (lhs, rhs, dot + 1)
                    for lhs, rhs, dot in items
                    if rhs[dot : dot + 1] == symbol
                ]
            )
            if next_items not in states:
                states.append(next_items)
            moves[-1][symbol] = states.index(next_items)
    completed_items = (
        [item for item in items if item[:2] in _RULES and item[2] == len(item[1])]
        for items in states
    )
    return moves, [
        [(lhs, length) for lhs, _, length in items] for items in completed_items
    ]


_MOVES, _REDUCTIONS = _build_automaton()
START, ACCEPT = 0, _MOVES[_MOVES[0]["C"]][END]


def parse(symbols: str, entry: int, costs: EditCosts) -> dict[int, ParseHead]:
    """Find the minimum-cost repair from the ``entry`` state to each reachable state.

    Turns are inserted only before a symbol, so the audit strings of consecutive segments can be compared one segment
    at a time.
    """
    heads = {}
    _merge(heads, _reduce(_build_stack(entry)), 0, "", "")
    for symbol in symbols:
        pending, next_heads = list(heads.values()), {}
        while pending:
            cost, audit, roles, node = pending.pop()
            for role in ROLE_NAMES:
                pending += _merge(
                    heads,
                    _shift(node, role),
                    cost + costs.insert,
                    audit + "I",
                    roles + role,
                )
        original_role = symbol.lower()
        penalty = costs.truncated * symbol.isupper()
        for cost, audit, roles, node in heads.values():
            if symbol == END:
                _merge(next_heads, _shift(node, END), cost, audit, roles)
                continue
            _merge(next_heads, (node,), cost + costs.delete, audit + "D", roles)
            if symbol != UNUSABLE:
                _merge(
                    next_heads,
                    _shift(node, original_role),
                    cost + penalty,
                    audit + "K",
                    roles + original_role,
                )
                for role in ROLE_NAMES:
                    _merge(
                        next_heads,
                        _shift(node, role),
                        cost + penalty + costs.rerole,
                        audit + "R",
                        roles + role,
                    )
        heads = next_heads
    return heads


def repair(
    symbols: str, entry: int, exit: int, costs: EditCosts
) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Return the cost, the audit string, and a ``(source row, new role)`` pair for each output turn.

    The row is ``None`` for an inserted turn, and the role is ``None`` for a turn that keeps its original role.
    """
    best = parse(symbols, entry, costs)[exit]
    turns = []
    row_idx = 0
    for edit in best.audit:
        if edit != "D":
            turns.append(
                (
                    None if edit == "I" else row_idx,
                    None if edit == "K" else ROLE_NAMES[best.roles[len(turns)]],
                )
            )
        row_idx += edit != "I"
    return best.cost, best.audit, turns


def passages(symbols: str, costs: EditCosts) -> list[Transition]:
    """Compute the best transitions through a segment of rows from every possible entry state."""
    entries = (
        state
        for state, moves in enumerate(_MOVES)
        if not moves.keys().isdisjoint(_TERMINALS)
    )
    return _rank_transitions({entry: parse(symbols, entry, costs) for entry in entries})


def compose_transitions(segments: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Compose the transitions of consecutive segments into those of one combined segment."""
    return _rank_transitions(
        {
            entry: _find_best_paths(segments, entry)
            for entry in {transition.entry for transition in segments[0]}
        }
    )


def find_boundary_states(
    segments: Sequence[Sequence[Transition]], entry: int, exit: int
) -> tuple[int, ...]:
    """Return the states before, between and after consecutive segments on the best path through them."""
    return _find_best_paths(segments, entry)[exit][2]


def _find_best_paths(
    segments: Sequence[Sequence[Transition]], entry: int
) -> dict[int, tuple]:
    """Keep the best path to each state as :func:`parse` does, using ranks in place of each segment's audit string."""
    paths = {entry: (0, (), (entry,))}
    for segment in segments:
        next_paths = {}
        for transition in segment:
            if transition.entry in paths:
                cost, ranks, states = paths[transition.entry]
                path = (
                    cost + transition.cost,
                    (*ranks, transition.rank),
                    (*states, transition.exit),
                )
                next_paths[transition.exit] = min(
                    path, next_paths.get(transition.exit, path)
                )
        paths = next_paths
    return paths


def _rank_transitions(paths: Mapping[int, Mapping[int, tuple]]) -> list[Transition]:
    audits = sorted(
        {path[1] for by_exit in paths.values() for path in by_exit.values()}
    )
    return [
        Transition(src, dst, path[0], audits.index(path[1]))
        for src, by_exit in paths.items()
        for dst, path in by_exit.items()
    ]


def _merge(
    heads: dict[int, ParseHead],
    nodes: Iterable[Node],
    cost: int,
    audit: str,
    roles: str,
) -> list[ParseHead]:
    """Update the head for each node's state if this path is better, and return the updated heads."""
    improved = []
    for node in nodes:
        if node.state not in heads or (cost, audit) < heads[node.state][:2]:
            heads[node.state] = ParseHead(cost, audit, roles, node)
            improved.append(heads[node.state])
    return improved


@cache
def _shift(node: Node, terminal: str) -> tuple[Node, ...]:
    return (
        _reduce(Node(_MOVES[node.state][terminal], node))
        if terminal in _MOVES[node.state]
        else ()
    )


def _reduce(node: Node) -> tuple[Node, ...]:
    """Fork the stack for every chain of reductions, and return the top nodes that can shift or have accepted."""
    forks = [node]
    for top in forks:
        for lhs, length in _REDUCTIONS[top.state]:
            base = top
            for _ in range(length):
                base = base.below
            forks.append(Node(_MOVES[base.state][lhs], base))
    return tuple(top for top in forks if _MOVES[top.state] or top.state == ACCEPT)


@cache
def _build_stack(state: int) -> Node:
    """Rebuild the full stack from its top state.

    The grammar has only left recursion, so exactly one path leads to each state and the stack is unique.
    """
    predecessors = (
        _build_stack(prev_state)
        for prev_state, moves in enumerate(_MOVES)
        if state in moves.values()
    )
    return Node(state, next(predecessors, None))
