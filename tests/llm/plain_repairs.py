"""Pure-Python reference implementations of conversation repair and periodic run detection."""

import hashlib
import re
from itertools import groupby, pairwise, product

WHITESPACE = " \t\n\v\f\r"
ROLE_NAMES = {"u": "user", "a": "assistant"}
INSERTS = [
    (3 * len(roles), "I" * len(roles), tuple((ROLE_NAMES[r], "") for r in roles))
    for roles in ("", "u", "a", "ua", "au")
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        last_char = (text or "").rstrip(WHITESPACE)[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        yield next((name for name, detected in faults.items() if detected), None)
        seen.add((role, text))


def candidate_edits(role, text, fault):
    """Return ``(cost, audit, turns)`` for every allowed edit of a row."""
    if fault in ("blank", "duplicate"):
        return [(4, "D", ())]
    truncation_cost = 3 * (fault == "truncated")
    role_changes = [
        (3 + truncation_cost, "R", ((name, text),)) for name in ROLE_NAMES.values()
    ]
    return [(4, "D", ()), (truncation_cost, "K", ((role or "?", text),)), *role_changes]


def chained(edits):
    costs, audits, turns = zip(*edits)
    return sum(costs), "".join(audits), sum(turns, ())


def role_initials(turns):
    return "".join(role[0] for role, _ in turns)


def repair_by_enumeration(rows):
    """Find the minimum-cost repair by trying every combination of edits."""
    slots = [
        slot
        for row, fault in zip(rows, detect_faults(rows))
        for slot in (INSERTS, candidate_edits(*row[1:], fault))
    ]
    return min(
        repair
        for repair in map(chained, product(*slots, INSERTS))
        if re.fullmatch("(s?(ua)+)?", role_initials(repair[2]))
    )


def repair_by_dynamic_programming(rows):
    """Find the minimum-cost repair backwards, tracking the best suffix per previous role (``^`` for none)."""
    best_suffix = {"^": (0, "", ()), "a": (0, "", ()), "u": INSERTS[2], "s": INSERTS[3]}
    for row, fault in reversed(list(zip(rows, detect_faults(rows)))):
        candidates = {prev_role: [] for prev_role in best_suffix}
        for prev_role, edit in product(
            best_suffix,
            map(chained, product(INSERTS, candidate_edits(*row[1:], fault))),
        ):
            roles = prev_role + role_initials(edit[2])
            if all(a + b in ("^s", "^u", "su", "ua", "au") for a, b in pairwise(roles)):
                candidates[prev_role].append(chained([edit, best_suffix[roles[-1]]]))
        best_suffix = {
            prev_role: min(repairs) for prev_role, repairs in candidates.items()
        }
    return best_suffix["^"]


def group_by_conversation(rows):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return {
        conv_id: [row[1:] for row in group]
        for conv_id, group in groupby(sorted_rows, lambda row: row[0])
    }


def repair_report(rows):
    turn_numbers = {turn for turn, *_ in rows} - {None}
    faults = list(detect_faults(rows))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise((role or "?")[0] for _, role, _ in rows)
    )
    cost, audit, turns = repair_by_dynamic_programming(rows)
    fault_counts = (faults.count(name) for name in ("blank", "duplicate", "truncated"))
    return (
        gaps if gaps < 2**63 else None,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        sha256("\n".join(map(":".join, turns))),
    )


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def runs_of(words, min_words=24, min_repeats=3):
    """Find periodic runs by trying every period, smallest first, at every position."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(map(str.__eq__, words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_words, min_repeats * period) - period), match_mask
        ):
            period_by_span.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_repeated_words(words, runs):
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [word for position, word in enumerate(words) if position not in dropped]
