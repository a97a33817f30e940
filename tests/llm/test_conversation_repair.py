"""Test whole and segmented conversation repair against exhaustive search. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from kithgraph.llm.conversation_repair import (
    repair_conversations,
    build_repair_reports,
    explode_repaired_turns,
)
from kithgraph.llm.kernels import role_grammar
from kithgraph.llm.kernels.role_grammar import ACCEPT, START, EditCosts
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm import plain_repairs as plain
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_TEXTS
from tests.watching import get_executed_plan

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_turns_df(spark, rows):
    df = frame(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    clashing_columns = [*CLASHING_COLUMNS, "segment", "rows", "audit", "conversation"]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in clashing_columns))


def rows_from_symbols(symbols):
    texts = (
        "" if symbol == "x" else f"turn {n}" + "." * symbol.islower()
        for n, symbol in enumerate(symbols)
    )
    return [
        (n, ROLES[symbol.lower()], text)
        for n, (symbol, text) in enumerate(zip(symbols, texts))
    ]


def random_rows(rng, conv_id, count):
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", "User", "admin", None]
    texts = [
        *EDGE_CASE_TEXTS[:11],
        "Again!",
        "Again!",
        "Why? \n",
        "ends in another space.\xa0",
    ]
    for _ in range(count):
        text = (
            rng.choice(texts)
            if rng.random() < 0.3
            else f"Said {rng.random()}" + rng.choice("...!?,")
        )
        yield conv_id, rng.choice([None, *range(2 * count)]), rng.choice(roles), text


def test_parser_matches_enumeration_on_all_short_conversations():
    for symbols in (
        "".join(sequence)
        for size in range(3)
        for sequence in product("suaoxSUA", repeat=size)
    ):
        expected = plain.repair_by_enumeration(rows_from_symbols(symbols))
        assert (
            role_grammar.repair(symbols + "$", START, ACCEPT, EditCosts())[:2]
            == expected[:2]
        )
        assert (
            plain.repair_by_dynamic_programming(rows_from_symbols(symbols)) == expected
        )


def test_segmented_parsing_matches_unsegmented_parsing():
    rng = random.Random(1)
    for _ in range(300):
        segments = [
            "".join(rng.choices("suuaaoxUA", k=rng.randint(0, 4))) for _ in range(4)
        ] + ["$"]
        transitions = [
            role_grammar.passages(segment, EditCosts()) for segment in segments
        ]
        halves = transitions[:2], transitions[2:]
        _, middle_state, _ = role_grammar.find_boundary_states(
            [role_grammar.compose_transitions(half) for half in halves], START, ACCEPT
        )
        states = (
            role_grammar.find_boundary_states(halves[0], START, middle_state)
            + role_grammar.find_boundary_states(halves[1], middle_state, ACCEPT)[1:]
        )
        costs, audits, _ = zip(
            *(
                role_grammar.repair(*args, EditCosts())
                for args in zip(segments, states, states[1:])
            )
        )
        assert (sum(costs), "".join(audits)) == plain.repair_by_dynamic_programming(
            rows_from_symbols("".join(segments[:-1]))
        )[:2]


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("user", "Hello?"),
        ("user", "Hi there"),
        ("assistant", " "),
    ]
    rows = [
        (7, turn, *row)
        for turn, row in zip((0, 1, 1, 2, 3, 6), [*messages, ("user", "Bye.")])
    ]
    segments_df = repair_conversations(make_turns_df(spark, rows))
    expected_turns = [(0, *messages[0]), (1, *messages[1]), (6, "assistant", "Bye.")]
    assert [
        row[3:] for row in sorted(explode_repaired_turns(segments_df).collect())
    ] == expected_turns
    assert build_repair_reports(segments_df).first()[:8] == (
        7,
        2,
        1,
        1,
        1,
        2,
        15,
        "KKDDDR",
    )
    assert (
        get_executed_plan(build_repair_reports(segments_df).drop("audit")).count(
            "Exchange hashpartitioning(conversation"
        )
        == 1
    )
    non_nullable_df = make_turns_df(spark, rows).selectExpr(
        "conv_id", "turn", "role", "nvl(text, '') AS text"
    )
    cheap_insert_repair = repair_conversations(
        non_nullable_df, EditCosts(insert=1, truncated=0)
    ).first()
    assert (cheap_insert_repair.audit, cheap_insert_repair.turns[2]) == (
        "KKDIKDIKI",
        (None, "assistant", ""),
    )


@pytest.mark.parametrize("segment_bytes", [1 << 22, 3000], ids=["whole", "in segments"])
def test_reports_match_reference_on_edge_cases_and_large_conversation(
    spark, segment_bytes
):
    rng = random.Random(2)
    rows = [
        row
        for conv_id in (None, *range(150))
        for row in random_rows(rng, conv_id, rng.randint(1, 14))
    ]
    rows += [
        *random_rows(rng, 999, 600),
        *[(999, 5, "user", "The same row.")] * 60,
        *random_rows(rng, None, 30),
    ]
    rows += [
        (998, 0, "user", "long " * 300_000 + "?"),
        (997, -(2**63), "user", "First."),
        (997, 2**63 - 1, None, None),
    ]
    segments_df = repair_conversations(
        make_turns_df(spark, rows), segment_bytes=segment_bytes, fan_in=24
    )
    expected = [
        (conv_id, *plain.repair_report(turns))
        for conv_id, turns in plain.group_by_conversation(rows).items()
    ]
    assert_rows(build_repair_reports(segments_df), expected)
    max_segment_rows = segments_df.selectExpr(
        "max(length(replace(audit, 'I')))"
    ).first()[0]
    assert max_segment_rows == 660 if segment_bytes > 3000 else max_segment_rows <= 12


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert build_repair_reports(
        repair_conversations(make_turns_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="must cost something"):
        repair_conversations(make_turns_df(spark, []), EditCosts(insert=0))
