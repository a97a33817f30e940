"""Small test corpora. All texts, including the edge cases, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import frame

SYLLABLES = ["ka", "lo", "Mi", "ten", "ür", "sha", "é", "ro", "bu", "nd", "th", "ing"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "one two",
    "  Two\x0bwords\x0c ",
    "1234 !?",
    "ÉCOLE école İstanbul ΟΔΟΣ é",
    "a b c\x1cd\x00e",
    "日本語の文章です。😀 \U000e0041",
    "it's <s> <|endoftext|>x<|ENDOFTEXT|> ▁mark",
    " " * 70 + "x" * 3000,
    "=-" * 700,
]
# Column names that the operators use internally, and names that need quoting.
CLASHING_COLUMNS = [
    "node",
    "size",
    "document",
    "rank",
    "score",
    "lot",
    "origin",
    "root",
    "kept",
    "_part",
    "a.b c",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace, insert or delete words at random positions."""
    tokens = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def make_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign ids to the given and edge-case texts, then add duplicate rows, a duplicate id, and null and extreme ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4]]))
    return [
        *rows,
        rows[0],
        rows[1],
        (2, rows[3][1]),
        (None, rows[2][1]),
        (None, "no id"),
        (-(2**63), "lowest id"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text, *extra)`` rows, plus columns that test for name collisions."""
    df = frame(spark, f"doc_id bigint, text string{extra_schema}", rows).repartition(3)
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))
