"""Test that shard assignment is complete, contiguous, balanced and deterministic."""

import random
from collections import Counter, defaultdict
from hashlib import sha1
from itertools import accumulate

import pytest

from kithgraph.llm.runtime.prefix_sums import with_prefix_sums
from kithgraph.llm.sharding import assign_shards, write_shards
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_text


def test_prefix_sums_accumulate_across_partitions(cramped):
    amounts = [n * n % 13 for n in range(1000)]
    amounts_df = frame(
        cramped,
        "n int, amount bigint",
        random.Random(0).sample(list(enumerate(amounts)), 1000),
    )
    expected = zip(range(1000), amounts, accumulate(amounts, initial=0))
    assert_rows(with_prefix_sums(amounts_df, ["n"], before="amount"), expected)


@pytest.mark.parametrize("shards", [1, 24, 5000])
def test_shards_are_contiguous_and_balanced_under_skew(cramped, shards):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(400)]
    hot_text = random_text(rng, 30)
    rows = make_edge_case_rows(texts * 4 + [hot_text] * 800)
    assignments = (
        assign_shards(make_documents_df(cramped, rows), shards, {"node": "text"})
        .orderBy("shard", "slot")
        .collect()
    )
    assert_rows([(row.doc_id, row.node) for row in assignments], rows)
    assert all(row.size == len((row.node or "").encode()) + 8 for row in assignments)

    digests = [
        b"" if row.node is None else sha1(row.node.encode()).digest()
        for row in assignments
    ]
    assert digests == sorted(digests)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        shards_by_text[row.node].add(row.shard)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert set(shard_sizes) <= set(range(shards))
    assert max(
        abs(shard_sizes[shard] - shard_sizes.total() / shards)
        for shard in range(shards)
    ) <= max(row.size for row in assignments)
    assert all(len(shards_by_text[text]) == 1 for text in texts)


def test_assignments_match_reference_range_partitioning_with_oversized_text(spark):
    rng = random.Random(3)
    rows = list(
        enumerate(
            [
                None,
                "",
                random_text(rng, 20_000),
                *(random_text(rng, rng.randint(5, 400)) for _ in range(300)),
            ]
        )
    )
    sorted_rows = sorted(
        rows, key=lambda row: b"" if row[1] is None else sha1(row[1].encode()).digest()
    )
    sizes = [len((text or "").encode()) + 8 for _, text in sorted_rows]
    shard_row_counts, expected = Counter(), []
    for (doc_id, _), size, start in zip(
        sorted_rows, sizes, accumulate(sizes, initial=0)
    ):
        shard = int((start + size / 2) * 24 // sum(sizes))
        expected.append((doc_id, size, shard, shard_row_counts[shard]))
        shard_row_counts[shard] += 1
    assert_rows(assign_shards(make_documents_df(spark, rows), 24), expected)
    assert len(shard_row_counts) < 24


def test_written_shards_match_assignments(spark, cramped, tmp_path):
    rng = random.Random(2)
    rows = make_edge_case_rows([random_text(rng, 50) for _ in range(60)])
    write_shards(make_documents_df(cramped, rows), 4, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "document.doc_id", "shard", "slot", "document.text"
    )
    assignments_df = assign_shards(
        make_documents_df(spark, rows[::-1]), 4, {"text": "text"}
    ).drop("size")
    assert_rows(written_df, assignments_df.collect())
