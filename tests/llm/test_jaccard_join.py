"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import jaccard_join
from kithgraph.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_links,
)
from kithgraph.llm.kernels.parity import ShingleSets, SimilarityThreshold, SketchTile
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    candidates = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        link for link in candidates if 100 * link[2] >= similarity.percent * link[3]
    ]


def group_near_duplicates(rows, similarity):
    group_by_index = [{index} for index in range(len(rows))]
    for a, b, *_ in brute_force_similar_pairs([text for _, text in rows], similarity):
        merged = group_by_index[a] | group_by_index[b]
        for index in merged:
            group_by_index[index] = merged
    return [
        [rows[index] for index in sorted(members)]
        for members in set(map(frozenset, group_by_index))
    ]


def expected_components(rows, similarity):
    return [
        (
            doc_id,
            len(shingles(text, similarity.shingle_words)),
            min({i for i, _ in group} - {None}, default=None),
        )
        for group in group_near_duplicates(rows, similarity)
        for doc_id, text in group
    ]


def make_near_duplicate_texts(rng):
    """Generate texts of varied length with variants above and below any threshold, an edit chain and a shared passage."""
    base_texts = [
        random_text(rng, size)
        for size in (4, 9, 12, 17, 20, 26, 30, 41, 45, 66, 70, 104, 110, 170, 400)
    ]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 1 + len(base) // 250))
        for base in base_texts
        for _ in range(9)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    passage = random_text(rng, 60)
    return texts + [f"{random_text(rng, size)} {passage}" for size in range(0, 60, 2)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityThreshold(3, 90),
        SimilarityThreshold(5, 80),
        SimilarityThreshold(1, 50),
        SimilarityThreshold(2, 100),
    ],
)
def test_similar_pairs_share_blocking_key_and_pass_hamming_filter(similarity):
    texts = make_near_duplicate_texts(random.Random(similarity.percent))
    shingle_sets = ShingleSets.of(pa.array(texts), similarity)
    block_keys, spare_counts = defaultdict(set), {}
    for key, text_index, band, count in zip(*shingle_sets.blocks()):
        block_keys[text_index, band].add(key)
        spare_counts[text_index, band] = count
    required_keys = {
        sketch: set(sorted(keys)[spare_counts[sketch] :])
        for sketch, keys in block_keys.items()
    }
    tile = SketchTile(shingle_sets.folded(), shingle_sets.sizes, similarity)
    links = brute_force_similar_pairs(texts, similarity)
    assert links
    for a, b, *_ in links:
        assert any(
            required_keys.get((a, band), set()) & required_keys.get((b, band), set())
            for band in range(12)
        )
        assert tile.excess(a, np.array([b])) <= 0


@pytest.mark.parametrize(
    ("session", "similarity"),
    [("spark", SimilarityThreshold(3, 90)), ("cramped", SimilarityThreshold(5, 80))],
)
def test_components_match_brute_force(request, session, similarity):
    rng = random.Random(1)
    long_text = random_text(rng, 60_000)
    rows = make_edge_case_rows(
        [
            *make_near_duplicate_texts(rng),
            long_text,
            apply_random_edits(rng, long_text, 400),
        ]
    )
    components_df = find_jaccard_components(
        make_documents_df(request.getfixturevalue(session), rows), similarity
    )
    assert_rows(components_df, expected_components(rows, similarity))


def test_finds_links_missed_by_likely_pairs(spark, monkeypatch):
    original_likely_pairs = jaccard_join._Candidates._likely_pairs
    monkeypatch.setattr(
        jaccard_join._Candidates,
        "_likely_pairs",
        lambda self: original_likely_pairs(self).filter("hash(src) % 2 = 0"),
    )
    monkeypatch.setattr(jaccard_join, "_MAX_TILE_SIDE", 3)
    rows = list(enumerate(make_near_duplicate_texts(random.Random(2))))
    assert_rows(
        find_jaccard_components(make_documents_df(spark, rows)),
        expected_components(rows, SimilarityThreshold()),
    )


def test_returns_each_link_between_distinct_texts_once(cramped):
    texts = sorted(set(make_near_duplicate_texts(random.Random(3))))
    rows = [*enumerate(texts), *enumerate(texts[:20], 1000)]
    assert_rows(
        find_jaccard_links(make_documents_df(cramped, rows)),
        brute_force_similar_pairs(texts, SimilarityThreshold()),
    )


def test_large_group_and_shared_passage_need_few_verifications_per_document(
    spark, monkeypatch
):
    rng = random.Random(4)
    pair_counts = []
    original_verified = jaccard_join._Candidates._verified

    def count_and_verify(self, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(self, pairs_df)

    monkeypatch.setattr(jaccard_join._Candidates, "_verified", count_and_verify)
    base = random_text(rng, 150)
    passage = random_text(rng, 50)
    texts = [f"{base} end{n}" for n in range(2000)] + [
        f"{random_text(rng, 80)} {passage}" for _ in range(2000)
    ]
    components_df = find_jaccard_components(
        make_documents_df(spark, enumerate(texts + [base] * 2000)),
        SimilarityThreshold(3, 90),
    )
    assert_rows(
        components_df.select("doc_id", "component_id"),
        [(n, n if 2000 <= n < 4000 else 0) for n in range(6000)],
    )
    assert sum(pair_counts) < 10 * 2000


def make_templated_texts(rng, count):
    """Fill the six slots of a 200-word template. Every 50th text up to index 300 fills at most three, and so has links."""
    template = random_text(random.Random(0), 200).split()
    for n in range(count):
        slots = rng.sample(
            range(15, 200, 33), 6 if n % 50 or n > 300 else rng.randint(0, 3)
        )
        yield " ".join(
            f"value{n}" if pos in slots else word for pos, word in enumerate(template)
        )


def test_templated_texts_avoid_all_pairs_comparison_without_losing_links(
    spark, monkeypatch
):
    tiled_row_counts = []
    original_pairs_in_tiles = jaccard_join._Candidates._pairs_in_tiles
    similarity = SimilarityThreshold(3, 90)

    def count_and_pair(self, tiled_df, *args):
        tiled_row_counts[-1] += tiled_df.count()
        return original_pairs_in_tiles(self, tiled_df, *args)

    monkeypatch.setattr(jaccard_join._Candidates, "_pairs_in_tiles", count_and_pair)
    monkeypatch.setattr(jaccard_join, "_MAX_TILE_SIDE", 16)
    for count in (350, 1400):
        tiled_row_counts.append(0)
        rows = list(enumerate(make_templated_texts(random.Random(6), count)))
        assert_rows(
            find_jaccard_components(make_documents_df(spark, rows), similarity),
            expected_components(rows, similarity),
        )
    assert tiled_row_counts[1] < 5 * tiled_row_counts[0]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = make_edge_case_rows(make_near_duplicate_texts(random.Random(5))[:60])
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    groups = group_near_duplicates(rows, SimilarityThreshold())
    actual = deduplicated_df.select("doc_id", "text").collect()
    assert set(map(tuple, actual)) <= set(rows)
    assert_rows(
        [row[:1] for row in actual],
        [(min({i for i, _ in group} - {None}, default=None),) for group in groups],
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityThreshold(5, 0)
