"""Exact n-gram Jaccard similarity join using parity sketches.

Documents have the columns ``doc_id`` and ``text``. Text is split on ASCII whitespace, with A-Z lowercased, and
represented by its set of distinct shingles. A text with too few words forms a single shingle. A null or blank text has
no shingles and matches nothing, not even its duplicates. Each row is a separate document, regardless of its id.
Identical texts form one *node*, keyed by their fingerprint, and a *link* is a pair of nodes that meets the similarity
threshold. Texts are never truncated, other columns have no effect, and empty input gives empty output.

1. Each sketch is split into more blocks than the number of differences a link allows (see
   :mod:`kithgraph.llm.kernels.parity`). Nodes in the same size band with an identical block form a *bucket*.
2. Each node is removed from its largest buckets, one per spare block. This prunes nodes that share only a common
   passage, while every linked pair still shares at least one bucket.
3. Buckets are split into bounded tiles, where pairs are filtered by the Hamming distance of their folded sketches. In
   large buckets, nodes with too many unique shingles to match each other are never paired.
4. The remaining candidate pairs are verified against the original text.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.parity import ShingleSets, SimilarityThreshold, SketchTile
from kithgraph.llm.runtime.keys import TEXT_FINGERPRINT
from kithgraph.llm.runtime.repeats import (
    assign_salted_keys,
    ensure_deterministic_batches,
    filter_shared_keys,
)
from kithgraph.llm.runtime.tasks import map_slices
from kithgraph.runtime.components import find_component_roots
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import StoredTable, materialize, shuffles_released, store
from kithgraph.runtime.skew import HotKeys, max_rows_per_key, look_up, tile_side

_HAS_WORDS = r"text RLIKE '[^\\x20\\x09-\\x0D]'"
_MAX_TILE_SIDE = 256


def find_jaccard_components(
    documents: DataFrame, similarity: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row.

    ``component_id`` is the smallest id in the row's connected component; it is null only if all those ids are null.
    """
    with shuffles_released(documents.sparkSession):
        roots = _Candidates(documents, similarity).roots()
    shingle_counts = map_slices(
        documents.selectExpr("bigint(doc_id) AS doc_id", TEXT_FINGERPRINT, "text"),
        lambda batch: (
            batch["doc_id"],
            batch["node"],
            ShingleSets.of(batch["text"], similarity).sizes,
        ),
        "doc_id bigint, node binary, n_shingles bigint",
    )
    with_roots = _with_roots(materialize(shingle_counts), roots, "doc_id")
    components = aggregate(
        with_roots.filter("n_shingles > 0"),
        ["root"],
        first_id="min(doc_id)",
        members="count(1)",
    )
    labeled = look_up(
        with_roots, store(components.filter("members > 1")), ["root"], "doc_id", "left"
    )
    return labeled.selectExpr(
        "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS component_id"
    )


def find_jaccard_links(
    documents: DataFrame, similarity: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return every link between two different texts as ``(doc_a, doc_b, n_shared, n_union)``, smaller id first.

    Each text is identified by the smallest id among its exact duplicates. A large cluster of near-duplicates has
    quadratically many links, which :func:`find_jaccard_components` avoids generating.
    """
    with shuffles_released(documents.sparkSession):
        links = _Candidates(documents, similarity).links()
    canonical_ids = store(
        aggregate(
            documents.selectExpr("doc_id", TEXT_FINGERPRINT),
            ["node"],
            doc_id="min(doc_id)",
        )
    )
    for endpoint, salt_col in (("src", "dst"), ("dst", "src_id")):
        with_ids = look_up(
            links.withColumnRenamed(endpoint, "node"), canonical_ids, ["node"], salt_col
        )
        links = with_ids.drop("node").withColumnRenamed("doc_id", f"{endpoint}_id")
    needs_swap = "src_id > dst_id OR src_id IS NULL"
    ordered_ids = (
        f"if({needs_swap}, dst_id, src_id) AS doc_a",
        f"if({needs_swap}, src_id, dst_id) AS doc_b",
    )
    return links.selectExpr(*ordered_ids, "n_shared", "n_union")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component, preserving all columns."""
    with shuffles_released(documents.sparkSession):
        roots = _Candidates(documents, similarity).roots()
    non_blank = documents.filter(_HAS_WORDS).selectExpr("doc_id", TEXT_FINGERPRINT)
    texts = aggregate(non_blank, ["node"], first_id="min(doc_id)", copies="count(1)")
    with_roots = materialize(_with_roots(texts, roots, "first_id"))
    canonical_node = "min(struct(first_id IS NULL, first_id, node)).node"
    components = store(
        aggregate(
            with_roots, ["root"], keeper=canonical_node, members="sum(copies)"
        ).filter("members > 1")
    )
    keep_flags = look_up(with_roots, components, ["root"], "node").selectExpr(
        "node", "first_id", "node = keeper AS stays"
    )
    rows = documents.selectExpr("struct(*) AS document", "doc_id", TEXT_FINGERPRINT)
    flagged = look_up(rows, store(keep_flags), ["node"], "doc_id", "left")
    canonical_rows = flagged.filter("stays AND doc_id <=> first_id").dropDuplicates(
        ["node"]
    )
    return (
        flagged.filter("stays IS NULL").unionByName(canonical_rows).select("document.*")
    )


class _Candidates:
    """Candidate buckets for the pigeonhole join, with the sketch and text of every bucketed node."""

    def __init__(self, documents: DataFrame, similarity: SimilarityThreshold):
        self._similarity = similarity
        self._side = min(_MAX_TILE_SIDE, tile_side(documents.sparkSession))
        texts = documents.selectExpr(TEXT_FINGERPRINT, "binary(text) AS text", "doc_id")
        self._members = _build_bucket_members(
            ensure_deterministic_batches(texts.drop("doc_id")), similarity
        )

        def build_sketches(batch: pa.RecordBatch) -> tuple:
            sets = ShingleSets.of(batch["text"], similarity)
            return batch["node"], batch["text"], sets.sizes, sets.folded()

        candidate_texts = look_up(
            texts,
            store(self._members.select("node").distinct()),
            ["node"],
            "doc_id",
            "left_semi",
        )
        distinct = candidate_texts.drop("doc_id").dropDuplicates(["node"])
        self._nodes = store(
            map_slices(
                distinct,
                build_sketches,
                "node binary, text binary, size bigint, sketch binary",
            )
        )

    def links(self) -> DataFrame:
        """Find all links between nodes."""
        candidate_pairs = materialize(
            self._pairs_across(self._members.selectExpr("*", "node AS root"))
        )
        links = materialize(self._verified(candidate_pairs))
        self._nodes.release()
        return links

    def roots(self) -> StoredTable:
        """Find the connected components as ``(node, root)``, verifying about one link per node.

        The first pass verifies the most likely pairs, which connects a cluster of near-duplicates at linear cost. The
        second pass checks all remaining candidate pairs that span different components.
        """
        likely_pairs = materialize(self._likely_pairs())
        roots = find_component_roots(self._verified(likely_pairs))
        cross_pairs = self._pairs_across(_with_roots(self._members, roots, "bucket"))
        unverified = store(cross_pairs.join(likely_pairs, ["src", "dst"], "left_anti"))
        new_links = (
            store(self._verified(unverified.frame).select("src", "dst"))
            if unverified.rows
            else unverified
        )
        self._nodes.release()
        return (
            find_component_roots(new_links.frame.union(roots.frame))
            if new_links.rows
            else roots
        )

    def _likely_pairs(self) -> DataFrame:
        """Generate a spanning forest of candidate pairs per tile. Large buckets are tiled twice so that tiles overlap."""
        n_tiles = f"bigint(pow(2, greatest(ceil(log2(members / {self._side})), 0)))"
        tilings = self._members.selectExpr(
            "*", f"explode(sequence(0, int(members > {self._side}))) AS tiling"
        )
        tiled = tilings.selectExpr(
            "bucket",
            "node",
            "tiling",
            f"pmod(xxhash64(node, tiling), {n_tiles}) AS tile",
        )
        return self._pairs_in_tiles(
            tiled,
            ["bucket", "tiling", "tile"],
            [],
            lambda tile, _: tile.nearest_forest(),
        )

    def _pairs_across(self, members: DataFrame) -> DataFrame:
        """Generate all candidate pairs between bucket members with different roots.

        Each bucket is split into slices, and a tile is a pair of slices. Members with the bucket's most common root go
        into separate slices, which are never paired with each other.
        """
        mixed_buckets = self._slice_counts(members)
        if mixed_buckets.totals["crowded"]:
            members = self._with_aloof_as_one(members, mixed_buckets)
            mixed_buckets = self._slice_counts(members)
        slice_expr = "if(root = commonest, rare + pmod(xxhash64(node), common), pmod(xxhash64(node), rare)) AS slice"
        sliced = look_up(members, mixed_buckets, ["bucket"], "node").selectExpr(
            "*", slice_expr
        )
        paired = sliced.selectExpr(
            "*",
            "explode(sequence(0, if(slice < rare, rare + common, rare) - 1)) AS other",
        )
        tile_keys = ("least(slice, other) AS low", "greatest(slice, other) AS high")
        tiled = paired.selectExpr(
            "bucket",
            "node",
            "root",
            *tile_keys,
            "slice <= other AS asks",
            "slice >= other AS asked",
        )
        return self._pairs_in_tiles(
            tiled,
            ["bucket", "low", "high"],
            ["root", "asks", "asked"],
            _iter_cross_component_pairs,
        )

    def _slice_counts(self, members: DataFrame) -> StoredTable:
        """Store the most common root and the ``common`` and ``rare`` slice counts of each bucket with multiple roots."""
        bucket_stats = aggregate(
            aggregate(members, ["bucket", "root"], size="count(1)"),
            ["bucket"],
            commonest="max(struct(size, root)).root",
            common=f"ceil(max(size) / {self._side})",
            rare=f"ceil((sum(size) - max(size)) / {self._side})",
        )
        return store(bucket_stats.filter("rare > 0"), crowded="count_if(rare > 1)")

    def _with_aloof_as_one(
        self, members: DataFrame, mixed_buckets: StoredTable
    ) -> DataFrame:
        """Assign a sentinel root to unlinked nodes in large buckets that cannot match each other, such as filled-in forms.

        A shingle unique to one of these nodes adds to its difference from every other. A node is flagged ``aloof`` if
        its unique shingles exceed its share of the difference a link allows, so any two flagged nodes exceed the total.
        """
        large_buckets = replace(
            mixed_buckets,
            frame=mixed_buckets.frame.filter("rare > 1"),
            rows=mixed_buckets.totals["crowded"],
        )
        unlinked = look_up(
            members.filter("root = node"),
            large_buckets,
            ["bucket"],
            "node",
            "left_semi",
        ).select("node")
        nodes = self._nodes.frame.join(
            materialize(unlinked.distinct()), "node", "left_semi"
        )
        list_shingles = partial(_list_shingle_nodes, similarity=self._similarity)
        shingles = map_slices(
            ensure_deterministic_batches(nodes.select("node", "text")),
            list_shingles,
            "shingle bigint, node binary",
        )
        unique_shingles = aggregate(
            shingles, ["shingle"], node="if(count(1) = 1, max(node), NULL)"
        ).filter("node IS NOT NULL")
        counts = aggregate(unique_shingles, ["node"], own="count(1)").join(
            self._nodes.frame.select("node", "size"), "node"
        )
        percent = self._similarity.percent
        dissimilar = counts.filter(
            f"own * {100 + percent} > size * {100 - percent}"
        ).selectExpr("node", "X'' AS aloof")
        flagged = look_up(members, store(dissimilar), ["node"], "bucket", "left")
        return flagged.selectExpr(
            "* EXCEPT (root, aloof)", "coalesce(aloof, root) AS root"
        )

    def _pairs_in_tiles(
        self, tiled: DataFrame, keys: list[str], extra_cols: list[str], choose: Callable
    ) -> DataFrame:
        with_sketches = tiled.join(self._nodes.frame.drop("text"), "node")
        fields = ", ".join(["node", "size", "sketch", *extra_cols])
        tiles = aggregate(
            with_sketches, keys, members=f"sort_array(collect_list(struct({fields})))"
        )
        generate_pairs = partial(
            _generate_candidate_pairs, similarity=self._similarity, choose=choose
        )
        pairs = map_slices(
            tiles.filter("size(members) > 1").select("members"),
            generate_pairs,
            "src binary, dst binary",
        )
        return pairs.distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the stored pairs that meet the threshold. Rows carry full texts, so the hot key limit is far lower than usual."""
        stored_pairs, n_pairs = pairs, pairs.count()
        for endpoint, salt_col in (("src", "dst"), ("dst", "src")):
            hot_keys = HotKeys.counted(stored_pairs, [endpoint], n_pairs, self._side**2)
            pairs = hot_keys.join(
                pairs,
                self._nodes.frame.select("node", "text").toDF(
                    endpoint, f"{endpoint}_text"
                ),
                [endpoint],
                salt_col,
            )
        schema = "src binary, dst binary, n_shared bigint, n_union bigint"
        overlaps = map_slices(
            pairs, partial(_compute_overlaps, similarity=self._similarity), schema
        )
        return overlaps.filter(
            f"100 * n_shared >= {self._similarity.percent} * n_union"
        )


def _build_bucket_members(
    texts: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Return ``(bucket, members, node)``. Blocks shared by exactly the same nodes are merged into one bucket."""
    schema = "place bigint, salt bigint, node binary, band int, spare int"
    shared_blocks = store(
        filter_shared_keys(
            map_slices(texts, partial(_hash_blocks, similarity=similarity), schema),
            "node",
        )
    )
    digests = aggregate(
        shared_blocks.frame,
        ["key"],
        members="count(1)",
        bucket="bit_xor(xxhash64(node, band))",
    )
    buckets = store(
        digests.withColumnRenamed("key", "id"), largest="coalesce(max(members), 0)"
    )
    capacity = max_rows_per_key(texts.sparkSession, shared_blocks.rows)
    hot_keys = HotKeys.from_sizes(
        buckets.frame, "members", capacity, buckets.totals["largest"]
    )
    entries = hot_keys.join(
        shared_blocks.frame,
        buckets.frame.withColumnRenamed("id", "key"),
        ["key"],
        "node",
    )
    size_rank = "row_number() OVER (PARTITION BY node, band ORDER BY members DESC, bucket) AS crowding"
    required_entries = entries.selectExpr("*", size_rank).filter("crowding > spare")
    members = materialize(
        required_entries.select("node", "band", "bucket", "members")
        .distinct()
        .drop("band")
    )
    shared_blocks.release()
    buckets.release()
    return members


def _with_roots(rows: DataFrame, roots: StoredTable, salt_col: str) -> DataFrame:
    return look_up(rows, roots, ["node"], salt_col, "left").selectExpr(
        *rows.columns, "coalesce(root, node) AS root"
    )


def _hash_blocks(batch: pa.RecordBatch, similarity: SimilarityThreshold) -> tuple:
    distinct = batch.take(pc.index_in(batch["node"].unique(), value_set=batch["node"]))
    keys, text_indices, bands, spare_counts = ShingleSets.of(
        distinct["text"], similarity
    ).blocks()
    rows, salted_keys, salts = assign_salted_keys(keys)
    return (
        salted_keys,
        salts,
        distinct["node"].take(text_indices[rows]),
        bands[rows],
        spare_counts[rows],
    )


def _list_shingle_nodes(
    batch: pa.RecordBatch, similarity: SimilarityThreshold
) -> tuple:
    """Return each distinct shingle in the batch with its node, or with null if multiple nodes contain it."""
    sets = ShingleSets.of(batch["text"], similarity)
    shingles, indices, counts = np.unique(
        sets.hashes, return_index=True, return_counts=True
    )
    return shingles.view(np.int64), batch["node"].take(
        pa.array(ragged.parent_indices_at(sets.bounds, indices), mask=counts > 1)
    )


def _generate_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityThreshold, choose: Callable
) -> tuple:
    pairs = set()
    for members in batch["members"].to_pylist():
        tile = SketchTile(
            [member["sketch"] for member in members],
            [member["size"] for member in members],
            similarity,
        )
        pairs.update(
            (members[min(pair)]["node"], members[max(pair)]["node"])
            for pair in choose(tile, members)
        )
    return [src for src, _ in pairs], [dst for _, dst in pairs]


def _iter_cross_component_pairs(
    tile: SketchTile, members: list[dict]
) -> Iterator[tuple[int, int]]:
    roots = (
        pa.array([member["root"] for member in members])
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_target = np.array([member["asked"] for member in members])
    for probe in (
        position for position, member in enumerate(members) if member["asks"]
    ):
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (roots != roots[probe]))
        yield from (
            (probe, target) for target in targets[tile.excess(probe, targets) <= 0]
        )


def _compute_overlaps(batch: pa.RecordBatch, similarity: SimilarityThreshold) -> tuple:
    pairs = list(zip(batch["src_text"].to_pylist(), batch["dst_text"].to_pylist()))
    sets = {
        text: similarity.shingles(text)
        for text in {text for pair in pairs for text in pair}
    }
    n_shared = np.array([len(sets[left] & sets[right]) for left, right in pairs])
    return (
        batch["src"],
        batch["dst"],
        n_shared,
        [len(sets[left]) + len(sets[right]) for left, right in pairs] - n_shared,
    )
