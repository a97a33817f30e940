"""Main text extraction from web pages, using a per-host suffix array to detect boilerplate.

Pages are parsed into text blocks before the shuffle, skipping elements that the markup identifies as non-content, and
then grouped by host. A suffix array over the host's concatenated token streams gives, for every word, the number of
distinct pages that contain the token runs (n-grams) covering it. These counts are used to select the article element,
which is the one with the most page-specific text, and to identify the boilerplate runs inside it.

A host may have several templates or editions, none of which covers most of its pages, so whole blocks are also counted
and compared against an absolute threshold.

A host that is too large for one task is sharded into groups, each with its own suffix array. The partial counts are
aggregated and sent back to the groups. Small and large hosts both use the same rule and host-wide counts.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from kithgraph.functions.literals import double_literal
from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.layout import FALLBACK_WEIGHT, find_article_range
from kithgraph.llm.kernels.markup import HINTED, LINK, PARAGRAPH, TITLE, Page
from kithgraph.llm.kernels.suffixes import max_covering_counts, count_containing_streams
from kithgraph.llm.kernels.words import Words, hash_shingles
from kithgraph.llm.runtime.keys import fingerprint
from kithgraph.llm.runtime.tasks import map_slices, make_table_builder
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.skew import HotKeys

_HOST_NAME = r"lower(regexp_extract(url, '^\\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)', 1))"
_PARSED_SCHEMA = """page_id bigint, url string, host binary, share int, blocks array<string>, marks array<tinyint>,
    containers array<struct<first: int, end: int, article: boolean, kind: bigint>>"""
_EXTRACTED_SCHEMA = "page_id bigint, url string, text string, n_chars bigint, n_boilerplate_words bigint"
_PAGE_DIGEST_SCHEMA = "host binary, share int, digest bigint"
_GROUP_COUNTS_SCHEMA = """host binary, share int, host_pages bigint, last_share int, is_run boolean, hash bigint, pages bigint,
    places array<int>"""
_GROUP_KEYS = ("host", "share")
_REPEAT_KEYS = ("host", "host_pages", "last_share", "is_run", "hash")
_DIGEST = "xxhash64(blocks) AS digest"
# Per-block statistics: the number of distinct pages containing the block, how many of those have it in an article
# element, and the maximum number of those that have it at the same position.
_BlockStats = tuple[int, int, int]
_SINGLE_PAGE_STATS = (1, 0, 0)
# Caps the target group size when pages are small.
_PAGES_PER_GROUP = 200
# A host's partial counts are pre-aggregated in bands of this many groups.
_GROUPS_PER_BAND = 256
# A group omits runs that occur on at most 1/N of its pages, where N is this divisor.
_RARE_FREQUENCY_DIVISOR = 50
# An article element with at least this fraction of boilerplate is treated as a widely duplicated article and kept intact.
_DUPLICATE_FRACTION = 0.8


@dataclass(frozen=True)
class FrequencyThreshold:
    """Boilerplate threshold for a run: at least ``pages`` distinct pages, and at least ``share`` of the host's pages."""

    pages: int
    share: float

    def of(self, host_pages: int) -> float:
        """Return the minimum page count for a host with ``host_pages`` pages."""
        return max(self.pages, self.share * host_pages)


@dataclass(frozen=True)
class BoilerplateRule:
    """Minimum length (in words and block separators) and frequency for a repeated run to be removed as boilerplate.

    Articles sometimes quote the same lines, so an element marked as an article uses the stricter threshold. A run on
    less than ``common_share`` of the host's pages is treated as page-specific text.

    Regardless of its relative frequency, a whole block is treated as template text once it reaches the threshold for a
    200-page host: by default 100 pages, or 160 in article elements. In article elements it must also appear at the same
    offset, from either end, in at least ``in_article.share`` of the articles containing it, which excludes frequently
    quoted lines. Article titles are kept.

    Article selection ignores text that occurs on ``unmarked.pages`` pages, unless its title occurs on as many.
    """

    run_tokens: int = 8
    unmarked: FrequencyThreshold = FrequencyThreshold(3, 0.5)
    in_article: FrequencyThreshold = FrequencyThreshold(5, 0.8)
    common_share: float = 0.25

    def __post_init__(self):
        if self.run_tokens < 2:
            raise ValueError("run_tokens must be at least 2")
        if not 0 < self.common_share <= min(self.unmarked.share, self.in_article.share):
            raise ValueError(
                "common_share must be above 0, and not above the share of either quorum"
            )


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, n_boilerplate_words)`` for every row of ``(page_id, url, html)``.

    ``text`` joins the article's blocks with blank lines, and is empty for a null page or one without an article. Pages
    with identical blocks are counted once, so duplicates are not mistaken for boilerplate. Pages without a host are
    grouped as one host. Ties between candidate article containers go to the first to close. HTML is never truncated,
    duplicate input rows each produce an output row, other columns are ignored, and empty input gives empty output.

    A large host is randomly sharded into groups of about ``group_bytes`` of HTML or 200 pages. A group of 50 or more
    pages omits runs found on at most 2% of them from the host totals. The probability that a run on half of the host's
    pages is that rare in a group is below 1e-13.
    """
    columns = ("bigint(page_id) AS page_id", "url", "make_valid_utf8(html) AS html")
    pages_with_host = pages.selectExpr(*columns, f"{fingerprint(_HOST_NAME)} AS host")
    sizes = aggregate(
        pages_with_host,
        ["host"],
        bytes=f"sum(greatest(octet_length(html), {group_bytes // _PAGES_PER_GROUP}))",
    )
    hot_keys = HotKeys.from_sizes(
        sizes.withColumnRenamed("host", "id"), "bytes", group_bytes, None
    )
    if hot_keys.shards is None:
        return _extract_small_hosts(pages_with_host, rule)
    large_hosts = hot_keys.shards.selectExpr("id AS host")
    small_host_text = _extract_small_hosts(
        pages_with_host.join(large_hosts, "host", "left_anti"), rule
    )
    return small_host_text.union(
        _extract_large_hosts(
            pages_with_host.join(large_hosts, "host", "left_semi"), hot_keys, rule
        )
    )


def _extract_small_hosts(
    pages_with_host: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    build_table = make_table_builder(pages_with_host.sparkSession, _EXTRACTED_SCHEMA)

    def extract(group: pa.Table) -> pa.Table:
        streams = _Streams(group, rule.run_tokens)
        counts = streams.run_counts()
        counts[counts < rule.common_share * streams.count] = 1
        positions = _collect_block_positions(group, set(group["digest"].to_pylist()))
        stats = {
            _hash_block(block): _compute_block_stats(per_page)
            for block, per_page in positions.items()
            if len(per_page) > 1
        }
        return build_table(
            _extract_group(group, streams, counts, streams.count, rule, stats)
        )

    parsed = map_slices(
        pages_with_host.selectExpr("*", "0 AS share"), _parse_pages, _PARSED_SCHEMA
    ).selectExpr("*", _DIGEST)
    return parsed.groupBy("host").applyInArrow(extract, _EXTRACTED_SCHEMA)


def _extract_large_hosts(
    pages_with_host: DataFrame, hot_keys: HotKeys, rule: BoilerplateRule
) -> DataFrame:
    """Extract text for sharded hosts. Pages are parsed and shuffled once; listing, counting and extraction reuse the shuffle."""
    build_table = make_table_builder(pages_with_host.sparkSession, _EXTRACTED_SCHEMA)

    def extract(group: pa.Table, repeats: pa.Table) -> pa.Table:
        streams = _Streams(group, rule.run_tokens)
        host_pages = (
            repeats["host_pages"][0].as_py() if repeats.num_rows else streams.count
        )
        blocks = repeats.filter(~pc.field("is_run")).select(
            ["hash", "pages", "in_articles", "at_one_place"]
        )
        hashes, *stat_columns = blocks.to_pydict().values()
        counts = _lookup_run_counts(
            streams, repeats.filter(pc.field("is_run")).sort_by("hash")
        )
        return build_table(
            _extract_group(
                group,
                streams,
                counts,
                host_pages,
                rule,
                dict(zip(hashes, zip(*stat_columns))),
            )
        )

    parsed = map_slices(
        hot_keys.scatter(pages_with_host, ["host"], "page_id, url, html", "share"),
        _parse_pages,
        _PARSED_SCHEMA,
    )
    groups = parsed.selectExpr("*", _DIGEST).groupBy(*_GROUP_KEYS)
    repeats = _aggregate_host_repeats(
        _count_per_group(groups, _assign_page_digests(groups, hot_keys), rule), rule
    )
    return groups.cogroup(repeats.groupBy(*_GROUP_KEYS)).applyInArrow(
        extract, _EXTRACTED_SCHEMA
    )


def _lookup_run_counts(streams: "_Streams", common_runs: pa.Table) -> np.ndarray | int:
    """Look up each run's page count in ``common_runs``, which must be sorted by hash. Missing runs default to 1."""
    if not common_runs.num_rows:
        return 1
    common_hashes = common_runs["hash"].to_numpy()
    hashes = streams.run_hashes()
    indices = np.minimum(np.searchsorted(common_hashes, hashes), len(common_hashes) - 1)
    return np.where(
        common_hashes[indices] == hashes, common_runs["pages"].to_numpy()[indices], 1
    )


def _assign_page_digests(groups: GroupedData, hot_keys: HotKeys) -> GroupedData:
    """Assign each page digest to one group so duplicates count once, and replicate the host's page count to every group."""
    build_table = make_table_builder(groups.session, _PAGE_DIGEST_SCHEMA)

    def list_digests(key: tuple, group: pa.Table) -> pa.Table:
        digests = group["digest"].unique()
        return build_table(
            [*(pa.repeat(value, len(digests)) for value in key), digests]
        )

    group_digests = groups.applyInArrow(list_digests, _PAGE_DIGEST_SCHEMA)
    distinct = aggregate(
        group_digests,
        ["host", "digest"],
        last="max(share)",
        share="min_by(share, xxhash64(digest, share))",
    )
    assigned = aggregate(
        distinct, _GROUP_KEYS, digests="collect_list(digest)", last="max(last)"
    )
    totals = aggregate(
        assigned, ["host"], host_pages="sum(size(digests))", last_share="max(last)"
    )
    return union_by_name(
        assigned, hot_keys.replicate(totals, ["host"], "share")
    ).groupBy(*_GROUP_KEYS)


def _count_per_group(
    groups: GroupedData, assignments: GroupedData, rule: BoilerplateRule
) -> DataFrame:
    """Compute each group's partial page counts for its frequent runs and all its blocks in a single pass."""
    build_table = make_table_builder(groups.session, _GROUP_COUNTS_SCHEMA)

    def count_group(key: tuple, group: pa.Table, assignment: pa.Table) -> pa.Table:
        digests = assignment["digests"].combine_chunks().flatten()
        metadata = *key, *(
            assignment[name].drop_null()[0] for name in ("host_pages", "last_share")
        )
        counts = {
            True: _count_frequent_runs(group, digests, rule.run_tokens),
            False: _count_blocks(group, digests),
        }
        return pa.concat_tables(
            build_table(
                [
                    *(
                        pa.repeat(value, len(columns[0]))
                        for value in (*metadata, is_run)
                    ),
                    *columns,
                ]
            )
            for is_run, columns in counts.items()
        )

    return groups.cogroup(assignments).applyInArrow(count_group, _GROUP_COUNTS_SCHEMA)


def _count_frequent_runs(
    group: pa.Table, assigned_digests: pa.Array, run_tokens: int
) -> tuple:
    digests, first_rows = np.unique(group["digest"], return_index=True)
    streams = _Streams(
        group.take(first_rows[np.isin(digests, assigned_digests)]), run_tokens
    )
    counts = streams.run_counts()
    frequent = np.flatnonzero(counts > streams.count // _RARE_FREQUENCY_DIVISOR)
    hashes, first_indices = np.unique(streams.run_hashes()[frequent], return_index=True)
    return hashes, counts[frequent[first_indices]], [None] * len(hashes)


def _count_blocks(group: pa.Table, assigned_digests: pa.Array) -> tuple:
    positions = _collect_block_positions(group, set(assigned_digests.to_pylist()))
    return (
        [*map(_hash_block, positions)],
        [*map(len, positions.values())],
        [[*chain(*pairs)] for pairs in positions.values()],
    )


def _aggregate_host_repeats(
    partial_counts: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """Sum counts per host, then send common runs to all its groups and repeated blocks to the groups containing them.

    Pre-aggregating by band bounds the number of positions collected, and drops unique blocks early for single-band
    hosts. Later stages combine only partial sums and group IDs, of which a host has at most ``MAX_PARTITIONS``. The
    number of common runs per host is bounded by its average tokens per page divided by ``common_share``.
    """
    is_repeated = f"pages > 1 AND (NOT is_run OR pages >= {double_literal(rule.common_share)} * host_pages)"
    bands = aggregate(
        partial_counts.selectExpr("*", f"share div {_GROUPS_PER_BAND} AS band"),
        [*_REPEAT_KEYS, "band"],
        pages="sum(pages)",
        places="flatten(collect_list(places))",
        shares="collect_list(if(is_run, NULL, share))",
    ).filter(f"last_share >= {_GROUPS_PER_BAND} OR {is_repeated}")
    entries = """concat(array(struct(int(NULL) AS place, pages, shares)),
        transform(places, spot -> struct(spot AS place, 0L AS pages, CAST(NULL AS array<int>) AS shares)))"""
    agg_exprs = {"pages": "sum(pages)", "shares": "flatten(collect_list(shares))"}
    exploded = bands.selectExpr(*_REPEAT_KEYS, f"inline({entries})")
    by_position = aggregate(
        exploded, [*_REPEAT_KEYS, "place"], **agg_exprs, there="count(place)"
    )
    totals = aggregate(
        by_position,
        _REPEAT_KEYS,
        **agg_exprs,
        in_articles="sum(there) div 2",
        at_one_place="max(there)",
    )
    target_groups = "explode(if(is_run, sequence(0, last_share), shares)) AS share"
    return totals.filter(is_repeated).selectExpr(
        "* EXCEPT (last_share, shares)", target_groups
    )


def _collect_block_positions(
    group: pa.Table, pending_digests: set[int]
) -> dict[str, list[tuple]]:
    """Map every block in the group to its positions, counting one page per digest in ``pending_digests``."""
    by_block: dict[str, list[tuple]] = {}
    # Duplicate pages may differ in markup; sort so that task retries count the same one.
    pages = group.select(["digest", "blocks", "containers"]).to_pylist()
    for digest, positions, blocks in sorted(
        (page["digest"], _get_block_positions(page), page["blocks"]) for page in pages
    ):
        for block, position in dict(zip(blocks, positions)).items():
            by_block.setdefault(block, []).extend(
                [position] if digest in pending_digests else []
            )
        pending_digests.discard(digest)
    return by_block


def _compute_block_stats(positions: list[tuple]) -> _BlockStats:
    return (
        len(positions),
        sum(map(bool, positions)),
        max(Counter(chain(*positions)).values(), default=0),
    )


def _hash_block(block: str) -> int:
    return int.from_bytes(
        blake2b(block.encode(), digest_size=8).digest(), "little", signed=True
    )


def _get_block_positions(page: dict) -> list[tuple]:
    """Return each block's offsets from the start and end of its article element, or ``()`` if it is not in one."""
    positions = [()] * len(page["blocks"])
    for first, end, is_article, _ in (
        container.values() for container in page["containers"]
    ):
        if is_article:
            positions[first:end] = [
                (block - first, block - end) for block in range(first, end)
            ]
    return positions


def _parse_pages(batch: pa.RecordBatch) -> list:
    parsed = [Page(html or "") for html in batch["html"].to_pylist()]
    parsed_columns = (
        [getattr(page, name) for page in parsed]
        for name in ("blocks", "marks", "containers")
    )
    return [
        *(batch[name] for name in ("page_id", "url", "host", "share")),
        *parsed_columns,
    ]


class _Streams:
    """Token streams for the ``count`` distinct pages of a group: their words, with a separator token after each block."""

    def __init__(self, group: pa.Table, run_tokens: int):
        stream_ids: dict[tuple, int] = {}
        self._of_page = [
            stream_ids.setdefault(tuple(blocks), len(stream_ids))
            for blocks in group["blocks"].to_pylist()
        ]
        self.count = len(stream_ids)
        self._run_tokens = run_tokens
        self._first_blocks = ragged.lengths_to_bounds(
            [len(blocks) for blocks in stream_ids]
        )
        self._words = Words.split(
            pa.array(
                [block for blocks in stream_ids for block in blocks], pa.large_string()
            )
        )
        self._bounds = self._words.bounds[self._first_blocks] + self._first_blocks
        self._run_starts = ragged.concat_ranges(
            self._bounds[:-1], np.maximum(np.diff(self._bounds) - run_tokens + 1, 0)
        )

    def run_counts(self) -> np.ndarray:
        """Return the number of streams containing each run, in run order."""
        token_ids = self._words.column().dictionary_encode().indices.to_numpy() + 1
        return count_containing_streams(
            self._with_block_ends(token_ids), self._bounds, self._run_tokens
        )[self._run_starts]

    def run_hashes(self) -> np.ndarray:
        """Return the hash of each run, in run order. Hashes are consistent across groups."""
        hashes = hash_shingles(
            self._with_block_ends(self._words.hashes()), self._run_tokens
        )
        return hashes[self._run_starts].view(np.int64)

    def by_page(
        self, run_counts: np.ndarray | int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per page, the maximum count of the runs covering each word, and the block offsets into that array."""
        counts = np.ones(self._bounds[-1], np.int64)
        counts[self._run_starts] = run_counts
        is_word = self._with_block_ends(np.ones(len(self._words.starts), bool))
        word_freqs = max_covering_counts(counts, self._run_tokens)[is_word]
        for stream in self._of_page:
            bounds = self._words.bounds[
                self._first_blocks[stream] : self._first_blocks[stream + 1] + 1
            ]
            yield word_freqs[bounds[0] : bounds[-1]], bounds - bounds[0]

    def _with_block_ends(self, per_word: np.ndarray) -> np.ndarray:
        return np.insert(per_word, self._words.bounds[1:], 0)


def _extract_group(
    group: pa.Table,
    streams: _Streams,
    run_counts: np.ndarray | int,
    host_pages: int,
    rule: BoilerplateRule,
    stats_by_hash: Mapping[int, _BlockStats],
) -> tuple:
    pages = group.select(["blocks", "marks", "containers"]).to_pylist()
    texts, removed_counts = [], []
    for page, (word_freqs, bounds) in zip(pages, streams.by_page(run_counts)):
        stats = np.array(
            [
                stats_by_hash.get(_hash_block(block), _SINGLE_PAGE_STATS)
                for block in page["blocks"]
            ]
        ).reshape(-1, 3)
        text, count = _extract_article(
            page, word_freqs, bounds, stats, host_pages, rule
        )
        texts.append(text)
        removed_counts.append(count)
    ids, urls = (group[name].combine_chunks() for name in ("page_id", "url"))
    return ids, urls, texts, [len(text) for text in texts], removed_counts


def _mark_long_runs(
    selected: np.ndarray, lengths: np.ndarray, run_tokens: int
) -> np.ndarray:
    """Mark sequences of adjacent selected blocks that span at least ``run_tokens`` tokens, including surrounding separators."""
    run_ids = np.cumsum(ragged.mark_run_starts(selected))
    return selected & (np.bincount(run_ids, lengths + 1)[run_ids] + 1 >= run_tokens)


def _mark_template_blocks(
    page: dict,
    stats: np.ndarray,
    lengths: np.ndarray,
    titles: np.ndarray,
    article: slice,
    rule: BoilerplateRule,
) -> np.ndarray:
    """Mark template blocks by absolute page count, regardless of the fraction of the host's pages they appear on."""
    pages, in_articles, at_same_position = stats.T
    frequent = pages >= min(
        rule.unmarked.of(_PAGES_PER_GROUP), rule.in_article.of(_PAGES_PER_GROUP)
    )
    if not frequent.any():
        return frequent
    aligned = (in_articles >= rule.in_article.of(_PAGES_PER_GROUP)) & (
        at_same_position >= rule.in_article.share * in_articles
    )
    frequent_runs, aligned_runs = (
        _mark_long_runs(mask, lengths, rule.run_tokens) for mask in (frequent, aligned)
    )
    # An article whose titles and most of whose text repeat is a widely duplicated article, not a template.
    repeated_titles = frequent_runs[article][titles[article]]
    mostly_repeated = (
        2 * lengths[article] @ frequent_runs[article] >= lengths[article].sum()
    )
    if mostly_repeated and repeated_titles.size and repeated_titles.all():
        return np.zeros_like(frequent)
    return np.where(
        [bool(position) for position in _get_block_positions(page)],
        aligned_runs & ~titles,
        frequent_runs,
    )


def _extract_article(
    page: dict,
    word_freqs: np.ndarray,
    bounds: np.ndarray,
    stats: np.ndarray,
    host_pages: int,
    rule: BoilerplateRule,
) -> tuple[str, int]:
    """Return a page's article text and the number of boilerplate words removed, given page counts per word and block."""
    lengths = np.diff(bounds)
    pages = stats[:, 0]
    marks = np.array(page["marks"], np.int8)
    is_link, is_title, is_paragraph, is_hinted = (
        marks & bit > 0 for bit in (LINK, TITLE, PARAGRAPH, HINTED)
    )
    rarity = 1 - (word_freqs - 1) / host_pages
    titles = is_title & (2 * ragged.segment_sums(rarity, bounds) >= lengths)
    links = is_link & ~titles

    n_versions = min(
        pages[titles & (pages < rule.common_share * host_pages)], default=1
    )
    is_repeated = np.maximum(word_freqs, np.repeat(pages, lengths)) >= max(
        rule.unmarked.pages, n_versions + 1
    )
    content_scores = (
        ragged.segment_sums(
            np.where(is_repeated, FALLBACK_WEIGHT * rarity, rarity), bounds
        )
        * ~links
    )
    first, end, is_article = find_article_range(
        page["containers"], content_scores, titles, is_hinted
    )

    is_boilerplate = word_freqs >= (
        rule.in_article if is_article else rule.unmarked
    ).of(host_pages)
    is_boilerplate |= np.repeat(
        _mark_template_blocks(page, stats, lengths, titles, slice(first, end), rule),
        lengths,
    )
    if (
        is_article
        and is_boilerplate[bounds[first] : bounds[end]].mean() >= _DUPLICATE_FRACTION
    ):
        is_boilerplate[:] = False
    # Leave a block intact if a run from an adjacent block only partly overlaps it.
    n_removed = ragged.segment_sums(is_boilerplate, bounds)
    n_removed = (
        n_removed * (n_removed >= np.minimum(lengths, rule.run_tokens))
    ).tolist()

    # Links in paragraph elements count as text. In an article element, other links form a menu only if consecutive.
    menus = links & ~is_paragraph
    if is_article and menus.any():
        menus &= np.append(menus[1:], False) | np.insert(menus[:-1], 0, False)
    # A markup hint alone is not enough to drop a block: it must also be a link or appear in other articles.
    dropped = menus | is_hinted & (links | (pages > n_versions))
    output_blocks = []
    for block, text in enumerate(page["blocks"][first:end], first):
        if not dropped[block] and n_removed[block] < lengths[block]:
            keep_mask = ~is_boilerplate[bounds[block] : bounds[block + 1]]
            output_blocks.append(
                " ".join(compress(text.split(" "), keep_mask))
                if n_removed[block]
                else text
            )
    return "\n\n".join(output_blocks), sum(n_removed[first:end])
