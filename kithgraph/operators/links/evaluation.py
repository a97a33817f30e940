"""Evaluate link scores against held-out links, without sampling.

Scope ``all`` includes every pair; scope ``new`` excludes pairs with a previous contact.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import PAIR_COLUMNS, link_score_key_sql
from kithgraph.operators.graph.edges import BOTH_DIRECTIONS, normalize_pairs
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.boxes import BoundingBoxPairs
from kithgraph.operators.links.census import ScoreDistribution
from kithgraph.operators.links.history import ContactHistory
from kithgraph.operators.links.products import ROUNDED_SCORES, ScoreScale
from kithgraph.operators.metrics import compute_roc_auc
from kithgraph.runtime.frames import (
    aggregate,
    explode_structs_sql,
    create_literal_df,
    union_by_name,
)
from kithgraph.runtime.ranking import SortedRows
from kithgraph.runtime.scratch import StoredTable, materialize, scratch_scope, store
from kithgraph.runtime.skew import tile_side

BEST_FIRST = ("-level", *PAIR_COLUMNS)
IS_NEW = "if(known, 0, 1)"

_FLAG_TOTALS = {
    "known": "count_if(known)",
    "all": "count_if(held_out)",
    "new": "count_if(held_out AND NOT known)",
}
# Log-scale buckets of equal relative width, and the score at a bucket's midpoint.
_BUCKETS = ScoreScale("floor(ln({}) / 5e-7D + 0.5)", "exp(({} - 0.5D) * 5e-7D)")
_BUCKET_SCORE = "exp(bucket * 5e-7D) AS score"
_BUCKET_TOTALS = {
    "pairs": "coalesce(sum(size), 0)",
    "range": "array_compact(array(min(bucket), max(bucket)))",
}
# Intervals per pass of a quantile search, and the approximate total number of levels that one search queries.
_SEARCH_PARTS, _LEVELS_PER_SEARCH = 8, 64
# Bounding boxes justify their extra passes only above this many tile sides of classes, and up to this many thresholds.
_BOXED_TILE_SIDES, _MAX_BOXED_CUTS = 16, 2048


def normalize_held_out_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, with ``src < dst``, from raw held-out rows."""
    return normalize_pairs(links).distinct()


def build_pair_flags(known: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return ``(src, dst, known, held_out)`` for the pairs in either table; ``held_out`` may be raw rows."""
    combined = union_by_name(
        known.selectExpr("*", "true AS met"), normalize_pairs(held_out, "true AS later")
    )
    return aggregate(
        combined, PAIR_COLUMNS, known="count(met) > 0", held_out="count(later) > 0"
    )


def sort_by_score(
    distribution: ScoreDistribution, count: int, by: Sequence[str] = ()
) -> SortedRows:
    """Sort at least the top ``count`` pairs by rounded score and then ids. Summary rows for the rest sort last."""
    with_level = distribution.leading(count).selectExpr(
        "* EXCEPT (score)", f"coalesce({link_score_key_sql()}, -1) AS level"
    )
    return SortedRows(with_level, by, BEST_FIRST)


def compute_link_precision_recall(
    history: ContactHistory,
    held_out: DataFrame,
    cutoffs: Sequence[int] = (100, 1000, 10_000, 100_000),
) -> DataFrame:
    """Return ``(scope, k, predicted, hits, precision, recall)`` for the top ``k`` pairs at each of the ``cutoffs``.

    Recall is relative to all held-out pairs in the scope, including unscored ones. Both scopes share a single sort.
    """
    pair_flags = store(build_pair_flags(history.known, held_out), **_FLAG_TOTALS)
    sorted_pairs = sort_by_score(
        ScoreDistribution(history.graph, pair_flags.frame), max(cutoffs)
    )
    top_pairs = sorted_pairs.with_totals_before(
        f"new_ahead < {max(cutoffs)}", all_ahead="1", new_ahead=IS_NEW
    )
    scope_cutoffs = [(scope, k) for scope in ("all", "new") for k in cutoffs]
    count_aggs = {}
    for scope, k in scope_cutoffs:
        in_top_k = f"{scope}_ahead < {k}" + (" AND NOT known" if scope == "new" else "")
        count_aggs[f"{scope}_{k}"] = (
            f"struct(count_if({in_top_k}) AS predicted, count_if({in_top_k} AND held_out) AS hits)"
        )
    metric_rows = (
        {
            "scope": f"'{scope}'",
            "k": str(k),
            "predicted": f"{scope}_{k}.predicted",
            "hits": f"{scope}_{k}.hits",
            "precision": f"try_divide({scope}_{k}.hits, {scope}_{k}.predicted)",
            "recall": f"try_divide({scope}_{k}.hits, {pair_flags.totals[scope]})",
        }
        for scope, k in scope_cutoffs
    )
    return aggregate(top_pairs.filter("src IS NOT NULL"), [], **count_aggs).selectExpr(
        explode_structs_sql(metric_rows)
    )


def compute_link_auc(history: ContactHistory, held_out: DataFrame) -> DataFrame:
    """Return ``(scope, positives, negatives, auc)`` over all pairs of the graph's vertices; tied scores count half.

    Nearly all pairs are unscored and are never enumerated. All pairs are first counted at score 0, using a total
    derived from the vertex count, and the scored pairs are then moved from that count to their actual score.
    """
    graph = history.graph
    pair_flags = store(
        graph.with_ends(
            build_pair_flags(history.known, held_out), graph.vertices.select("id")
        ),
        **_FLAG_TOTALS,
    )
    total_pairs = graph.vertex_count * (graph.vertex_count - 1) // 2
    scope_sizes = {"all": total_pairs, "new": total_pairs - pair_flags.totals["known"]}
    baseline_counts = create_literal_df(
        graph.spark,
        (
            {
                "scope": scope,
                "level": 0.0,
                "positives": pair_flags.totals[scope],
                "negatives": size - pair_flags.totals[scope],
            }
            for scope, size in scope_sizes.items()
        ),
    )
    distribution = ScoreDistribution(graph, pair_flags.frame)
    product_counts, shared = _count_supernode_pairs_below_positives(distribution)
    groups = distribution.groups(product_counts is not None, shared).selectExpr(
        "*", f"{link_score_key_sql()} AS level"
    )
    level_counts = aggregate(
        groups,
        ["known", "level"],
        positives="sum(if(held_out, pairs, 0))",
        negatives="sum(if(held_out, 0, pairs))",
    )
    scoped = level_counts.selectExpr(
        "*", "explode(if(known, array('all'), array('all', 'new'))) AS scope"
    )
    add_at_level = {
        "level": "level",
        "positives": "positives",
        "negatives": "negatives",
    }
    subtract_at_zero = {
        "level": "0D",
        "positives": "-positives",
        "negatives": "-negatives",
    }
    histogram = scoped.selectExpr(
        "scope", explode_structs_sql([add_at_level, subtract_at_zero])
    ).union(baseline_counts)
    if product_counts is None:
        return compute_roc_auc(histogram, ["scope"])
    scoped_product_counts = product_counts.selectExpr(
        "*", "explode(array('all', 'new')) AS scope"
    )
    return compute_roc_auc(
        union_by_name(histogram, scoped_product_counts),
        ["scope"],
        also_beaten="beaten_products",
    )


def _count_supernode_pairs_below_positives(
    distribution: ScoreDistribution,
) -> tuple[DataFrame | None, list[DataFrame] | None]:
    """Count the ``products`` pairs below each positive's score level, if that is cheaper than cross-joining weights.

    Each level gets the mean of the counts below it and below the next level, so tied scores count half. The second
    result holds the binned pairs of ``shared_classes`` if bounding boxes are cheaper for those, and is otherwise None.
    """
    if distribution.products is None:
        return None, None
    positive_levels = materialize(
        distribution.listed.filter("held_out")
        .selectExpr(f"{link_score_key_sql()} AS own")
        .distinct()
    )
    levels = positive_levels.union(
        create_literal_df(positive_levels.sparkSession, [{"own": 0.0}])
    ).distinct()
    level_bounds = levels.selectExpr("own", "explode(array(own, own + 1)) AS level")
    thresholds = store(level_bounds.select("level").distinct())
    if 2 * thresholds.rows > distribution.products.widest:
        return None, None
    counts_below = level_bounds.join(
        distribution.products.below(thresholds, ROUNDED_SCORES), "level"
    )
    num_pairs = distribution.products.pairs
    adjustments = [
        {"level": "double('inf')", "negatives": f"{num_pairs}L"},
        {"level": "0D", "negatives": f"{-num_pairs}L"},
    ]
    half_counts = counts_below.selectExpr(
        "own AS level", "pairs / 2 AS beaten_products"
    )
    return union_by_name(
        half_counts,
        positive_levels.sparkSession.sql(f"SELECT {explode_structs_sql(adjustments)}"),
    ), _bin_pairs_by_thresholds(distribution, thresholds)


def _should_use_boxes(distribution: ScoreDistribution, num_thresholds: int) -> bool:
    classes = distribution.shared_classes
    class_count_cutoff = max(
        num_thresholds**2, _BOXED_TILE_SIDES * tile_side(classes.frame.sparkSession)
    )
    return num_thresholds <= _MAX_BOXED_CUTS and classes.rows > class_count_cutoff


def _bin_pairs_by_thresholds(
    distribution: ScoreDistribution, thresholds: StoredTable
) -> list[DataFrame] | None:
    """Score the pairs of ``shared_classes`` just precisely enough to bin each between two adjacent thresholds."""
    if not _should_use_boxes(distribution, thresholds.rows):
        return None
    boxes = BoundingBoxPairs(distribution.shared_classes)
    levels_sql = ", ".join(
        double_literal(row.level) for row in thresholds.frame.collect()
    )
    while boxes.open is not None:
        boxes.refine(
            f"exists(array({levels_sql}), cut -> {link_score_key_sql('low')} < cut AND cut <= {link_score_key_sql('high')})"
        )
    return boxes.settled


def compute_ranking_metrics(
    recommendations: DataFrame,
    known: DataFrame,
    held_out: DataFrame,
    cutoffs: Sequence[int] = (1, 3, 10),
) -> DataFrame:
    """Return ``(k, vertices, hit_rate, mean_recall, mrr)`` for the top ``k`` recommendations ``(id, rank, other_id)``.

    Every endpoint of a new held-out pair is evaluated, even if it has no recommendations.
    """
    ground_truth = (
        normalize_held_out_pairs(held_out)
        .join(known, list(PAIR_COLUMNS), "left_anti")
        .selectExpr(BOTH_DIRECTIONS)
    )
    with_rank = ground_truth.join(
        recommendations.withColumnRenamed("other_id", "nbr"), ["id", "nbr"], "left"
    )
    recall_aggs = {f"recall_{k}": f"count_if(rank <= {k}) / count(1)" for k in cutoffs}
    vertex_metrics = aggregate(with_rank, ["id"], first_hit="min(rank)", **recall_aggs)
    metric_rows = (
        {
            "k": str(k),
            "vertices": "count(1)",
            "hit_rate": f"avg(if(first_hit <= {k}, 1D, 0D))",
            "mean_recall": f"avg(recall_{k})",
            "mrr": f"avg(if(first_hit <= {k}, 1 / first_hit, 0D))",
        }
        for k in cutoffs
    )
    return vertex_metrics.selectExpr(explode_structs_sql(metric_rows))


def compute_closure_rates(counts: DataFrame) -> DataFrame:
    """Return ``(common, open_pairs, closed_pairs, rate)``: the triadic closure rate by number of common neighbours.

    ``counts`` holds contacts per pair and snapshot. Snapshots 1 and older define the existing edges, and an unconnected
    pair closes if it has a contact in snapshot 0. With unit weights, a score equals the number of common neighbours.
    """
    observed_pairs = aggregate(
        counts.filter("src <> dst"),
        PAIR_COLUMNS,
        known="max(snapshot) > 0",
        closed="min(snapshot) = 0",
    )
    pair_flags = store(observed_pairs, known="count_if(known)")
    prior_graph = Graph.over_links(
        pair_flags.frame.filter("known").selectExpr(*PAIR_COLUMNS, "1D AS weight"),
        pair_flags.totals["known"],
    )
    groups = ScoreDistribution(prior_graph, pair_flags.frame).groups()
    unconnected = groups.filter("NOT known").selectExpr("*", "bigint(score) AS common")
    totals = aggregate(
        unconnected,
        ["common"],
        open_pairs="sum(pairs)",
        closed_pairs="sum(if(closed, pairs, 0))",
    )
    return totals.filter("open_pairs > 0").selectExpr(
        "*", "closed_pairs / open_pairs AS rate"
    )


def approx_score_quantiles(
    graph: Graph, permilles: Sequence[int] = (100, 250, 500, 750, 900, 990, 999)
) -> DataFrame:
    """Return ``(permille, pairs, score)``, where ``pairs`` is the exact number of scored pairs.

    Scores are counted in log-scale buckets, so each quantile has the exact rank and a relative error in value below
    1e-6. For a supernode with many distinct weights, the same buckets are found by a search that enumerates no pairs
    of vertices with one supernode, and only some pairs of vertices with several.
    """
    distribution = ScoreDistribution(graph)
    if distribution.products is not None:
        if _should_use_boxes(distribution, _SEARCH_PARTS * len(permilles)):
            return _search_quantiles(
                distribution, permilles, BoundingBoxPairs(distribution.shared_classes)
            )
        if distribution.products.widest > 2 * _LEVELS_PER_SEARCH * len(permilles):
            return _search_quantiles(distribution, permilles)
    buckets = _count_per_bucket(distribution.groups())
    sorted_buckets = SortedRows(buckets, [], ["bucket"], pairs="coalesce(sum(size), 0)")
    num_pairs = sorted_buckets.totals["pairs"]
    ranks_expr = explode_structs_sql(
        {"permille": str(p), "place": f"{_quantile_rank(num_pairs, p)}L"}
        for p in permilles
    )
    cumulative = sorted_buckets.with_totals_before(below="size").selectExpr(
        "*", ranks_expr
    )
    quantile_buckets = cumulative.filter("below < place AND place <= below + size")
    return quantile_buckets.selectExpr(
        "permille", f"{num_pairs}L AS pairs", _BUCKET_SCORE
    )


def _quantile_rank(num_pairs: int, permille: int) -> int:
    return max(1, -(-num_pairs * permille // 1000))


def _assign_buckets(groups: DataFrame, score: str = "score") -> DataFrame:
    return groups.selectExpr(
        f"{_BUCKETS.level.format(score)} AS bucket", "pairs AS size"
    )


def _count_per_bucket(groups: DataFrame) -> DataFrame:
    return aggregate(_assign_buckets(groups), ["bucket"], size="sum(size)").filter(
        "size <> 0"
    )


def _search_quantiles(
    distribution: ScoreDistribution,
    permilles: Sequence[int],
    boxes: BoundingBoxPairs | None = None,
) -> DataFrame:
    """Search for each quantile's bucket: the last one with fewer pairs below it than the quantile's rank.

    Unresolved pairs in ``boxes`` make the count below a threshold uncertain, so each pass also splits those that
    overlap a quantile's search range. Later thresholds stay within the search ranges, so they never fall within the
    bounds of a resolved pair.
    """
    products = distribution.products
    groups = distribution.groups(without_products=True, shared=[] if boxes else None)
    spark = groups.sparkSession
    bucket_counts = store(_count_per_bucket(groups), **_BUCKET_TOTALS)
    low_expr, high_expr = (_BUCKETS.level.format(name) for name in ("low", "high"))
    num_box_pairs, *box_range = (
        boxes.open.selectExpr(
            "sum(pairs)", f"min({low_expr})", f"max({high_expr})"
        ).first()
        if boxes
        else [0]
    )
    num_pairs = bucket_counts.totals["pairs"] + products.pairs + num_box_pairs
    bucket_bounds = [
        *bucket_counts.totals["range"],
        *products.level_range(_BUCKETS),
        *box_range,
    ]
    search_ranges = dict.fromkeys(
        permilles, (min(bucket_bounds), max(bucket_bounds) + 1)
    )
    while any(end - start > 1 for start, end in search_ranges.values()):
        has_unresolved = boxes is not None and boxes.open is not None
        num_intervals = 2 * _SEARCH_PARTS if has_unresolved else _SEARCH_PARTS
        thresholds = sorted(
            {
                start + (end - start) * n // num_intervals
                for start, end in search_ranges.values()
                for n in range(1, num_intervals)
            }
        )
        counts_below = _count_below_thresholds(
            union_by_name(
                bucket_counts.frame,
                *map(_assign_buckets, boxes.settled if boxes else ()),
            ),
            thresholds,
        )
        if products.pairs:
            with scratch_scope(spark):
                levels = store(
                    create_literal_df(spark, ({"level": t} for t in thresholds))
                )
                counts_below.update(dict(products.below(levels, _BUCKETS).collect()))
        max_unresolved, min_unresolved = (
            (
                _count_below_thresholds(_assign_buckets(boxes.open, x), thresholds)
                if has_unresolved
                else Counter()
            )
            for x in ("low", "high")
        )
        for p, (start, end) in search_ranges.items():
            start = max(
                [
                    start,
                    *(
                        t
                        for t in thresholds
                        if counts_below[t] + max_unresolved[t]
                        < _quantile_rank(num_pairs, p)
                    ),
                ]
            )
            search_ranges[p] = start, min(
                [
                    end,
                    *(
                        t
                        for t in thresholds
                        if counts_below[t] + min_unresolved[t]
                        >= _quantile_rank(num_pairs, p)
                    ),
                ]
            )
        if has_unresolved:
            boxes.refine(
                " OR ".join(
                    f"({high_expr} >= {start} AND {low_expr} < {end})"
                    for start, end in search_ranges.values()
                )
            )
    quantiles = create_literal_df(
        spark,
        ({"permille": p, "bucket": start} for p, (start, _) in search_ranges.items()),
    )
    return quantiles.selectExpr("permille", f"{num_pairs}L AS pairs", _BUCKET_SCORE)


def _count_below_thresholds(buckets: DataFrame, thresholds: Sequence[int]) -> Counter:
    sums = buckets.selectExpr(
        *(f"coalesce(sum(if(bucket < {t}, size, 0)), 0)" for t in thresholds)
    ).first()
    return Counter(dict(zip(thresholds, sums)))
