"""Parameter sweeps and backtests for link prediction, with all runs sharing one set of shuffles."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.edges import normalize_pairs
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.census import ScoreDistribution
from kithgraph.operators.links.evaluation import IS_NEW, build_pair_flags, sort_by_score
from kithgraph.operators.links.variants import EXPLODE_WEIGHTS, VariantScoreDistribution
from kithgraph.operators.temporal.snapshots import (
    StoredLog,
    Timeline,
    compute_decayed_weights,
    filter_growing_links,
    snapshot_counts,
    compute_snapshot_deltas,
)
from kithgraph.runtime.frames import (
    aggregate,
    explode_structs_sql,
    create_literal_df,
    union_by_name,
)
from kithgraph.runtime.scratch import shuffles_released, store
from kithgraph.runtime.skew import estimate_partitions
from kithgraph.runtime.threads import run_concurrently
from kithgraph.settings import PredictionSettings


def run_link_parameter_sweep(
    contacts: DataFrame,
    held_out: DataFrame,
    decay_percents: Sequence[int] = (40, 60, 80),
    window_counts: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Return ``(decay_pct, windows, links, scored_pairs, hits, precision)`` for every parameter combination.

    Given L new held-out pairs, each run predicts its top L new pairs, and ``hits`` counts those in the held-out set.
    The runs share one row per link, path and pair, and only the pairs that could rank in a run's top L are sorted.
    """
    spark = contacts.sparkSession
    param_cols = ["decay_pct", "windows"]
    decay_percents, window_counts = sorted(set(decay_percents)), sorted(
        set(window_counts)
    )
    param_grid = [
        dict(zip(param_cols, params), variant=i)
        for i, params in enumerate(product(decay_percents, window_counts))
    ]
    with shuffles_released(spark):
        log = StoredLog.of(contacts)
        links = _build_links_per_setting(log, decay_percents, window_counts)
        graph, pair_flags = run_concurrently(
            spark,
            lambda: Graph.from_links(links),
            lambda: store(
                build_pair_flags(normalize_pairs(log.contacts), held_out),
                new="count_if(held_out AND NOT known)",
            ),
        )
        top_k = pair_flags.totals["new"]
        ranked_pairs = sort_by_score(
            VariantScoreDistribution(graph, len(param_grid), pair_flags.frame),
            top_k,
            ["variant"],
        )

    top_pairs = ranked_pairs.with_totals_before(
        f"ahead < {top_k}", ahead=IS_NEW
    ).filter("NOT known AND src IS NOT NULL")
    combined_df = union_by_name(
        create_literal_df(spark, param_grid),
        graph.pairs.selectExpr(EXPLODE_WEIGHTS),
        ranked_pairs.rows.select("variant", "pairs"),
        top_pairs.select("variant", "held_out"),
    )
    return aggregate(
        combined_df,
        ["variant"],
        **{name: f"max({name})" for name in param_cols},
        links="count(weight)",
        scored_pairs="coalesce(sum(pairs), 0)",
        hits="count_if(held_out)",
        precision="try_divide(count_if(held_out), count(held_out))",
    ).drop("variant")


def run_link_backtest(
    contacts: DataFrame,
    cutoffs: Sequence[int] = (1, 2, 3),
    settings: PredictionSettings = PredictionSettings(),
) -> DataFrame:
    """Return ``(cutoff, history_contacts, new_links, candidates, hits, recall)`` for each historical cutoff.

    The history for cutoff c is snapshot c and older, scored over its own time range. Given L pairs whose first contact
    is in snapshot c - 1, ``hits`` counts how many rank in the top L among pairs with no prior contact.
    """
    group_cols = ["cutoff"]
    log = StoredLog.of(contacts)
    period_contacts = log.contacts.selectExpr(
        "*", f"{log.timeline(settings.windows).snapshot_of()} AS period"
    )
    stats_exprs = (
        f"struct(count_if(period >= {c}) AS size, max(if(period >= {c}, ts, NULL)) AS latest)"
        for c in cutoffs
    )
    history_stats = dict(zip(cutoffs, period_contacts.selectExpr(*stats_exprs).first()))
    links = _build_links_per_cutoff(
        period_contacts,
        log.earliest,
        {c: stats.latest for c, stats in history_stats.items()},
        settings,
    )

    flag_structs = (
        {"cutoff": str(c), "known": f"period >= {c}", "held_out": f"period = {c - 1}"}
        for c in history_stats
    )
    first_contact_flags = aggregate(
        period_contacts.filter("src <> dst"), PAIR_COLUMNS, period="max(period)"
    ).selectExpr(*PAIR_COLUMNS, explode_structs_sql(flag_structs))
    count_exprs = ", ".join(
        f"count_if(held_out AND cutoff = {c})" for c in history_stats
    )
    graph, pair_flags = run_concurrently(
        contacts.sparkSession,
        lambda: Graph.from_links(links, group_cols),
        lambda: store(
            first_contact_flags.filter("known OR held_out"),
            new_links=f"array({count_exprs})",
        ),
    )

    when_clauses = " ".join(
        f"WHEN {c} THEN {count}L"
        for c, count in zip(history_stats, pair_flags.totals["new_links"])
    )
    new_links_expr = f"CASE cutoff {when_clauses} END"
    ranked_pairs = sort_by_score(
        ScoreDistribution(graph, pair_flags.frame),
        max(pair_flags.totals["new_links"]),
        group_cols,
    )
    combined_df = union_by_name(
        create_literal_df(
            graph.spark,
            ({"cutoff": c, "size": stats.size} for c, stats in history_stats.items()),
        ),
        ranked_pairs.rows.filter("NOT known").select(*group_cols, "pairs"),
        ranked_pairs.with_totals_before(
            f"ahead < {new_links_expr}", ahead=IS_NEW
        ).select(*group_cols, "held_out"),
    )
    return aggregate(
        combined_df,
        group_cols,
        history_contacts="sum(size)",
        new_links=new_links_expr,
        candidates="coalesce(sum(pairs), 0)",
        hits="count_if(held_out)",
        recall=f"try_divide(count_if(held_out), {new_links_expr})",
    )


def _build_links_per_setting(
    log: StoredLog, decay_percents: Sequence[int], window_counts: Sequence[int]
) -> DataFrame:
    """Return ``(src, dst, weight)`` with an array of weights, one per parameter combination and null if it has no link.

    Contacts are pre-aggregated once for all runs, over time intervals that do not cross any run's snapshot boundary.
    """
    timelines = {w: log.timeline(w) for w in window_counts}
    snapshot_end_exprs = ", ".join(
        timeline.last_second(f"({timeline.snapshot_of()})")
        for timeline in timelines.values()
    )
    interval_counts = snapshot_counts(
        log.contacts.selectExpr(
            *PAIR_COLUMNS, f"array_min(array({snapshot_end_exprs})) AS snapshot"
        )
    )
    num_partitions = estimate_partitions(
        interval_counts.sparkSession, log.contacts.count() * len(timelines)
    )
    snapshots_expr = explode_structs_sql(
        {"windows": str(w), "snapshot": timeline.snapshot_of()}
        for w, timeline in timelines.items()
    )
    snapshot_contacts = (
        interval_counts.withColumnRenamed("snapshot", "ts")
        .repartition(num_partitions, *PAIR_COLUMNS)
        .selectExpr("*", snapshots_expr)
    )
    deltas = compute_snapshot_deltas(
        aggregate(
            snapshot_contacts,
            ["windows", *PAIR_COLUMNS, "snapshot"],
            contacts="sum(contacts)",
        ),
        ["windows"],
    )
    deltas_per_decay = deltas.selectExpr(
        "*",
        explode_structs_sql({"decay_pct": str(percent)} for percent in decay_percents),
    )
    links = filter_growing_links(
        compute_decayed_weights(
            deltas_per_decay, expr("decay_pct / 100"), ["decay_pct", "windows"]
        )
    )
    weight_exprs = (
        f"max(if(decay_pct = {d} AND windows = {w}, weight, NULL))"
        for d in decay_percents
        for w in timelines
    )
    return aggregate(links, PAIR_COLUMNS, weight=f"array({', '.join(weight_exprs)})")


def _build_links_per_cutoff(
    period_contacts: DataFrame,
    earliest: int | None,
    latest_by_cutoff: Mapping[int, int | None],
    settings: PredictionSettings,
) -> DataFrame:
    """Return ``(cutoff, src, dst, weight)``. A history that is empty or too short for its windows has no links."""

    def build_snapshot_expr(cutoff: int) -> str:
        if (
            latest_by_cutoff[cutoff] is None
            or latest_by_cutoff[cutoff] - earliest < settings.windows
        ):
            return "bigint(NULL)"
        timeline = Timeline.over(earliest, latest_by_cutoff[cutoff], settings.windows)
        return f"if(period >= {cutoff}, {timeline.snapshot_of()}, NULL)"

    group_cols = ["cutoff"]
    snapshot_contacts = period_contacts.selectExpr(
        *PAIR_COLUMNS,
        explode_structs_sql(
            {"cutoff": str(c), "snapshot": build_snapshot_expr(c)}
            for c in latest_by_cutoff
        ),
    )
    deltas = compute_snapshot_deltas(
        snapshot_counts(snapshot_contacts.filter("snapshot IS NOT NULL"), group_cols),
        group_cols,
    )
    return filter_growing_links(
        compute_decayed_weights(deltas, settings.decay, group_cols)
    )
