"""Train a link prediction model on a log's history for unconnected pairs with common neighbours."""

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.functions.times import SECONDS_PER_DAY
from kithgraph.operators.graph.edges import explode_endpoints, normalize_pairs
from kithgraph.operators.learning.logistic import LogisticModel
from kithgraph.operators.links.history import ContactHistory
from kithgraph.operators.links.two_hop import compute_neighborhood_scores
from kithgraph.operators.temporal.snapshots import StoredLog, Timeline
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import materialize, scratch_scope, store
from kithgraph.settings import PredictionSettings, require_count

_HOLDOUT_FRACTION = 1 / 6

FEATURES = {
    "log_score": "ln(path_score)",
    "log_common": "ln(common)",
    "log_jaccard": "ln(jaccard)",
    "log_adamic_adar": "ln(adamic_adar)",
    "log_resource_allocation": "ln(resource_allocation)",
    "log_degree_product": "ln(degree_product)",
    "log_weaker_end": "ln(least(src_strength, dst_strength))",
    "log_stronger_end": "ln(greatest(src_strength, dst_strength))",
}


def build_candidate_features(history: ContactHistory) -> DataFrame:
    """Return ``(src, dst, score, *FEATURES)`` for the scored pairs with no previous contact."""
    graph = history.graph
    strengths = materialize(
        aggregate(
            explode_endpoints(graph.pairs, "weight"), ["id"], strength="sum(weight)"
        )
    )
    candidates = compute_neighborhood_scores(graph, strengths).join(
        history.known, list(PAIR_COLUMNS), "left_anti"
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    return candidates.selectExpr(*PAIR_COLUMNS, "path_score AS score", *feature_exprs)


def train_link_model(
    log: StoredLog,
    settings: PredictionSettings = PredictionSettings(),
    horizon_days: int = 30,
    max_examples: int = 1_000_000,
) -> LogisticModel:
    """Fit a link model with labels from the last sixth of the log's time span and features from earlier contacts.

    Positive and negative candidates are each downsampled to at most about ``max_examples`` by a hash of their ids.
    The fitted odds are then corrected for the sampling rates and rescaled from the holdout period to ``horizon_days``.
    """
    require_count("horizon_days", horizon_days)
    require_count("max_examples", max_examples)
    full_timeline = log.timeline(settings.windows)
    holdout_seconds = max(
        int(_HOLDOUT_FRACTION * (full_timeline.latest - full_timeline.earliest)), 1
    )
    cutoff = full_timeline.latest - holdout_seconds
    train_timeline = Timeline(
        full_timeline.earliest,
        cutoff,
        max((cutoff - full_timeline.earliest) // settings.windows, 1),
    )
    with scratch_scope(log.contacts.sparkSession):
        train_history = ContactHistory.from_contacts(
            log.contacts.filter(f"ts <= {cutoff}"), settings, train_timeline
        )
        holdout_pairs = store(
            normalize_pairs(
                log.contacts.filter(f"ts > {cutoff}"), "true AS met"
            ).distinct()
        )
        max_candidates = train_history.graph.adjacency.sizes.totals["squares"] / 2
        pos_rate, neg_rate = (
            max_examples / max(count, max_examples)
            for count in (holdout_pairs.rows, max_candidates)
        )
        sample_key = f"pmod(xxhash64(src, dst), {2**52}) / {2**52}"
        # This filter depends only on the ids, so Spark pushes it down before the paths are shuffled.
        candidates = build_candidate_features(train_history).filter(
            f"{sample_key} < {double_literal(max(pos_rate, neg_rate))}"
        )
        labeled = candidates.join(holdout_pairs.frame, list(PAIR_COLUMNS), "left")
        sampled = labeled.filter(
            f"{sample_key} < if(met, {double_literal(pos_rate)}, {double_literal(neg_rate)})"
        )
        examples = materialize(sampled.selectExpr(*FEATURES, "met IS NOT NULL AS met"))
        model = LogisticModel.fit(examples, list(FEATURES), "met")
    return model.with_odds_times(
        neg_rate / pos_rate * horizon_days * SECONDS_PER_DAY / holdout_seconds
    )


def predict_link_probabilities(
    candidates: DataFrame, model: LogisticModel
) -> DataFrame:
    """Return ``(src, dst, score, probability)`` for the output of :func:`build_candidate_features`."""
    return candidates.selectExpr(
        *PAIR_COLUMNS, "score", f"{model.probability} AS probability"
    )
