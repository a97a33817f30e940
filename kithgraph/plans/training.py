"""Train, save and evaluate the link and membership models."""

import logging

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.community.accuracy import seed_targets
from kithgraph.operators.community.search import SearchResult
from kithgraph.operators.learning.links import (
    build_candidate_features,
    predict_link_probabilities,
    train_link_model,
)
from kithgraph.operators.learning.members import (
    build_member_features,
    predict_member_probabilities,
    train_member_models,
)
from kithgraph.operators.links.evaluation import normalize_held_out_pairs
from kithgraph.operators.links.history import ContactHistory
from kithgraph.operators.metrics import compare_predictors
from kithgraph.operators.temporal.snapshots import StoredLog
from kithgraph.runtime.scratch import materialize
from kithgraph.runtime.threads import run_concurrently
from kithgraph.settings import PredictionSettings
from kithgraph.sources.sinks import Sink, resolve_sink, write_tables

logger = logging.getLogger(__name__)


def learn_link_probability(
    contacts: DataFrame,
    held_out: DataFrame,
    destination: Sink | str,
    settings: PredictionSettings = PredictionSettings(),
) -> DataFrame:
    """Return ``(src, dst, score, held_out, probability)`` for every scored pair without a contact.

    The model is trained on the contacts only and saved as ``link_model``. ``held_out`` is used only for the report
    ``link_model_auc``, which compares the model with the baseline score. Candidates are written once, after scoring.
    """
    spark = contacts.sparkSession
    sink = resolve_sink(destination)
    contact_log = StoredLog.of(contacts)
    timeline = contact_log.timeline(settings.windows)
    model, candidates = run_concurrently(
        spark,
        lambda: train_link_model(contact_log, settings),
        lambda: build_candidate_features(
            ContactHistory.from_contacts(contact_log.contacts, settings, timeline)
        ),
    )
    sink.replace({"link_model": model.to_table(spark)})
    held_out_pairs = normalize_held_out_pairs(held_out).selectExpr("*", "true AS met")
    labeled = predict_link_probabilities(candidates, model).join(
        held_out_pairs, list(PAIR_COLUMNS), "left"
    )
    scored = materialize(
        labeled.selectExpr(
            *PAIR_COLUMNS, "score", "met IS NOT NULL AS held_out", "probability"
        )
    )
    _write_auc_report(
        sink,
        "link_model_auc",
        compare_predictors(
            scored, "held_out", {"model": "probability", "score": "score"}
        ),
    )
    return scored


def learn_member_probability(
    search: SearchResult, seeds: DataFrame, labels: DataFrame, destination: Sink | str
) -> DataFrame:
    """Return ``(id, target, probability)`` for every vertex; ``target`` is null for unlabeled vertices.

    The models are saved as ``member_model_<fold>``. The report ``member_model_auc`` compares them with the membership
    baseline using out-of-fold predictions: each vertex is scored by the model that was not trained on it.
    """
    spark = search.graph.spark
    sink = resolve_sink(destination)
    features, targets = run_concurrently(
        spark,
        lambda: build_member_features(search, seeds),
        lambda: seed_targets(search.graph, seeds, labels),
    )
    examples = materialize(features.join(targets, "id", "left"))
    models = train_member_models(examples)
    sink.replace(
        {
            f"member_model_{fold}": model.to_table(spark)
            for fold, model in enumerate(models)
        }
    )
    scored = predict_member_probabilities(examples, models)
    auc_df = compare_predictors(
        scored, "target", {"model": "probability", "membership": "is_member"}
    )
    _write_auc_report(sink, "member_model_auc", auc_df)
    return scored.select("id", "target", "probability")


def _write_auc_report(sink: Sink, table_name: str, auc_df: DataFrame) -> None:
    report_df = write_tables(sink, {table_name: auc_df})[table_name]
    logger.info(
        "%s: %s", table_name, dict(report_df.select("predictor", "auc").collect())
    )
