"""Evaluate the trained models on held-out data."""

import random
from itertools import combinations

import numpy as np
import pytest

from kithgraph.operators.learning.decay import fit_snapshot_weights
from kithgraph.operators.learning.embeddings import (
    add_embedding_similarity,
    train_vertex_embeddings,
)
from kithgraph.operators.learning.links import (
    build_candidate_features,
    predict_link_probabilities,
    train_link_model,
)
from kithgraph.operators.learning.logistic import LogisticModel
from kithgraph.operators.learning.members import (
    FEATURES,
    predict_member_probabilities,
    train_member_models,
)
from kithgraph.operators.temporal.snapshots import StoredLog
from kithgraph.plans.training import learn_link_probability
from kithgraph.queries import learning
from kithgraph.queries.inputs import load_contacts, load_history
from kithgraph.queries.links_sql import SCORE_TABLES
from kithgraph.queries.temporal_sql import SNAPSHOT_COUNTS
from kithgraph.runtime.scratch import materialize
from kithgraph.sources.sinks import FolderSink
from kithgraph.sources.tables import load_table
from tests.brute_force import area_under_roc
from tests.building import make_edges_df, frame, make_weighted_graph
from tests.comparing import assert_rows, connect
from tests.watching import before_every_write, get_executed_plan, get_shuffle_row_counts


def read_reported_auc(spark, folder, table_name):
    return dict(
        FolderSink(str(folder))
        .read(spark, table_name)
        .select("predictor", "auc")
        .collect()
    )


def test_link_model_beats_baseline_and_reproduces_predictions_after_reload(
    spark, larger_folder, tmp_path
):
    rows = learning.learned_link_probability(
        spark, larger_folder, str(tmp_path)
    ).collect()
    aucs = {
        "model": area_under_roc([(row.probability, row.held_out) for row in rows]),
        "score": area_under_roc([(row.score, row.held_out) for row in rows]),
    }
    assert aucs["model"] > aucs["score"]
    assert read_reported_auc(spark, tmp_path, "link_model_auc") == pytest.approx(aucs)
    assert (
        1 / 3
        < sum(row.probability for row in rows) / sum(row.held_out for row in rows)
        < 3
    )

    model = LogisticModel.from_table(
        FolderSink(str(tmp_path)).read(spark, "link_model")
    )
    rescored_df = predict_link_probabilities(
        build_candidate_features(load_history(spark, larger_folder)), model
    )
    assert_rows(
        rescored_df, [(row.src, row.dst, row.score, row.probability) for row in rows]
    )


def test_log_shorter_than_horizon_trains_model_and_writes_scores_once(
    spark, larger_folder, tmp_path
):
    contacts_df = load_contacts(spark, larger_folder)
    written_columns = []
    recent_df = contacts_df.filter(
        f"ts > {contacts_df.selectExpr('max(ts)').first()[0] - 29 * 86_400}"
    )
    held_out_df = load_table(spark, larger_folder, "heldout_links")
    with before_every_write(lambda df: written_columns.append(df.columns)):
        rows = learn_link_probability(recent_df, held_out_df, str(tmp_path)).collect()
    model_auc, baseline_auc = (
        area_under_roc([(row[name], row.held_out) for row in rows])
        for name in ("probability", "score")
    )
    assert model_auc > baseline_auc
    assert (
        1 / 3
        < sum(row.probability for row in rows) / sum(row.held_out for row in rows)
        < 3
    )
    assert len([columns for columns in written_columns if "score" in columns]) == 1


def test_downsampled_model_corrects_for_sampling_bias(spark, larger_folder):
    log = StoredLog.of(load_contacts(spark, larger_folder))
    models = [train_link_model(log, max_examples=limit) for limit in (10**9, 5000)]
    candidates_df = build_candidate_features(load_history(spark, larger_folder))
    full_mean, sampled_mean = candidates_df.selectExpr(
        *(f"avg({model.probability})" for model in models)
    ).first()
    assert models[0] != models[1] and sampled_mean == pytest.approx(full_mean, rel=0.2)


def test_candidate_features_need_no_extra_shuffle(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    downstream_plan, aggregate_node, _ = get_executed_plan(
        build_candidate_features(load_history(session, sample_folder))
    ).partition("HashAggregate")
    assert aggregate_node and "Exchange" not in downstream_plan


def test_logistic_fit_handles_rare_class_and_logs_missing_class(spark, caplog):
    examples_df = frame(
        spark, "x double, y boolean", [(float(x), x >= 36) for x in range(40)]
    )
    assert 0 < LogisticModel.fit(examples_df, ["x"], "y").weights["x"] < 1
    assert "base rate" not in caplog.text
    LogisticModel.fit(examples_df.filter("y"), ["x"], "y")
    assert "only the base rate is learned" in caplog.text


def test_member_models_beat_membership_baseline(spark, larger_folder, tmp_path):
    rows = learning.learned_member_probability(
        spark, larger_folder, str(tmp_path)
    ).collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    labeled_predictions = [
        (row.probability, row.target) for row in rows if row.target is not None
    ]
    aucs = read_reported_auc(spark, tmp_path, "member_model_auc")
    assert (
        area_under_roc(labeled_predictions) == pytest.approx(aucs["model"])
        and aucs["model"] > aucs["membership"]
    )
    mean_probability, positive_rate = np.mean(labeled_predictions, axis=0)
    assert mean_probability == pytest.approx(positive_rate, abs=0.05)


def test_member_predictions_have_no_target_leakage(spark):
    rng = random.Random(0)
    features = {v: [rng.random() for _ in FEATURES] for v in range(150)}
    schema = (
        f"id bigint, target boolean, {', '.join(f'{name} double' for name in FEATURES)}"
    )

    def fit_predict(first_target):
        examples_df = frame(
            spark,
            schema,
            [(v, v % 3 == 0 if v else first_target, *x) for v, x in features.items()],
        )
        return dict(
            predict_member_probabilities(examples_df, train_member_models(examples_df))
            .select("id", "probability")
            .collect()
        )

    probs_if_positive = fit_predict(True)
    probs_if_negative = fit_predict(False)
    assert (
        probs_if_positive[0] == probs_if_negative[0]
        and probs_if_positive != probs_if_negative
    )


def test_logistic_fit_recovers_known_weights_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(5, 2, 4000)
    labels = rng.random(4000) < 1 / (1 + np.exp(4 - 0.7 * x))
    examples_df = frame(
        spark, "x double, flat double, y boolean", zip(x, [1.0] * 4000, labels)
    )
    model, repartitioned_model = (
        LogisticModel.fit(materialize(examples_df.repartition(n)), ["x", "flat"], "y")
        for n in (1, 5)
    )
    assert model == repartitioned_model
    assert (model.intercept, model.weights) == (
        pytest.approx(-4, rel=0.1),
        {"x": pytest.approx(0.7, rel=0.1)},
    )
    assert LogisticModel.fit(examples_df, ["x"], "false").weights == {}


def test_snapshot_weights_match_least_squares(spark, larger_folder):
    log_counts = {}
    for src, dst, snapshot, contacts in (
        connect(larger_folder).sql(SNAPSHOT_COUNTS).fetchall()
    ):
        log_counts.setdefault((src, dst), np.zeros(10))[snapshot] = np.log1p(contacts)
    examples = np.array([row for row in log_counts.values() if row[1:5].any()])
    coefficients = np.linalg.lstsq(
        np.c_[np.ones(len(examples)), examples[:, 1:5]], examples[:, 0]
    )[0]
    expected = [
        (term, float(value), len(examples)) for term, value in enumerate(coefficients)
    ]
    assert_rows(learning.learned_snapshot_weights(spark, larger_folder), expected)


def test_snapshot_weights_fit_single_example_exactly(spark):
    counts_df = frame(
        spark,
        "src bigint, dst bigint, snapshot bigint, contacts bigint",
        [(1, 2, 0, 3), (1, 2, 2, 1)],
    )
    weights = {
        row.term: row.coefficient for row in fit_snapshot_weights(counts_df).collect()
    }
    assert weights[0] + weights[2] * np.log(2) == pytest.approx(np.log(4))


def test_embeddings_rank_future_contacts_above_random_pairs(spark, larger_folder):
    vectors = {
        row.id: np.array(row.embedding)
        for row in learning.learned_vertex_embeddings(spark, larger_folder).collect()
    }
    assert np.allclose([np.linalg.norm(vector) for vector in vectors.values()], 1)
    new_links = (
        connect(larger_folder).sql(f"WITH {SCORE_TABLES} FROM new_held").fetchall()
    )
    rng, ids = random.Random(0), sorted(vectors)
    labeled_pairs = [
        (pair, True) for pair in new_links if set(pair) <= vectors.keys()
    ] + [(rng.sample(ids, 2), False) for _ in range(5000)]
    assert (
        area_under_roc(
            [(vectors[a] @ vectors[b], label) for (a, b), label in labeled_pairs]
        )
        > 0.75
    )


def test_embeddings_separate_two_connected_cliques(spark):
    pairs = [*combinations(range(5), 2), *combinations(range(5, 10), 2), (4, 5)]
    graph = make_weighted_graph(spark, dict.fromkeys(pairs, 1.0))
    query_pairs_df = make_edges_df(spark, [(0, 1), (0, 9), (0, 99)])
    similarity = {
        row.dst: row.similarity
        for row in add_embedding_similarity(
            graph, train_vertex_embeddings(graph, 8), query_pairs_df
        ).collect()
    }
    assert similarity.keys() == {1, 9} and similarity[1] > 0.99 and similarity[9] < 0


def test_embedding_epoch_shuffles_only_neighbor_messages(shuffling):
    graph = make_weighted_graph(shuffling, {(v, v + 1): 1.0 for v in range(50)})
    epoch_shuffle_counts = []
    with before_every_write(
        lambda df: "x0" in df.columns
        and epoch_shuffle_counts.append(get_shuffle_row_counts(df))
    ):
        assert train_vertex_embeddings(graph, 4, epochs=3).count() == 51
    assert epoch_shuffle_counts == [[100]] * 3


def test_embeddings_are_unaffected_by_hub_salting(spark, cramped):
    edge_weights = (
        {(0, v): 1 + v % 3 for v in range(1, 60)}
        | {(v, v + 1): 2 for v in range(1, 70)}
        | {(5, 5): 1}
    )
    unsalted_rows, salted_rows = (
        sorted(
            train_vertex_embeddings(
                make_weighted_graph(s, edge_weights), 4, 2
            ).collect()
        )
        for s in (spark, cramped)
    )
    assert np.allclose(
        [row.embedding for row in unsalted_rows], [row.embedding for row in salted_rows]
    )
