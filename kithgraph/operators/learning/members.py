"""Train models on labelled vertices to predict membership in a seed's community."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from kithgraph.operators.community.search import SearchResult
from kithgraph.operators.graph.model import filter_seed_vertices
from kithgraph.operators.learning.logistic import LogisticModel
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import materialize
from kithgraph.runtime.threads import run_concurrently
from kithgraph.settings import require_count

_HOPS = 3
_SIGNALS = ("seed", "member")
_MIN_PROBABILITY = "1e-3D"

# ``seed_k`` and ``member_k`` are the probabilities that a k-step random walk ends on a seed or on a member.
FEATURES = {
    "is_seed": "seed_0",
    "is_member": "member_0",
    "log_degree": "ln(degree)",
    "log_score": "ln(1 + abs(score))",
    **{
        f"log_seed_{hop}": f"ln({_MIN_PROBABILITY} + seed_{hop})"
        for hop in range(1, _HOPS + 1)
    },
    **{f"member_share_{hop}": f"member_{hop}" for hop in range(1, _HOPS + 1)},
}


def build_member_features(search: SearchResult, seeds: DataFrame) -> DataFrame:
    """Return ``(id, *FEATURES)`` for every vertex. Features use only the graph and the seeds, never the labels."""
    graph = search.graph
    vertex_attrs = union_by_name(
        graph.vertices,
        search.scores,
        filter_seed_vertices(graph, seeds).selectExpr("id", "true AS seed"),
        search.growth.members().selectExpr("id", "true AS member"),
    )
    initial_aggs = {f"{signal}_0": f"double(count({signal}))" for signal in _SIGNALS}
    hop_dfs = [
        materialize(
            aggregate(
                vertex_attrs,
                ["id"],
                degree="max(degree)",
                score="max(score)",
                **initial_aggs,
            )
        )
    ]
    for hop in range(1, _HOPS + 1):
        mean_aggs = {
            f"{signal}_{hop}": f"sum(weight * {signal}_{hop - 1}) / sum(weight)"
            for signal in _SIGNALS
        }
        hop_dfs.append(
            materialize(
                aggregate(graph.from_neighbors(hop_dfs[-1]), ["id"], **mean_aggs)
            )
        )
    all_hops = union_by_name(*hop_dfs)
    merged = aggregate(
        all_hops,
        ["id"],
        **{name: f"max({name})" for name in all_hops.columns if name != "id"},
    )
    return merged.selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def train_member_models(examples: DataFrame, folds: int = 3) -> list[LogisticModel]:
    """Split the ids into folds and fit one model per fold, on the other folds' rows with a non-null ``target``."""
    require_count("folds", folds, minimum=2)
    train_dfs = (
        examples.filter(f"target IS NOT NULL AND {_fold_sql(folds)} <> {fold}")
        for fold in range(folds)
    )
    return run_concurrently(
        examples.sparkSession,
        *(partial(LogisticModel.fit, df, list(FEATURES), "target") for df in train_dfs),
    )


def predict_member_probabilities(
    features: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Add the out-of-fold ``probability``, predicted by the model that was not trained on the vertex's fold."""
    cases = " ".join(
        f"WHEN {fold} THEN {model.probability}" for fold, model in enumerate(models)
    )
    return features.selectExpr(
        "*", f"CASE {_fold_sql(len(models))} {cases} END AS probability"
    )


def _fold_sql(folds: int) -> str:
    return f"pmod(xxhash64(id), {folds})"
