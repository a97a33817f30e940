"""Mix data sources according to target weights, with exact word budgets.

Documents have the columns ``doc_id``, ``text`` and ``source``; null is treated as a separate source. A document's size
is its number of words delimited by ASCII whitespace, or 0 for null text. Each source gets a word budget, which is
filled with as many full epochs as fit. For the final partial epoch, documents are sorted by a hash, prefix sums of
their sizes are computed across partitions, and the source is cut off where the sum reaches the remaining budget.

Only narrow rows are sorted. Mixing does not shuffle the texts, a large source is spread over many partitions, and the
per-source table is never collected to the driver, so the number of sources is unbounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from kithgraph.llm.runtime.keys import fingerprint
from kithgraph.llm.runtime.prefix_sums import with_prefix_sums
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import look_up

_SPACE = r"[\\x20\\x09-\\x0D]"
_WORD = r"[^\\x20\\x09-\\x0D]+"
_SOURCE_KEY = f"{fingerprint('string(source)')} AS origin"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. A budget of ``volume`` times the corpus word count is split across sources by ``weights``.

    ``weights`` is either a mapping by source name, where unlisted sources get 0, or a sequence that is cycled over the
    sources in code point order, nulls last. Each source is capped at ``max_epochs`` times its size, and any excess is
    redistributed among the others by weight. ``seed`` determines which documents are sampled for a partial epoch.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and volume must not be negative or missing, and max_epochs must be at least 1"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken)`` for every row.

    ``taken`` is the number of words sampled from the row across all epochs. Per source, it sums to ``target`` rounded
    to the nearest word, so one row per source may be partially included. Duplicate rows are counted separately. Texts
    of any length are counted in full, other columns are ignored, and empty input gives empty output.
    """
    return _build_plan(documents, config).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def mix_documents(
    documents: DataFrame, config: MixConfig, whole_documents: bool = False
) -> DataFrame:
    """Return each row, with all its columns, once per time it is sampled. Rows without words are dropped.

    The copy that exhausts a source's budget has its ``text`` truncated after the last word that fits. With
    ``whole_documents``, that copy is included in full if at least half of it fits, and dropped otherwise.
    """
    plan_df = _build_plan(documents, config)
    cutoff_sql = "min(lot) FILTER (WHERE taken < (epochs + 1) * size)"
    cutoffs = store(
        aggregate(plan_df, ["origin"], epochs="min(epochs)", cut=cutoff_sql)
    )
    keyed_df = documents.selectExpr(
        "struct(*) AS document", _SOURCE_KEY, _sampling_key_sql(config)
    )
    joined_df = look_up(
        keyed_df.filter(f"document.text RLIKE '{_WORD}'"), cutoffs, ["origin"], "lot"
    )
    full_docs_df = joined_df.filter("lot != cut").selectExpr(
        "document", "explode(array_repeat(0, int(epochs) + int(lot < cut)))"
    )

    # Duplicate rows share a sampling key, so the number of copies of the cutoff document must come from the plan.
    cutoff_plan_df = look_up(plan_df.drop("epochs"), cutoffs, ["origin"], "lot").filter(
        "lot = cut AND size > 0"
    )
    taken_sql = (
        "(2 * taken + size) div (2 * size) * size" if whole_documents else "taken"
    )
    quotas_df = cutoff_plan_df.selectExpr(
        "origin", "size", f"{taken_sql} AS taken"
    ).filter("taken > 0")
    copies_df = quotas_df.selectExpr(
        "origin", "size", "explode(sequence(taken, 1, -size)) AS words"
    )
    texts_df = (
        joined_df.filter("lot = cut")
        .dropDuplicates(["origin"])
        .select("origin", "document")
    )
    truncate_sql = f"array_join(slice(regexp_extract_all(document.text, '{_SPACE}*+{_WORD}', 0), 1, int(words)), '')"
    text_col = expr(f"if(words < size, {truncate_sql}, document.text)")
    cutoff_docs_df = copies_df.join(texts_df, "origin").select(
        col("document").withField("text", text_col).alias("document")
    )
    return full_docs_df.select("document").union(cutoff_docs_df).select("document.*")


def _sampling_key_sql(config: MixConfig) -> str:
    return f"xxhash64({config.seed}L, doc_id, text) AS lot"


def _build_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    size_sql = f"coalesce(bigint(regexp_count(text, '{_WORD}')), 0) AS size"
    doc_sizes = store(
        documents.selectExpr(
            "doc_id",
            "string(source) AS source",
            _SOURCE_KEY,
            _sampling_key_sql(config),
            size_sql,
        )
    )
    budgets = _compute_budgets(
        aggregate(doc_sizes.frame, ["origin", "source"], source_size="sum(size)"),
        config,
    )
    cumulative_df = with_prefix_sums(
        doc_sizes.frame,
        [asc_nulls_last("source"), "lot", "doc_id"],
        words_before="size",
    )
    doc_sizes.release()
    budgeted_df = look_up(cumulative_df.drop("source"), budgets, ["origin"], "lot")
    remaining_sql = "budget - epochs * source_size - (words_before - source_start)"
    return budgeted_df.selectExpr(
        "*", f"epochs * size + greatest(least({remaining_sql}, size), 0) AS taken"
    )


def _compute_budgets(source_sizes_df: DataFrame, config: MixConfig) -> StoredTable:
    """Compute and store each source's target, number of full epochs, and the word count of all preceding sources.

    Targets are allocated by water-filling: each is the minimum of the source's cap and its weight times a common level.
    Sources saturate in order of cap divided by weight. For each source, assuming that all earlier ones are saturated
    and the rest share the remaining budget gives a lower bound on the level. The largest bound is the true level.
    """
    sizes_df = materialize(source_sizes_df.selectExpr("*", "1L AS one"))
    ranked_df = with_prefix_sums(
        sizes_df, [asc_nulls_last("source")], rank="one", source_start="source_size"
    )
    allocation_cols = {
        "weight": _source_weight(config.weights),
        "most": col("source_size") * config.max_epochs,
    }
    sources = store(
        ranked_df.withColumns(allocation_cols),
        words="sum(source_size)",
        weights="sum(weight)",
    )
    total_budget = config.volume * (sources.totals["words"] or 0)
    total_weight = sources.totals["weights"] or 0.0
    weighted_df = sources.frame.filter("weight > 0").selectExpr(
        "rank", "weight", "most", "most / weight AS full_at"
    )
    cumulative_df = with_prefix_sums(
        weighted_df, ["full_at", "rank"], given="most", weight_before="weight"
    )
    lower_bound = (lit(float(total_budget)) - col("given")) / greatest(
        lit(total_weight) - col("weight_before"), "weight"
    )
    level = cumulative_df.select(F.max(lower_bound)).first()[0] or 0.0
    targets_df = sources.frame.withColumn(
        "target", least(col("most").cast("double"), col("weight") * level)
    )
    budgets_df = targets_df.selectExpr(
        "origin",
        "source_size",
        "source_start",
        "target",
        "bigint(round(target)) AS budget",
    )
    return store(
        budgets_df.selectExpr("*", "budget div greatest(source_size, 1) AS epochs")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            (col("rank") % len(weights)).cast("int")
        ]
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"),
        lit([*by_source.values()]).cast("array<double>"),
    )
    weight_col = coalesce(try_element_at(weight_map, col("source")), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        weight_col
    )
