"""Exact top-k inner product search, using MaxScore within each shard.

The vectors are never shuffled: each of their partitions is a shard. Queries are hash-partitioned into blocks of bounded
size that are broadcast one at a time, so the number of queries is unlimited. Each task returns ``k`` rows per query,
and a final ranking merges the per-shard results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.maxscore import TopKAccumulator
from kithgraph.llm.runtime.tasks import BATCH_BYTES, make_batch_builder
from kithgraph.runtime.ranking import top_n_per_group
from kithgraph.runtime.scratch import (
    StoredTable,
    materialize,
    read_in_single_scan,
    store,
)

# If a score overflows 64 bits, ``score`` is null and ``excess`` holds its sign.
_RESULT_SCHEMA = (
    "query bigint, query_id bigint, vec_id bigint, excess int, score bigint"
)
_CHECKED_SCORE = "nvl(score, raise_error(concat('the score of ', query_id, ' and ', vec_id, ' overflows'))) AS score"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize ``(vec_id, embedding)`` to ``(vec_id, vector)``, storing the integers ``floor(scale * x)`` as doubles.

    A row is dropped only if its id or vector is null, or if a component is null or not finite.
    """
    valid_embeddings = embeddings.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    scaled_expr = f"{scale} * double(x)"
    vector_expr = f"transform(embedding, x -> if(abs({scaled_expr}) < {2**53}, double(floor({scaled_expr})), {scaled_expr})) AS vector"
    return valid_embeddings.selectExpr("bigint(vec_id) AS vec_id", vector_expr)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_cells: int = 1 << 21,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` highest inner products of each query, or all if fewer.

    Both inputs are ``(vec_id, vector)`` as produced by :func:`quantize`; other columns are ignored. Ties are broken by
    the smaller id. With ``exclude_self``, a query skips vectors that have its id. Neither input is deduplicated, and
    the result is empty if either input is. Vectors may have any dimension and magnitude; shorter ones are zero-padded.
    The job fails only if a score in the result overflows 64 bits.

    Each query block holds about ``block_cells`` components and results, or a single query if that exceeds the limit.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    indexed_queries = queries.selectExpr(
        "monotonically_increasing_id() AS query", "vec_id", "vector"
    )
    stored_queries = store(
        indexed_queries, width="greatest(coalesce(max(size(vector)), 0), 1)"
    )
    width, shards = stored_queries.totals["width"], vectors.select("vec_id", "vector")
    num_blocks = max(
        min(
            math.ceil(stored_queries.rows * (width + k) / block_cells),
            stored_queries.rows,
        ),
        1,
    )
    shards = materialize(shards) if num_blocks > 1 else shards
    query_blocks = (
        stored_queries.frame.filter(
            f"pmod(hash(query), {num_blocks}) = {block_id}"
        ).toArrow()
        for block_id in range(num_blocks)
    )
    results = [
        _search_block(query_block, shards, width, k, exclude_self)
        for query_block in query_blocks
    ]
    stored_queries.release()
    return read_in_single_scan(results)


def _search_block(
    query_block: pa.Table, shards: DataFrame, width: int, k: int, exclude_self: bool
) -> StoredTable:
    spark = shards.sparkSession
    build_batch = make_batch_builder(shards.sparkSession, _RESULT_SCHEMA)
    id_arrays = (query_block[name].to_numpy() for name in ("query", "vec_id"))
    broadcast_queries = spark.sparkContext.broadcast(
        (*id_arrays, _to_padded_matrix(query_block["vector"].combine_chunks(), width))
    )
    chunk_rows = max(BATCH_BYTES // (8 * width), 1)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_keys, query_ids, query_matrix = broadcast_queries.value
        accumulator = TopKAccumulator(query_matrix, query_ids, k, exclude_self)
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_rows)
                for start in range(0, batch.num_rows, chunk_rows)
            ):
                accumulator.add(
                    _to_padded_matrix(chunk["vector"], width),
                    chunk["vec_id"].to_numpy(),
                )
        query_indices, vec_ids, scores = accumulator.results()
        overflow_sign = (scores >= 2**63).astype(np.int32) - (scores < -(2**63))
        int64_scores = pa.array(
            np.where(overflow_sign, 0, scores).astype(np.int64), mask=overflow_sign != 0
        )
        yield build_batch(
            [
                query_keys[query_indices],
                query_ids[query_indices],
                vec_ids,
                overflow_sign,
                int64_scores,
            ]
        )

    ranked = top_n_per_group(
        shards.mapInArrow(search_partition, _RESULT_SCHEMA),
        ["query"],
        ["-excess", "~score", "vec_id"],
        k,
    )
    try:
        return store(ranked.selectExpr("query_id", "rank", "vec_id", _CHECKED_SCORE))
    finally:
        broadcast_queries.destroy()


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to the query ``width``. Truncated components would only be multiplied by zero."""
    lengths = vectors.value_lengths().to_numpy()
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width))
    components = vectors.flatten().to_numpy()[
        ragged.concat_ranges(ragged.lengths_to_bounds(lengths)[:-1], clipped_lengths)
    ]
    matrix[
        ragged.parent_indices(clipped_lengths), ragged.concat_ranges(0, clipped_lengths)
    ] = components
    return matrix
