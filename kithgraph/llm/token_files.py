"""Read and write token ids as patched frame-of-reference (PFOR) blocks.

The corpus is a single token stream: documents in ascending ``doc_id`` order, each followed by an end-of-document id.
The stream is stored in *segments* of whole documents, each a sequence of encoded blocks (see
:mod:`kithgraph.llm.kernels.pfor`) with an index of block offsets. The output directory holds two Parquet tables, so
Spark can commit them safely on any storage system:

- ``segments``: ``(part, offset, n_tokens, doc_ids, lengths, block_starts, blocks)``, where ``offset`` is the number of
  tokens before the segment within its range partition ``part``.
- ``parts``: ``(part, part_start)``, the token offset of each partition. It is written last and marks the output complete.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from tokenizers import Tokenizer

from kithgraph.llm.kernels import pfor, ragged
from kithgraph.llm.kernels.words import WordCache, Words
from kithgraph.llm.runtime.prefix_sums import compute_partition_offsets
from kithgraph.llm.runtime.tasks import (
    MAX_UNSPLIT_BATCH_BYTES,
    make_batch_builder,
    map_slices,
    broadcast_lazy,
    split_batch,
)

_SEGMENTS = """part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<int>,
    block_starts array<int>, blocks binary"""
_PARTS = "part int, part_start bigint"
_ID_LISTS = pa.list_(pa.uint32())
_ROW_GROUP_BYTES = 16 << 20
_LIBRARY_CALL_BYTES = 1 << 15
_MEMO_BYTES = 64 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_json: bytes,
    end_id: int,
    percentile: float = 90,
    segment_ids: int = 1 << 16,
) -> None:
    """Tokenize and write ``(doc_id, text)`` rows using a ``tokenizers`` JSON file. Only ``end_id`` is added as a special token.

    Null text is treated as empty. Null ids sort last, and rows with the same id are ordered by a hash of their text.
    ``percentile`` determines each block's bit width, and a segment ends with the document that takes it past
    ``segment_ids`` tokens. ``path`` must not exist. Texts are shuffled once; token ids are never shuffled. Texts are
    not truncated, duplicate rows are kept, other columns are ignored, and empty input produces files with no documents.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_lazy(spark, _Encoder, tokenizer_json)
    build_batch = make_batch_builder(spark, _SEGMENTS)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in chain.from_iterable(
            split_batch(batch, MAX_UNSPLIT_BATCH_BYTES) for batch in batches
        ):
            ids, bounds = get_encoder().encode(batch["text"])
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
            first_docs = np.append(
                np.flatnonzero(ragged.mark_run_starts(bounds[:-1] // segment_ids)),
                len(batch),
            )
            segment_bounds = bounds[first_docs]
            blocks, block_starts = zip(
                *(
                    pfor.pack(segment, percentile)
                    for segment in np.split(ids, segment_bounds[1:-1])
                )
            )
            doc_columns = (
                ragged.to_list_array(batch["doc_id"], first_docs),
                ragged.to_list_array(np.diff(bounds), first_docs),
            )
            partition_ids = batch["part"][: len(blocks)]
            yield build_batch(
                [
                    partition_ids,
                    offset + segment_bounds[:-1],
                    np.diff(segment_bounds),
                    *doc_columns,
                    block_starts,
                    blocks,
                ]
            )
            offset += len(ids)

    rows = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(text) AS text",
        "xxhash64(text) AS tag",
    )
    sort_keys = (asc_nulls_last("doc_id"), "tag")
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = sorted_rows.selectExpr(
        "doc_id", "text", "spark_partition_id() AS part"
    ).mapInArrow(encode_partition, _SEGMENTS)
    writer = segments.write.option("compression", "none").option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.option("parquet.enable.dictionary", "false").parquet(f"{path}/segments")
    written_segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    compute_partition_offsets(
        written_segments, "part", part_start="n_tokens"
    ).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document; ``ids`` holds little-endian unsigned 32-bit integers."""

    def decode_batch(batch: pa.RecordBatch) -> tuple:
        starts, documents = [], []
        for segment_start, lengths, block_starts, blocks in zip(
            *batch.drop_columns("doc_ids").columns
        ):
            ids = pfor.unpack(
                blocks.as_buffer(), block_starts.values.to_numpy()
            ).astype("<u4", copy=False)
            bounds = ragged.lengths_to_bounds(lengths.values.to_numpy())
            starts.append(segment_start.as_py() + bounds[:-1])
            documents += [
                ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
            ]
        return (
            batch["doc_ids"].flatten(),
            np.concatenate(starts),
            batch["lengths"].flatten(),
            documents,
        )

    segments = _read_segments(spark, path).select(
        "doc_ids", "start", "lengths", "block_starts", "blocks"
    )
    return map_slices(
        segments,
        decode_batch,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return ``(position, id)`` for stream positions in ``[start, end)``, decoding only the overlapping blocks."""

    def decode_batch(batch: pa.RecordBatch) -> list:
        decoded = []
        for segment in batch.to_pylist():
            offsets = np.arange(
                max(start - segment["start"], 0),
                min(end - segment["start"], segment["n_tokens"]),
            )
            first_block, last_block = offsets[[0, -1]] // pfor.BLOCK_VALUES
            ids = pfor.unpack(
                segment["blocks"],
                np.array(segment["block_starts"][first_block : last_block + 1]),
            )
            decoded.append(
                (
                    segment["start"] + offsets,
                    ids[offsets - first_block * pfor.BLOCK_VALUES],
                )
            )
        return [np.concatenate(column) for column in zip(*decoded)]

    overlapping = _read_segments(spark, path).filter(
        f"greatest(start, {start}) < least(start + n_tokens, {end})"
    )
    segments = overlapping.select("start", "n_tokens", "block_starts", "blocks")
    return map_slices(segments, decode_batch, "position bigint, id bigint")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments with their global ``start`` offset. The broadcast table has one row per partition."""
    partition_offsets = spark.read.schema(_PARTS).parquet(f"{path}/parts")
    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    return segments.join(partition_offsets.hint("broadcast"), "part").selectExpr(
        "*", "part_start + offset AS start"
    )


class _Encoder:
    """Worker-side tokenizer wrapper.

    A tokenizer with an end-of-word suffix discards whitespace and encodes each word independently, so its output is
    cached per distinct word instead of recomputed for every occurrence. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._memo = WordCache(self._encode_words, _MEMO_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._memo is None:
            id_lists = _encode_in_chunks(self._encode_each, texts.fill_null(""))
            bounds = slice(None)
        else:
            words = Words.split(texts)
            distinct_id_lists, indices = self._memo.look_up(words)
            id_lists = distinct_id_lists.take(indices)
            bounds = words.bounds
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[
            bounds
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        is_simple = pc.match_substring_regex(words, r"^\pL+[.,]?$").to_numpy(
            zero_copy_only=False
        )
        other_ids = _encode_in_chunks(self._encode_each, words.filter(~is_simple))
        simple_ids = _encode_in_chunks(self._encode_line, words.filter(is_simple))
        return pa.concat_arrays([other_ids, simple_ids]).take(
            np.argsort(np.argsort(is_simple, kind="stable"))
        )

    def _encode_line(self, words: pa.Array) -> pa.Array:
        """Encode simple words as a single string, which is twice as fast, and split the ids at end-of-word tokens.

        A word's letters yield at least one end-of-word token, and a trailing period or comma yields one more. If the
        total equals that minimum, every word has exactly its minimum. Otherwise, fall back to per-word encoding.
        """
        ids = (
            self._encode_each(pa.array([" ".join(words.to_pylist())]))
            .flatten()
            .to_numpy()
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        expected_bounds = ragged.lengths_to_bounds(
            2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        )
        if len(word_ends) != expected_bounds[-1]:
            return self._encode_each(words)
        return ragged.to_list_array(ids, np.insert(word_ends, 0, 0)[expected_bounds])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


def _encode_in_chunks(
    encode: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Encode texts in small chunks, because the tokenizer's peak memory is many times the size of its input."""
    chunks = split_batch(pa.record_batch({"text": texts}), _LIBRARY_CALL_BYTES)
    return pa.chunked_array(
        [encode(chunk["text"]) for chunk in chunks], _ID_LISTS
    ).combine_chunks()
