"""Count tokens without tokenizing, using a finite-state transducer (see :mod:`kithgraph.llm.kernels.transducer`).

Each task splits its texts into chunks, processes all chunks in a vectorized pass, and composes their state maps with a
prefix scan. One very long text therefore costs the same as many short texts of the same total size, and no shuffle is
needed.
"""

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from kithgraph.llm.kernels import transducer
from kithgraph.llm.kernels.lattice import load_normal_pieces
from kithgraph.llm.runtime.tasks import (
    MAX_UNSPLIT_BATCH_BYTES,
    map_slices,
    broadcast_lazy,
)

# Inputs on which a model disagrees with the transducer if it normalizes text, is not BPE or lacks byte fallback.
_VALIDATION_TEXTS = [
    "  two  spaces \t\n",
    "ﬁ ① Ａ",
    "\U000e0041\U000e0042",
    "unsegmentable lengthiness",
    "<s>",
]


def count_tokens(
    documents: DataFrame, model: bytes, chunk_chars: int = 128
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each ``(doc_id, text)`` row, matching SentencePiece's token counts.

    BOS and EOS tokens are not counted, special token strings are treated as plain text, and null text counts as empty.
    ``model`` must be a BPE model with byte fallback and no normalization; other models are rejected. There is no limit
    on text length, duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be at least 1")
    scores = load_normal_pieces(model)
    expected_counts = [
        len(ids)
        for ids in sentencepiece.SentencePieceProcessor(model_proto=model).encode(
            _VALIDATION_TEXTS
        )
    ]
    if (
        transducer.count_tokens(
            transducer.Transducer(scores, table_bits=10), _VALIDATION_TEXTS, chunk_chars
        ).tolist()
        != expected_counts
    ):
        raise ValueError(
            "only byte-pair models with byte fallback and without normalisation can be compiled"
        )
    get_transducer = broadcast_lazy(
        documents.sparkSession, transducer.Transducer, scores
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> tuple:
        counts = transducer.count_tokens(
            get_transducer(), batch["text"].to_pylist(), chunk_chars
        )
        return batch["doc_id"], batch["n_bytes"], counts

    n_bytes_expr = "coalesce(bigint(octet_length(text)), 0) AS n_bytes"
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", n_bytes_expr, "make_valid_utf8(text) AS text"
    )
    return map_slices(
        texts_df,
        count_batch_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
        MAX_UNSPLIT_BATCH_BYTES,
    )
