"""Language identification with unigram models that marginalise over all segmentations.

All languages share one public subword vocabulary, and each has its own piece probabilities, fitted by expectation
maximisation (EM). The forward algorithm sums a word's probability over all of its segmentations into pieces. Pieces
never cross word boundaries, so a text's probability is the product over its words, and the scores of frequent words
are cached.

A word is a lowercased run of ASCII letters and non-ASCII characters. Words of any length are scored in full. During
training only, words longer than 1,024 bytes are split into chunks of that length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, struct
from pyspark.sql.types import StructType

from kithgraph.llm.kernels import ragged
from kithgraph.llm.kernels.lattice import LATTICE_BYTES, WINDOW_BYTES, Vocabulary
from kithgraph.llm.kernels.words import NON_ALPHANUMERIC, WordCache, Words
from kithgraph.llm.runtime.tasks import (
    MAX_UNSPLIT_BATCH_BYTES,
    map_slices,
    broadcast_lazy,
)
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import store

UNDETERMINED = "und"

_SEPARATORS = NON_ALPHANUMERIC + b"0123456789"
# Likelihood ratio threshold: a word matches a language unless it is more than this many times as likely in another.
_FITTING_ODDS = 10
_SMOOTHING = 0.1
_MEMO_BYTES = 48 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A log prior and a row of log probabilities over the pieces of ``vocabulary`` for each language."""

    vocabulary: bytes
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        vocabulary: bytes,
        sample_bytes: int = 2_000_000,
        iterations: int = 3,
        max_languages: int = 500,
    ) -> "LanguageModel":
        """Train on the rows with non-null ``text`` and ``lang``. ``vocabulary`` is a SentencePiece model.

        A language with more than ``sample_bytes`` of text is downsampled to about that size by selecting whole texts
        by hash. The sample is deduplicated. The model is broadcast to every worker, so more than ``max_languages``
        distinct labels raise ``ValueError``.
        """
        if iterations < 1:
            raise ValueError("iterations must be at least 1")
        draw_sql = f"pmod(xxhash64(text), {2**52}) / {2**52} AS draw"
        df = labelled_df.selectExpr("text", "string(lang) AS lang", draw_sql).filter(
            "text IS NOT NULL AND lang IS NOT NULL"
        )
        rate_sql = f"greatest({sample_bytes} / greatest(sum(octet_length(text)), 1), min(draw))"
        stats = sorted(
            aggregate(df, ["lang"], texts="count(1)", rate=rate_sql)
            .limit(max_languages + 1)
            .collect()
        )
        if len(stats) > max_languages:
            raise ValueError(f"more than {max_languages} different languages")
        if not stats:
            return cls(vocabulary, [], np.zeros(0), np.zeros((0, 0)))
        languages, text_counts, rates = map(list, zip(*stats))
        indexed_df = df.withColumn(
            "language", (array_position(lit(languages), col("lang")) - 1).cast("int")
        )
        sample_df = (
            indexed_df.filter(col("draw") <= lit(rates)[col("language")])
            .select("language", "text")
            .distinct()
        )
        log_probabilities = _fit_pieces(
            sample_df, vocabulary, len(languages), iterations
        )
        return cls(
            vocabulary,
            languages,
            np.log(np.array(text_counts) / sum(text_counts)),
            log_probabilities,
        )

    def predict(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Classify each full ``text`` independently; return the ``keep`` columns, ``lang_pred``, ``score``, ``share``.

        ``score`` is the posterior probability of the predicted language, with ties broken by language name. It is close
        to 1 except for very short texts. ``share`` is the fraction of words that are at most ten times as likely in any
        other language. It is low for mixed-language texts, and is not diluted by very similar labels. A text that is
        null or has no letters gets ``und`` with zero ``score`` and ``share``, as does every text if the model has no
        languages. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
        """
        get_scorer = broadcast_lazy(documents.sparkSession, _Scorer, self)
        passthrough_schema = documents.select(
            struct(*keep).alias("kept")
        ).schema.toNullable()
        text_col = expr(r"if(text RLIKE '\\p{L}', make_valid_utf8(text), NULL) AS text")
        schema = StructType(
            [
                *passthrough_schema,
                *StructType.fromDDL("lang_pred string, score double, share double"),
            ]
        )
        predictions_df = map_slices(
            documents.select(struct(*keep).alias("kept"), text_col),
            lambda batch: (batch["kept"], *get_scorer().predict(batch["text"])),
            schema,
            MAX_UNSPLIT_BATCH_BYTES,
        )
        return predictions_df.select("kept.*", "lang_pred", "score", "share")

    def keep_identified(
        self,
        documents: DataFrame,
        min_share: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted to be in one of ``languages`` with a ``share`` of at least ``min_share``.

        ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
        """
        predictions_df = self.predict(
            documents.selectExpr("struct(*) AS document", "text"), ["document"]
        )
        allowed = [
            name
            for name in (self.languages if languages is None else languages)
            if name != UNDETERMINED
        ]
        return predictions_df.filter(
            col("lang_pred").isin(allowed) & (col("share") >= min_share)
        ).select("document.*")


class _Scorer:
    """Worker-side model wrapper that caches per-word scores."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._vocabulary = Vocabulary(model.vocabulary)
        self._memo = WordCache(self._score_words, _MEMO_BYTES)

    def predict(self, texts: pa.Array) -> tuple:
        languages = self._model.languages
        if not languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        words = _words(texts)
        scores, word_indices = self._memo.look_up(words)
        word_scores = scores.flatten().to_numpy().reshape(-1, len(languages))

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    ragged.segment_sums(column[word_indices], words.bounds)
                    for column in values.T.copy()
                ]
            ).T

        log_joint = sum_per_text(word_scores) + self._model.log_priors
        best_language = log_joint.argmax(axis=1)
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        is_match = word_scores >= word_scores.max(axis=1, keepdims=True) - np.log(
            _FITTING_ODDS
        )
        shares = sum_per_text(is_match)[
            np.arange(len(texts)), best_language
        ] / np.maximum(words.counts, 1)
        labels = pa.array([*languages, UNDETERMINED]).take(
            np.where(is_valid, best_language, len(languages))
        )
        return labels, _softmax(log_joint).max(axis=1) * is_valid, shares

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = self._vocabulary.log_likelihoods(words, self._model.log_probabilities)
        return ragged.to_list_array(
            scores.ravel(), len(self._model.languages) * np.arange(len(words) + 1)
        )


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), _SEPARATORS)


def _fit_pieces(
    sample_df: DataFrame, model: bytes, languages: int, iterations: int
) -> np.ndarray:
    """Fit piece log probabilities by EM from a uniform start. Each iteration is one pass over the word counts."""
    spark = sample_df.sparkSession
    valid_df = sample_df.selectExpr("language", "make_valid_utf8(text) AS text")
    partial_counts_df = map_slices(
        valid_df, _count_words, "language int, word binary, seen bigint"
    )
    word_counts = store(
        aggregate(
            partial_counts_df, ["language", "word"], seen="sum(seen)"
        ).sortWithinPartitions("language", "word")
    )
    get_vocabulary = broadcast_lazy(spark, Vocabulary, model)
    vocab_size = len(Vocabulary(model).pieces)

    def run_em_iteration(log_probabilities: np.ndarray) -> np.ndarray:
        def run_e_step(batch: pa.RecordBatch) -> tuple:
            language_ids = batch["language"].unique()
            piece_counts = []
            for language_id in language_ids.to_pylist():
                group = batch.filter(pc.equal(batch["language"], language_id))
                lattice = get_vocabulary().lattice(group["word"])
                piece_counts.append(
                    lattice.expected_counts(
                        log_probabilities[language_id], group["seen"].to_numpy()
                    )
                )
            rows, piece_ids = np.nonzero(piece_counts)
            return (
                language_ids.take(rows),
                piece_ids,
                np.array(piece_counts)[rows, piece_ids],
            )

        expected_df = map_slices(
            word_counts.frame,
            run_e_step,
            "language int, piece int, used double",
            LATTICE_BYTES,
        )
        totals = aggregate(
            expected_df, ["language", "piece"], used="round(sum(used), 6)"
        ).toArrow()
        counts = np.full((languages, vocab_size), _SMOOTHING)
        counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] += totals[
            "used"
        ].to_numpy()
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    estimates = np.full((languages, vocab_size), -np.log(vocab_size))
    for _ in range(iterations):
        estimates = run_em_iteration(estimates)
    word_counts.release()
    return estimates


def _count_words(batch: pa.RecordBatch) -> list:
    words = _words(batch["text"]).chopped(WINDOW_BYTES)
    table = pa.table(
        {
            "language": batch["language"].take(ragged.parent_indices(words.counts)),
            "word": words.column(),
        }
    )
    counts = table.group_by(["language", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [counts[name].combine_chunks() for name in ("language", "word", "count_all")]
