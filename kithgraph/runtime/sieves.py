"""Bloom filters that prune non-matching rows before a shuffle when the join keys are too many to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kithgraph.runtime.frames import aggregate

_KEYS_PER_WORD = 3
# Caps the filter at 8 MB, including word indexes. Beyond that, more keys only raise the false positive rate.
_MAX_WORDS = 1 << 19


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a broadcast table of 64-bit words. It allows false positives but no false negatives."""

    words: DataFrame
    size: int
    types: tuple[str, ...]

    @classmethod
    def of(cls, keys: DataFrame, rows: int) -> "Sieve":
        """Build a filter with each row of ``keys`` as one key. ``rows`` is the estimated row count."""
        num_words = min(rows // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index, bit_mask = _bloom_position_sql(keys.columns, num_words)
        words_df = aggregate(
            keys.selectExpr(f"{word_index} AS _word", f"{bit_mask} AS _bits"),
            ["_word"],
            _bits="bit_or(_bits)",
        )
        return cls(
            broadcast(words_df), num_words, tuple(dtype for _, dtype in keys.dtypes)
        )

    def mark(self, rows: DataFrame, **keys: Sequence[str]) -> DataFrame:
        """Add a membership flag for each named key, given as SQL expressions. False means definitely absent."""
        for name, key_exprs in keys.items():
            word_index, bit_mask = _bloom_position_sql(
                [
                    f"try_cast({sql} AS {dtype})"
                    for sql, dtype in zip(key_exprs, self.types)
                ],
                self.size,
            )
            joined_df = rows.selectExpr("*", f"{word_index} AS _word").join(
                self.words, "_word", "left"
            )
            rows = joined_df.selectExpr(
                *rows.columns, f"(coalesce(~_bits, -1L) & {bit_mask}) = 0L AS {name}"
            )
        return rows


def _bloom_position_sql(key_exprs: Sequence[str], num_words: int) -> tuple[str, str]:
    """Build the SQL for a key's word index and for the mask of its two bits within that word."""
    hash_expr = f"xxhash64({', '.join(key_exprs)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (48, 54)
    )
    return f"pmod({hash_expr}, {num_words})", f"({' | '.join(bit_exprs)})"
