"""Filter out non-matching rows before a join's shuffle, when neither side is small enough to broadcast.

The Bloom filter is stored as a table of at most `BLOOM_FILTER_WORDS` rows. It can return false positives, so an
exact join must follow. A saturated filter prunes fewer rows but never produces false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.operators.skew import (
    estimate_size_bytes,
    join_lookup,
    will_be_broadcast,
)
from rosterline.session import BLOOM_FILTER_WORDS, get_tuning_setting
from rosterline.workspace import stage

_HASH_COLUMN = "_sieve_hash"
_WORD_INDEX_COLUMN = "_sieve_place"
_WORD_COLUMN = "_sieve_word"
_MIGHT_CONTAIN_COLUMN = "_passes"
# Each key sets three bits in one word. The hash's high bits select the bits; the hash modulo the size selects the word.
_BITMASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {shift}) & 63))"
    for shift in (46, 52, 58)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over a set of keys, stored in `size` 64-bit words. Null is treated as a regular key."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        num_words = get_tuning_setting(df.sparkSession, BLOOM_FILTER_WORDS)
        return cls(
            _add_hash_and_word_index(df, key, num_words)
            .groupBy(_WORD_INDEX_COLUMN)
            .agg(F.expr(f"bit_or({_BITMASK_SQL}) AS {_WORD_COLUMN}")),
            num_words,
        )

    def staged(self) -> BloomFilter:
        """Return a materialised copy of the filter that can be reused without recomputation."""
        return BloomFilter(stage(self.words), self.size)

    def split(self, df: DataFrame, *keys: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows where any key might be in the filter, and the rest. Key types must match the filter's."""
        flagged = df.withColumn(_MIGHT_CONTAIN_COLUMN, F.lit(False))
        for key in keys:
            joined = _add_hash_and_word_index(flagged, key, self.size).join(
                F.broadcast(self.words), _WORD_INDEX_COLUMN, "left"
            )
            might_contain = F.expr(
                f"{_MIGHT_CONTAIN_COLUMN} OR (({_BITMASK_SQL}) & ~{_WORD_COLUMN}) <=> 0"
            )
            flagged = joined.select(
                *df.columns, might_contain.alias(_MIGHT_CONTAIN_COLUMN)
            )
        return flagged.filter(_MIGHT_CONTAIN_COLUMN).drop(
            _MIGHT_CONTAIN_COLUMN
        ), flagged.filter(f"NOT {_MIGHT_CONTAIN_COLUMN}").drop(_MIGHT_CONTAIN_COLUMN)


def bloom_semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Left semi join on `join_key`, pre-filtering the larger side with a Bloom filter built from the smaller side."""
    right = right.select(join_key)
    if (
        not will_be_broadcast(right)
        and left.schema[join_key].dataType == right.schema[join_key].dataType
    ):
        if estimate_size_bytes(left) < estimate_size_bytes(right):
            right, _ = BloomFilter.of(left, join_key).split(right, join_key)
        else:
            left, _ = BloomFilter.of(right, join_key).split(left, join_key)
    return join_lookup(left, right.distinct(), join_key, "left_semi")


def _add_hash_and_word_index(
    df: DataFrame, key: Column | str, num_words: int
) -> DataFrame:
    return df.withColumn(_HASH_COLUMN, F.xxhash64(key)).withColumn(
        _WORD_INDEX_COLUMN, F.pmod(_HASH_COLUMN, F.lit(num_words))
    )
