"""Identify rows that definitely have no match in another table, without shuffling them.

Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key sets all its bits in one
64-bit word. At 16 bits per key, the false positive rate is about 1 in 250.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_BITS_PER_KEY = 16
_BITS_SET = 6
_MAX_BROADCAST_WORDS = 1 << 22


def get_word_count(num_keys: int) -> int:
    """Return the number of 64-bit words needed for a filter of `num_keys` keys."""
    return max(1, math.ceil(num_keys * _BITS_PER_KEY / 64))


def word_index(keys: Sequence[Column | str], num_words: int) -> Column:
    """Return the index of the word that a key hashes to."""
    return pmod(xxhash64(lit("word"), *keys), lit(num_words))


def build_filter_words(df: DataFrame, keys: Sequence[str], num_words: int) -> DataFrame:
    """Build a Bloom filter of the keys in `df`, with one (`word`, `bits`) row per used word."""
    return df.groupBy(word_index(keys, num_words).alias("word")).agg(
        bit_or(_bit_mask(keys)).alias("bits")
    )


def has_key_bits(keys: Sequence[Column | str], bits_col: str) -> Column:
    """Check whether all of a key's bits are set in `bits_col`, which is null for an unused word."""
    return _bit_mask(keys).bitwiseAND(bitwise_not(coalesce(bits_col, lit(0)))) == 0


def _bit_mask(keys: Sequence[Column | str]) -> Column:
    hash_col = xxhash64(lit("bits"), *keys)
    positions = [
        shiftright(hash_col, 6 * n).bitwiseAND(63).cast("int") for n in range(_BITS_SET)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BroadcastBloomFilter:
    """A broadcast Bloom filter over a set of keys. It has no false negatives.

    Its size is capped at four million words. Beyond 16 million keys, the false positive rate rises.
    """

    _types: dict[str, str]
    _words: int
    _bits: DataFrame

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> BroadcastBloomFilter:
        """Build a filter from a table's keys. The table is read twice."""
        num_words = min(_MAX_BROADCAST_WORDS, get_word_count(table.count()))
        bits_df = build_filter_words(table, keys, num_words).toDF(
            "_screen_word", "_screen_bits"
        )
        return cls(dict(table.select(*keys).dtypes), num_words, broadcast(bits_df))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._select(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._select(df, False)

    def _select(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        keys = [col(key).try_cast(data_type) for key, data_type in self._types.items()]
        joined_df = df.join(
            self._bits, word_index(keys, self._words) == col("_screen_word"), "left"
        )
        filtered_df = joined_df.filter(
            has_key_bits(keys, "_screen_bits") == lit(keep_matches)
        )
        return filtered_df.drop("_screen_word", "_screen_bits")
