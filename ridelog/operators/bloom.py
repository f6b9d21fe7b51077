"""A distributed Bloom filter, stored as a table so it can scale beyond a single machine.

It uses the same layout as `BroadcastBloomFilter` but has no size limit, so its false positive rate
is constant for any number of keys. Building takes one aggregation and probing takes one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ridelog.operators.joins import lookup_join
from ridelog.operators.screen import (
    has_key_bits,
    build_filter_words,
    word_index,
    get_word_count,
)


def build_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on `keys`, with `bits` per non-empty `word` and the size in `words`."""
    num_words = get_word_count(df.count())
    return build_filter_words(df, keys, num_words).withColumn(
        "words", lit(num_words).cast("long")
    )


def probe_filter(
    df: DataFrame, bloom_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Return distinct rows with `flag_col`, which is false only if the key is definitely absent."""
    metadata = bloom_df.select("words").first()
    indexed_df = df.withColumn(
        "word", word_index(keys, metadata.words if metadata else 1)
    )
    probed_df = lookup_join(
        indexed_df.distinct(),
        bloom_df.select("word", "bits"),
        "word",
        skewed_like=indexed_df,
    )
    return probed_df.select(*df.columns, has_key_bits(keys, "bits").alias(flag_col))
