"""Skew-aware many-to-one joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ridelog.operators.screen import BroadcastBloomFilter
from ridelog.operators.skew import (
    KEY_HASH,
    estimate_hot_key_buckets,
    is_broadcastable,
    key_hash,
)
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import create_small_dataframe

_SALT_BUCKETS = "_pieces"
_SALT = "_salt"


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join facts to a lookup table with unique keys: `left`, `inner`, `left_semi` or `left_anti`.

    A small lookup table is broadcast, and a small fact table prefilters the lookup table before
    the shuffle. When both are large, hot keys are salted and only their lookup rows are
    replicated. The salt is a hash of the whole fact row, so it is deterministic across task
    retries. This prevents column pruning: select the columns you need first, but keep one that
    distinguishes rows with the same key.

    If given, `skewed_like` is sampled for hot keys instead: a cheaper table with the same keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if is_broadcastable(lookup_df):
        return join_on(fact_df, broadcast(lookup_df), keys, how, null_safe)
    if is_broadcastable(fact_df):
        return join_on(
            fact_df,
            prefilter_by_keys(lookup_df, fact_df, keys, null_safe),
            keys,
            how,
            null_safe,
        )
    hot_keys = estimate_hot_key_buckets(
        fact_df if skewed_like is None else skewed_like, keys
    )
    if not hot_keys:
        return join_on(fact_df, lookup_df, keys, how, null_safe)

    hot_keys_df = broadcast(
        create_small_dataframe(
            fact_df.sparkSession, hot_keys, f"{KEY_HASH} long, {_SALT_BUCKETS} long"
        )
    )
    hash_col = key_hash(
        [col(key).try_cast(fact_df.schema[key].dataType) for key in keys]
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn(KEY_HASH, hash_col).join(
            hot_keys_df, KEY_HASH, "left"
        )
        return joined_df.select(*df.columns, salt.alias(_SALT))

    num_buckets = coalesce(_SALT_BUCKETS, lit(1))
    salted_df = add_salt(fact_df, pmod(xxhash64(*fact_df.columns), num_buckets))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return join_on(salted_df, replicated_df, [*keys, _SALT], how, null_safe).drop(_SALT)


def flag_present(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag_col: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` for whether the key is in `lookup_df`, whose keys must be unique."""
    flags_df = lookup_df.select(key, lit(True).alias(flag_col))
    joined_df = lookup_join(fact_df, flags_df, key, skewed_like=skewed_like)
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Semi-join `df` to `keys_df` if the latter is broadcastable; otherwise return `df` unchanged.

    Use it before an aggregation that is then joined to `keys_df`, so that a small batch of
    requests does not shuffle a large table.
    """
    if not is_broadcastable(keys_df):
        return df
    return join_on(df, broadcast(keys_df.select(*keys)), keys, "left_semi", null_safe)


def materialize_if_large(keys_df: DataFrame) -> DataFrame:
    """Materialize keys derived from a large table, so broadcast checks use their actual size."""
    return keys_df if is_broadcastable(keys_df) else materialize(keys_df)


def apply_bloom_filter(fact_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter by keys from `materialize_if_large`, without a shuffle. May keep false positives."""
    if is_broadcastable(keys_df):
        return prefilter_by_keys(fact_df, keys_df, keys_df.columns)
    return BroadcastBloomFilter.of(keys_df, keys_df.columns).passing(fact_df)


def filter_by_keys(fact_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join facts to distinct keys, prefiltering so that few unmatched rows are shuffled."""
    keys_df = materialize_if_large(keys_df)
    candidates_df = (
        fact_df if is_broadcastable(keys_df) else apply_bloom_filter(fact_df, keys_df)
    )
    return lookup_join(candidates_df, keys_df, keys_df.columns, "left_semi")


def filter_by_range(df: DataFrame, reference_df: DataFrame, *columns: str) -> DataFrame:
    """Filter `df` to each column's min/max range in `reference_df`, using predicate pushdown.

    Nulls are kept if the reference column contains a null.
    """
    range_aggs = [
        struct(
            F.min(name).cast("string"),
            F.max(name).cast("string"),
            bool_or(isnull(name)),
        )
        for name in columns
    ]
    for name, (*bounds, has_null) in zip(
        columns, reference_df.agg(*range_aggs).first(), strict=True
    ):
        data_type = reference_df.schema[name].dataType
        in_range = col(name).between(*[lit(bound).cast(data_type) for bound in bounds])
        df = df.filter(in_range | isnull(name) if has_null else in_range)
    return df


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join by column name, keeping the left keys. With `null_safe`, null matches null."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a `label_col` column with each row's source name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
