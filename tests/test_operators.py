"""Test the generic operators against brute-force results and under heavy data skew."""

from random import Random

import hypothesis
import pytest
from hypothesis import HealthCheck, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    when,
)

from ridelog.operators.bloom import build_filter, probe_filter
from ridelog.operators.bundles import allocate_bundles
from ridelog.operators.components import connected_components
from ridelog.operators.edits import delete_by_key, update_by_key
from ridelog.operators.first_come import grant_leases
from ridelog.operators.intervals import aggregate_active_intervals, sessionize
from ridelog.operators.joins import lookup_join
from ridelog.operators.ordered import (
    OrderedGroups,
    assign_identity,
    running_max,
    lowest,
    total,
)
from ridelog.operators.screen import BroadcastBloomFilter
from ridelog.settings import BLOCK_ROWS
from ridelog.sources.tables import create_small_dataframe
from tests.support.tables import assert_same_rows, collect_rows, settings

few_examples = hypothesis.settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third null and the rest unique."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(30_000).withColumn("key", key)


def get_largest_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_rows(df.groupBy(spark_partition_id()).agg(count("mark")))
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, as_if_large, how):
    dim_df = spark.range(1, 20_000, 2).select(
        col("id").cast("int").alias("key"), lit("x")
    )
    assert_same_rows(
        lookup_join(skewed, dim_df, "key", how),
        collect_rows(skewed.join(dim_df, "key", how)),
    )


@pytest.mark.parametrize(("how", "keys"), [("inner", [4, 4]), ("left_anti", [5, None])])
def test_lookup_join_with_small_fact_table_and_large_dimension(spark, how, keys):
    facts_df = create_small_dataframe(spark, [(4,), (4,), (5,), (None,)], "id long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = lookup_join(facts_df, spark.range(0, 20_000, 2), "id", how)
        assert_same_rows(joined_df, [(key,) for key in keys])


def test_hot_keys_are_spread_across_partitions(spark, skewed, as_if_large, uncoalesced):
    dim_df = spark.range(30_000).select(col("id").alias("key"), lit(1).alias("found"))
    joined_df = lookup_join(skewed, dim_df, "key").withColumn(
        "mark", coalesce("found", "id")
    )
    totals_df = OrderedGroups.of(skewed, ["key"], "id").through(mark=total("id")).rows()
    for df in (
        joined_df,
        totals_df,
        assign_identity(skewed, "id", "mark", first_id=10),
    ):
        assert get_largest_partition_fraction(df) < 0.12


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 1, 1, 2]),
            st.integers(-9, 9),
            st.none() | st.integers(0, 9),
        ),
        min_size=20,
    )
)
def test_running_aggregates_match_brute_force(spark, as_if_large, rows):
    df = create_small_dataframe(spark, rows, "k int, at long, v long")
    groups = OrderedGroups.of(df, ["k"], "at", ties=True)
    result = (
        groups.before(high=running_max("v"))
        .through(sum=total("v"))
        .after(low=lowest("v"))
    )

    def agg_if(agg_func, key, in_frame):
        values = [v for k, ts, v in rows if k == key and in_frame(ts) and v is not None]
        return agg_func(values) if values else None

    expected = [
        (
            k,
            ts,
            v,
            agg_if(max, k, ts.__gt__),
            agg_if(sum, k, ts.__ge__),
            agg_if(min, k, ts.__lt__),
        )
        for k, ts, v in rows
    ]
    assert_same_rows(result.rows(), expected)


def test_assign_identity_numbers_only_matching_rows(spark):
    numbered_df = assign_identity(
        spark.range(5000), "id", "new", 2**40, where=col("id") % 2 == 1
    )
    assert_same_rows(
        numbered_df, [(n, 2**40 + n // 2 if n % 2 else None) for n in range(5000)]
    )


def test_group_can_be_split_across_thousands_of_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        numbered_df = assign_identity(
            spark.range(50_000, numPartitions=2), "id", "new", first_id=0
        )
        assert numbered_df.agg(count_if(col("id") == col("new"))).first()[0] == 50_000


def test_sessionize_splits_only_when_gap_is_exceeded(spark, as_if_large):
    spans = [(0, 20), (2, 3), (2, 2), (25, 25), (31, 31), (31, 40), (45, 45), (51, 51)]
    df = create_small_dataframe(spark, spans, "start long, end long").withColumn(
        "key", lit("a")
    )
    runs = sessionize(df, ["key"], "start", "end", gap=5, tiebreak="end")
    expected = [(*span, run) for span, run in zip(spans, [0, 0, 0, 0, 31, 31, 31, 51])]
    assert_same_rows(runs.rows().select("start", "end", "run"), expected)
    run_ends_df = runs.aggregate("run", F.max("end"))
    assert_same_rows(run_ends_df, [("a", 0, 25), ("a", 31, 45), ("a", 51, 51)])


def test_update_can_set_null_and_delete_preserves_unmatched_keys(spark):
    df = create_small_dataframe(
        spark, [(1, 5), (2, 6), (None, 7)], "key int, value int"
    )
    updates_df = create_small_dataframe(
        spark, [(1, None), (9, 9)], "key int, value int"
    )
    assert_same_rows(
        update_by_key(df, updates_df, ["key"]), [(1, None), (2, 6), (None, 7)]
    )
    assert_same_rows(delete_by_key(df, updates_df.select("key")), [(2, 6), (None, 7)])


def test_grant_leases_resolves_long_chain_of_overlapping_requests(spark):
    rng = Random(3)
    requests = [
        (n % 3 // 2, 2 * n, 2 * n + rng.randrange(1, 14, 2)) for n in range(300)
    ]
    lease_ends, expected = {}, []
    for key, start, end in requests:
        if start > lease_ends.get(key, -1):
            lease_ends[key] = end
            expected.append((start,))
    requests_df = create_small_dataframe(
        spark, requests, "key int, start long, end long"
    )
    assert_same_rows(grant_leases(requests_df, ["key"], "start", "end"), expected)


@pytest.mark.parametrize("block_claims", ["10000", "40"])
def test_allocate_bundles_matches_sequential_allocation(spark, block_claims):
    rng = Random(5)
    bundles = {n: {n, n + 1} for n in range(100)}
    bundles[100] = set(range(1000, 1200))
    bundles |= {n: set(rng.sample(range(1190, 1260), 3)) for n in range(101, 160)}
    allocated_keys, expected = set(), []
    for bundle, keys in bundles.items():
        if not allocated_keys & keys:
            allocated_keys |= keys
            expected.append((bundle,))
    claims = [(bundle, key) for bundle, keys in bundles.items() for key in keys]
    claims_df = create_small_dataframe(spark, claims, "bundle long, key long")
    with settings(spark, {BLOCK_ROWS: block_claims}):
        assert_same_rows(allocate_bundles(claims_df), expected)


def test_broadcast_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = create_small_dataframe(spark, zip([None, *range(0, 5000, 5)]), "key int")
    probe_df = create_small_dataframe(spark, zip([None, *range(5000)]), "key long")
    bloom = BroadcastBloomFilter.of(keys_df, ["key"])
    candidates = bloom.passing(probe_df).collect()
    rejected = bloom.stopped(probe_df).collect()
    assert set(keys_df.collect()) <= set(candidates)
    assert len(candidates) < 1050 and len(candidates + rejected) == 5001


def test_connected_components_of_chain_star_and_pairs(spark):
    groups = [
        range(500),
        range(1000, 1200),
        *[range(n, n + 2) for n in range(2000, 2100, 2)],
    ]
    edges = [(n, n + 1) for n in range(499)]
    edges += [(group[-1], node) for group in groups[1:] for node in group]
    components = {}
    for node, label in connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect():
        components.setdefault(label, set()).add(node)
    assert sorted(map(sorted, components.values())) == [list(group) for group in groups]


def test_active_interval_aggregates_match_brute_force(spark):
    rng = Random(7)
    events = [(rng.choice("aaab"), 2 * n + 1) for n in range(300)]
    intervals = [
        (rng.choice("aabc"), *sorted(rng.sample(range(-10, 620, 2), 2)), n, n)
        for n in range(60)
    ]
    expected = []
    for key, ts in events:
        values = [
            v for k, start, end, v, _ in intervals if k == key and start < ts < end
        ]
        if values:
            expected.append((ts, sum(values), min(values)))
    result_df = aggregate_active_intervals(
        create_small_dataframe(spark, events, "key string, moment long"),
        create_small_dataframe(
            spark, intervals, "key string, start long, end long, total long, least long"
        ),
        "key",
        {"total": F.sum, "least": F.min},
    )
    assert_same_rows(result_df, expected)


def test_active_intervals_match_on_any_key(spark, as_if_large):
    rng = Random(11)
    key_pairs = [
        ("a", None),
        ("b", None),
        ("c", None),
        (None, "x"),
        (None, "y"),
        (None, None),
    ]
    events = [(*rng.choice(key_pairs), 2 * n + 1) for n in range(200)]
    intervals = [("a", "x", -2, 500, 3, 3, 3), ("a", "x", 90, 40, 99, 99, 99)]
    for _ in range(80):
        keys = rng.choice(["a", "b", None]), rng.choice(["x", "y", None])
        bounds, value = sorted(rng.sample(range(-20, 440, 20), 2)), rng.randrange(-9, 9)
        intervals.append((*keys, *bounds, value, value, value))
    expected = []
    for *event_keys, ts in events:
        values = [
            value
            for *keys, start, end, value, _, _ in intervals
            if start < ts < end and set(event_keys) & set(keys) - {None}
        ]
        if values:
            expected.append((ts, sum(values), min(values), max(values)))
    key_schema = "one string, other string"
    result_df = aggregate_active_intervals(
        create_small_dataframe(spark, events, f"{key_schema}, moment long"),
        create_small_dataframe(
            spark,
            intervals,
            f"{key_schema}, start long, end long, n int, low int, high int",
        ),
        ["one", "other"],
        {"n": F.sum, "low": F.min, "high": F.max},
    )
    assert_same_rows(result_df, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_filter(spark.range(20_000), ["id"])
    results = collect_rows(probe_filter(spark.range(60_000), bloom, ["id"], "maybe"))
    assert all(might_contain for key, might_contain in results if key < 20_000)
    assert (
        sum(might_contain for key, might_contain in results if key >= 20_000)
        < 0.01 * 40_000
    )
