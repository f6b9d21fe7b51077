"""Test that the models outperform their baselines on held-out sessions without data leakage."""

import logging
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from ridelog import open_tables
from ridelog.learning.demand import forecast_class_demand
from ridelog.learning.laps import predict_laps
from ridelog.learning.ratings import compute_ratings
from ridelog.learning.returns import predict_rider_return
from ridelog.learning.segments import rider_segments
from ridelog.learning.suggestions import recommend_bikes
from tests.support.tables import read_tables, collect_rows, sql_rows, write_tables

CUTOFF = datetime(2021, 3, 1)
KNOWN_SESSIONS = (
    "sessions SEMI JOIN riders USING (rider_id) SEMI JOIN bikes USING (bike_id)"
)


@pytest.fixture
def logged(caplog):
    """Return a function that gets the most recently logged model metrics."""
    caplog.set_level(logging.INFO, "ridelog.learning")
    return lambda: caplog.records[-1].args[1]


def copy_with_altered_future_sessions(data_dir, output_dir, cutoff):
    """Copy the tables, downsampling sessions on or after the cutoff and overwriting their laps."""
    tables = read_tables(data_dir)
    train_rows = [row for row in tables["sessions"] if row[0] < cutoff]
    holdout_rows = [(*row[:3], 500) for row in tables["sessions"] if row[0] >= cutoff]
    return write_tables(
        output_dir, **tables | {"sessions": train_rows + holdout_rows[::5]}
    )


def assert_ratings_are_exact(spark, data_dir):
    query = f"SELECT rider_id, bike_id, laps FROM {KNOWN_SESSIONS} WHERE laps >= 10"
    sessions = sql_rows(data_dir, query)
    pairs = [(("rider", str(rider)), ("bike", bike)) for rider, bike, _ in sessions]
    counts = Counter(entity for pair in pairs for entity in pair)
    design = np.array(
        [[entity in pair for entity in counts] for pair in pairs], dtype=float
    )
    laps = np.array([row[2] for row in sessions], dtype=float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(counts)), design.T @ (laps - laps.mean())
    )
    ratings_df = compute_ratings(open_tables(spark, data_dir))
    actual = {row[:2]: row[2:] for row in collect_rows(ratings_df)}
    assert {entity: count for entity, (count, _) in actual.items()} == counts
    ratings = [actual[entity][1] for entity in counts]
    assert ratings == pytest.approx(laps.mean() + effects, abs=1e-6, rel=1e-12)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_ratings_match_ridge_regression(spark, request, folder):
    assert_ratings_are_exact(spark, request.getfixturevalue(folder))


def test_ratings_when_bikes_are_too_large_to_broadcast(spark, tmp_path, as_if_large):
    data_dir = write_tables(
        tmp_path,
        riders=[(10, "First Rider", None), (11, "Second Rider", None)],
        bikes=[("a", date(2020, 1, 1)), ("b", date(2020, 1, 1))],
        sessions=[(CUTOFF, 10, "a", 10), (CUTOFF, 10, "b", 30), (CUTOFF, 11, "b", 45)],
    )
    assert_ratings_are_exact(spark, data_dir)


def test_segments_form_compact_clusters(spark, small_dir):
    rows = sorted(collect_rows(rider_segments(spark, small_dir)))
    features_query = """
        SELECT rider_id, count(*), avg(laps), DATE '2021-09-01' - max(session_date)::DATE
        FROM sessions SEMI JOIN riders USING (rider_id)
        WHERE session_date > TIMESTAMP '2017-09-01' AND laps >= 10 GROUP BY 1 ORDER BY 1
    """
    table = np.array(rows)
    assert table[:, :4] == pytest.approx(np.array(sql_rows(small_dir, features_query)))
    points = np.column_stack([np.log(table[:, 1]), table[:, 2:4]])
    points, segments = (points - points.mean(0)) / points.std(0), table[:, 4].astype(
        int
    )
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == n].mean(0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_lap_predictions(spark, small_dir, tmp_path, logged):
    rows = collect_rows(predict_laps(spark, small_dir))
    sessions = read_tables(small_dir)["sessions"]
    assert {row[:4] for row in rows} == {
        s for s in sessions if s[0] >= CUTOFF or s[3] is None
    }
    assert all(10 <= row[4] < np.inf for row in rows)
    median = np.median([s[3] for s in sessions if s[0] < CUTOFF and (s[3] or 0) >= 10])
    laps, predicted = np.array([row[3:] for row in rows if (row[3] or 0) >= 10]).T
    mae = np.abs(laps - predicted).mean()
    baseline = np.abs(laps - median).mean()
    assert mae <= 0.75 * baseline
    assert (logged()["mean_error"], logged()["baseline_error"]) == pytest.approx(
        (mae, baseline)
    )

    original = {row[:3]: row[4] for row in rows}
    rerun = collect_rows(
        predict_laps(
            spark, copy_with_altered_future_sessions(small_dir, tmp_path, CUTOFF)
        )
    )
    assert [row[4] for row in rerun] == pytest.approx(
        [original[row[:3]] for row in rerun]
    )


def test_rider_return_probabilities(spark, small_dir, tmp_path, logged):
    rows = sorted(collect_rows(predict_rider_return(spark, small_dir)))
    labels_query = """
        SELECT rider_id, count(*) FILTER (session_date < '2021-03-01') AS past,
               bool_or(session_date >= '2021-03-01' AND session_date < '2021-09-01')
        FROM sessions SEMI JOIN riders USING (rider_id) GROUP BY 1 HAVING past > 0 ORDER BY 1
    """
    assert [row[:3] for row in rows] == sql_rows(small_dir, labels_query)
    assert all(0 <= row[3] <= 1 for row in rows)
    pos, neg = (
        np.array([row[3] for row in rows if row[2] is label]) for label in (True, False)
    )
    auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
    assert auc >= 0.8
    assert logged()["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    rerun = collect_rows(
        predict_rider_return(
            spark, copy_with_altered_future_sessions(small_dir, tmp_path, CUTOFF)
        )
    )
    assert [row[3] for row in sorted(rerun)] == pytest.approx([row[3] for row in rows])


def suggestions_and_history(spark, data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    suggested = defaultdict(list)
    for ts, rider, bike, _ in sql_rows(data_dir, f"FROM {KNOWN_SESSIONS}"):
        (history if ts < CUTOFF else holdout)[rider].add(bike)
    for rider, rank, bike in sorted(collect_rows(recommend_bikes(spark, data_dir))):
        suggested[rider].append(bike)
        assert rank == len(suggested[rider])
    all_bikes = {bike for bike, _ in sql_rows(data_dir, "FROM bikes")}
    assert suggested.keys() <= history.keys()
    for rider, bikes in history.items():
        assert set(suggested[rider]) <= all_bikes - bikes
        assert (
            len(set(suggested[rider]))
            == len(suggested[rider])
            == min(5, len(all_bikes - bikes))
        )
    return suggested, history, holdout


def test_bike_recommendations(spark, small_dir, tmp_path, logged):
    suggested, history, holdout = suggestions_and_history(spark, small_dir)
    rider_counts = Counter(bike for bikes in history.values() for bike in bikes)
    ranked = sorted(rider_counts, key=lambda bike: (-rider_counts[bike], bike))
    popular = {
        rider: [b for b in ranked if b not in bikes][:5]
        for rider, bikes in history.items()
    }
    eval_riders = [rider for rider in history if holdout[rider] - history[rider]]
    hit_rate, baseline = (
        np.mean(
            [
                bool(holdout[rider] & set(recommendations[rider]))
                for rider in eval_riders
            ]
        )
        for recommendations in (suggested, popular)
    )
    assert hit_rate >= 1.5 * baseline
    assert logged()["hit_rate"] == pytest.approx(hit_rate)
    assert logged()["baseline_hit_rate"] == pytest.approx(baseline)
    altered_dir = copy_with_altered_future_sessions(small_dir, tmp_path, CUTOFF)
    assert suggestions_and_history(spark, altered_dir)[0] == suggested


def test_recommends_fewer_bikes_only_when_candidates_are_exhausted(spark, odd_dir):
    suggested, _, _ = suggestions_and_history(spark, odd_dir)
    assert min(map(len, suggested.values())) < 5


def test_demand_forecast(spark, small_dir, tmp_path, logged):
    rows = sorted(collect_rows(forecast_class_demand(spark, small_dir)))
    query = (
        "SELECT class_id, session_date::DATE FROM sessions JOIN riders USING (rider_id)"
    )
    sessions = sql_rows(small_dir, query)
    demand = Counter(sessions)
    recent_demand = Counter(
        c for c, day in sessions if date(2021, 7, 7) <= day <= date(2021, 8, 3)
    )
    classes = sql_rows(small_dir, "SELECT class_id FROM classes")
    class_days = sorted(
        (c, date(2021, 8, day)) for (c,) in classes for day in range(4, 32)
    )
    assert [row[:3] for row in rows] == [(*key, demand[key]) for key in class_days]
    error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    baseline = sum(abs(actual - recent_demand[c] / 28) for c, _, actual, _ in rows)
    assert error <= 0.95 * baseline
    assert (logged()["total_error"], logged()["baseline_error"]) == pytest.approx(
        (error, baseline)
    )

    altered_dir = copy_with_altered_future_sessions(
        small_dir, tmp_path, datetime(2021, 8, 4)
    )
    rerun = sorted(collect_rows(forecast_class_demand(spark, altered_dir)))
    assert [row[3] for row in rerun] == [row[3] for row in rows]


@pytest.mark.parametrize(
    "job", [rider_segments, predict_laps, predict_rider_return, forecast_class_demand]
)
def test_predictions_are_finite_for_edge_case_rows(spark, odd_dir, job):
    predictions = [row[-1] for row in collect_rows(job(spark, odd_dir))]
    assert predictions and all(0 <= prediction < np.inf for prediction in predictions)
