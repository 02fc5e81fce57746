"""Test approximate aggregations against exact results, and models against held-out data."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from ludolake.models.forecast import online_player_forecast
from ludolake.models.genre import genre_from_tags
from ludolake.models.owners import owners_estimate_model
from ludolake.models.segments import game_segments
from ludolake.plain_sql import prepend_shared_views
from ludolake.presets import OWNER_LABELS
from ludolake.reports.dashboard import approx_active_counts, approx_player_quantiles
from tests.support import (
    assert_same_rows,
    day,
    record,
    run_sql,
    read_rows,
    write_tables,
)


@pytest.fixture(params=["large", "awkward"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def run_query(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, prepend_shared_views(statement)).to_pandas()


def write_modified_records(data_dir: str, output_dir, predicate, **overrides) -> str:
    rows = read_rows(data_dir, "game_records")
    return write_tables(
        output_dir,
        game_records=[row | overrides if predicate(row) else row for row in rows],
    )


def is_held_out(row: dict) -> bool:
    return row["appid"] is not None and row["appid"] % 5 == 0


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    seen = defaultdict(lambda: (set(), set()))
    rows = run_query(
        any_dir,
        "SELECT unnest(genres), run_date, appid, developer FROM records WHERE appid IS NOT NULL",
    )
    for genre, run_date, appid, developer in rows.itertuples(index=False):
        for week in (None, run_date - timedelta(run_date.weekday())):
            seen[genre, week][0].add(appid)
            seen[genre, week][1].update([developer] if developer else [])

    estimates = approx_active_counts(spark, any_dir).collect()
    assert len(estimates) == len(seen)
    for genre, week, *counts in estimates:
        for estimate, exact in zip(counts, map(len, seen[genre, week])):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    query = "SELECT * FROM snapshots JOIN owner_buckets ON owners = label WHERE ccu IS NOT NULL"
    rows = run_query(any_dir, query)
    groups = {
        key: group.to_numpy()
        for key, group in rows.groupby(["run_date", "owners"])["ccu"]
    }

    estimates = approx_player_quantiles(spark, any_dir).collect()
    assert len(estimates) == len(groups)
    for run_date, owners, game_count, *quantiles in estimates:
        values = groups[run_date, owners]
        assert game_count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (values < quantile).mean() <= probability + 0.005
            assert (values <= quantile).mean() >= probability - 0.005


def test_owners_model_beats_mean_baseline(spark, large_dir):
    games = owners_estimate_model(spark, large_dir).toPandas().dropna()
    held_out = games[games.held_out]
    training = games[~games.held_out]

    def rmse(predicted) -> float:
        return np.sqrt(((held_out.bucket_rank - predicted) ** 2).mean())

    assert len(held_out) >= 500
    assert rmse(held_out.predicted_rank) <= 0.75 * rmse(training.bucket_rank.mean())


def test_owners_model_scores_all_games_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    modified_dir = write_modified_records(
        awkward_dir, tmp_path, is_held_out, owners=OWNER_LABELS[7]
    )
    games_df, modified_df = (
        owners_estimate_model(spark, data_dir)
        for data_dir in (awkward_dir, modified_dir)
    )

    expected_sql = """
        SELECT appid, appid % 5 = 0 AS held_out, bucket_rank
        FROM games LEFT JOIN owner_buckets ON owners = label"""
    assert_same_rows(
        games_df.drop("predicted_rank"),
        run_sql(awkward_dir, prepend_shared_views(expected_sql)),
    )
    assert games_df.toPandas().predicted_rank.between(0, 13).all()
    assert_same_rows(games_df.drop("bucket_rank"), modified_df.drop("bucket_rank"))


def test_genres_are_predicted_from_tags(spark, large_dir):
    games = genre_from_tags(spark, large_dir).toPandas()
    held_out = games[games.held_out].dropna()

    assert len(held_out) >= 500
    assert (held_out.main_genre == held_out.predicted_genre).mean() >= 0.75


def test_genre_model_scores_all_tagged_games_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    modified_dir = write_modified_records(
        awkward_dir, tmp_path, is_held_out, genre="Unseen"
    )
    games_df, modified_df = (
        genre_from_tags(spark, data_dir) for data_dir in (awkward_dir, modified_dir)
    )

    predictions = games_df.toPandas()
    assert sorted(predictions.appid) == sorted(
        run_query(awkward_dir, "SELECT DISTINCT appid FROM game_tags").appid
    )
    assert set(predictions.predicted_genre) <= set(
        predictions.main_genre[~predictions.held_out].dropna()
    )
    assert_same_rows(games_df.drop("main_genre"), modified_df.drop("main_genre"))


def test_forecast_beats_last_value_baseline(spark, large_dir):
    forecast = online_player_forecast(spark, large_dir).toPandas().dropna()
    last_ccu = run_query(
        large_dir,
        "SELECT appid, arg_max(ccu, run_date) AS ccu FROM snapshots "
        "WHERE ccu >= 0 AND run_date <= (SELECT max(run_date) - 7 FROM runs) GROUP BY appid",
    ).set_index("appid")["ccu"]

    def log_mae(predicted) -> float:
        return (np.log1p(predicted) - np.log1p(forecast.actual_ccu)).abs().mean()

    assert len(forecast) >= 1000
    assert log_mae(forecast.forecast_ccu) <= 0.8 * log_mae(forecast.appid.map(last_ccu))


def test_forecast_covers_latest_week_without_leakage(spark, awkward_dir, tmp_path):
    modified_dir = write_modified_records(
        awkward_dir, tmp_path, lambda row: row["run_date"] > day(10), ccu=77
    )
    forecast_df, modified_df = (
        online_player_forecast(spark, data_dir)
        for data_dir in (awkward_dir, modified_dir)
    )

    expected_sql = """
        WITH days AS (SELECT * FROM snapshots WHERE ccu >= 0),
        wanted AS (
            SELECT appid, DATE '2025-03-13' + CAST(unnest(range(1, 8)) AS INTEGER) AS run_date
            FROM days WHERE days.run_date <= DATE '2025-03-13'
            GROUP BY appid HAVING count(*) >= 7)
        SELECT appid, run_date AS forecast_date, ccu AS actual_ccu
        FROM wanted LEFT JOIN days USING (appid, run_date)"""
    assert_same_rows(
        forecast_df.drop("forecast_ccu"),
        run_sql(awkward_dir, prepend_shared_views(expected_sql)),
    )
    assert forecast_df.toPandas().forecast_ccu.between(0, 1e12).all()
    assert_same_rows(forecast_df.drop("actual_ccu"), modified_df.drop("actual_ccu"))


def test_segments_are_compact_and_report_distance_to_centroid(spark, any_dir):
    features = run_query(
        any_dir,
        "SELECT appid, ccu, positive + negative, playtime, price_number FROM games",
    )
    features = features.set_index("appid").sort_index()
    log_features = np.log1p(features[(features >= 0).all(axis=1)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    games = game_segments(spark, any_dir).toPandas().set_index("appid").sort_index()

    assert list(games.index) == list(points.index)
    centroids = points.groupby(games.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(games)), centroids.index.get_indexer(games.segment)
    ]
    assert np.allclose(games.distance, assigned_distances)
    assert list(centroids.index) == list(range(8))
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.35 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("games", [1, 3])
def test_models_handle_identical_games(spark, tmp_path, games):
    fields = {
        "ccu": 3,
        "positive": 1,
        "negative": 1,
        "playtime": 0,
        "price": "7",
        "genre": "Solo",
    }
    fields |= {"owners": OWNER_LABELS[2], "tags": '{"a": 1}'}
    data_dir = write_tables(
        tmp_path, game_records=[record(n, 0, n, **fields) for n in range(1, games + 1)]
    )

    assert [
        round(row.predicted_rank)
        for row in owners_estimate_model(spark, data_dir).collect()
    ] == [2] * games
    assert [
        row.predicted_genre for row in genre_from_tags(spark, data_dir).collect()
    ] == ["Solo"] * games
    assert [row.distance for row in game_segments(spark, data_dir).collect()] == [
        0
    ] * games
