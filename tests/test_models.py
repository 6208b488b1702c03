"""Evaluate the models on held-out flights."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from skyledger.models import flight_outcomes, peer_groups, volume_forecast
from skyledger.queries import analytics
from skyledger.queries.common import OPERATED
from skyledger.queries.streams import FLIGHTS_UPSERT_SQL
from tests.builders import bronze_rows, flight, values
from tests.comparison import run_sql

CUTOFF_DATE = date(2025, 2, 1)


@pytest.fixture(scope="module")
def operated(large_data) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split operated flights into training (before `analytics.CUTOFF`) and held-out sets."""
    sql = f"""
    SELECT flightdate, arrdelay, distance, actualelapsedtime FROM ({FLIGHTS_UPSERT_SQL})
    WHERE {OPERATED}
    """
    flights = run_sql(sql, large_data).to_pandas()
    is_training = flights.flightdate < analytics.CUTOFF
    return flights[is_training], flights[~is_training]


def test_late_arrival_model_outperforms_base_rate(spark, large_data, operated):
    def log_loss(probability) -> float:
        return -np.log(np.where(scored.late, probability, 1 - probability)).mean()

    training, held_out = (flights.arrdelay.dropna() > 15 for flights in operated)
    scored = analytics.late_arrival_model(spark, large_data).toArrow().to_pandas()
    num_late = held_out.sum()
    num_on_time = (~held_out).sum()
    assert (len(scored), scored.late.sum()) == (num_late + num_on_time, num_late)

    mann_whitney_u = (
        scored.probability.rank()[scored.late].sum() - num_late * (num_late + 1) / 2
    )
    assert mann_whitney_u / (num_late * num_on_time) >= 0.58
    assert log_loss(scored.probability) < log_loss(training.mean())


def test_block_time_model_outperforms_distance_baseline(spark, large_data, operated):
    training, held_out = (
        flights[flights.actualelapsedtime > 0] for flights in operated
    )
    coeffs = np.polyfit(training.distance, training.actualelapsedtime, 1)
    baseline_mae = np.abs(
        np.polyval(coeffs, held_out.distance) - held_out.actualelapsedtime
    ).mean()

    scored = analytics.block_time_model(spark, large_data).toArrow().to_pandas()
    assert len(scored) == len(held_out)
    assert (
        np.abs(scored.predicted_minutes - scored.actualelapsedtime).mean()
        < baseline_mae
    )


@pytest.mark.parametrize(
    ("predict", "column", "ceiling"),
    [
        (flight_outcomes.predict_late_arrivals, "probability", 1),
        (flight_outcomes.predict_block_times, "predicted_minutes", np.inf),
    ],
)
def test_predictions_handle_unseen_inputs_without_target_leakage(
    spark, tmp_path, predict, column, ceiling
):
    unseen = flight(
        "2025-02-01", reporting_airline="Z9", origin="ZZZ", crsdeptime=None, year=None
    )
    relabeled = unseen | {
        "flight_number": 2,
        "arrdelay": 300.0,
        "actualelapsedtime": 400.0,
    }
    assert predict(bronze_rows(spark, [unseen]), CUTOFF_DATE, str(tmp_path)).isEmpty()

    scored = predict(
        bronze_rows(spark, [flight(), unseen, relabeled]), CUTOFF_DATE, str(tmp_path)
    )
    first, second = values(scored, column)
    assert 0 < first == second < ceiling
    metrics = spark.read.parquet(str(tmp_path / "quality"))
    assert values(metrics, "flights", "solver_steps") == [(2, 0)]


def test_fit_raises_on_non_convergence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(flight_outcomes, "_STEPS_THAT_MEAN_FAILURE", 1)
    flights = bronze_rows(spark, [flight(), flight(origin="CCC", arrdelay=60.0)])
    with pytest.raises(RuntimeError, match="not converged"):
        flight_outcomes.predict_late_arrivals(flights, CUTOFF_DATE, str(tmp_path))


def test_airports_are_assigned_to_nearest_centroid(spark, small_data):
    airports = analytics.airport_peer_groups(spark, small_data).toArrow().to_pandas()
    features = np.c_[
        np.log(airports.departures), airports.delayed_share, airports.avg_taxi_out
    ]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(airports.peer_group) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled[airports.peer_group == group].mean(axis=0) for group in range(4)]
    )
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == airports.peer_group).all()


def test_each_distinct_feature_vector_gets_own_cluster_when_fewer_than_k(spark):
    flights = [flight(origin="A"), flight(origin="B"), flight(origin="C", taxiout=30.0)]
    flights.append(flight(origin="D", taxiout=None))
    groups = peer_groups.airport_peer_groups(bronze_rows(spark, flights))
    assert values(groups, "airport", "peer_group") == [("A", 0), ("B", 0), ("C", 1)]


def test_forecast_captures_seasonality_and_flags_partial_month(spark):
    monthly_counts = {
        f"{y}-{m:02d}": 100 if m == 2 else 80
        for y in (2023, 2024)
        for m in range(1, 13)
    }
    monthly_counts |= {"2024-03": 10, "2025-01": 80, "2025-02": 65}
    flights = [
        flight(f"{month}-01")
        for month, count in monthly_counts.items()
        for _ in range(count)
    ]
    clean = bronze_rows(spark, [*flights, flight(year=None)])
    forecast = volume_forecast.forecast_departures(clean, "2025-01", horizon=3)
    assert values(
        forecast, "month", "forecast_flights", "actual_flights", "shortfall"
    ) == [
        (1, pytest.approx(80), 80, False),
        (2, pytest.approx(100), 65, True),
        (3, pytest.approx(80), None, None),
    ]


def test_shortfall_distinguishes_truncated_from_complete_months(spark, large_data):
    truncation_sql = f"""
    SELECT month, count(*) FILTER (dayofmonth > 25) < 0.02 * count(*) AS cut_off
    FROM ({analytics.LATEST_CLEAN_SQL}) WHERE year = {analytics.CUTOFF.year} GROUP BY month
    """
    forecast = (
        analytics.seasonal_volume_forecast(spark, large_data)
        .dropna()
        .toArrow()
        .to_pandas()
    )
    shortfall_rates = forecast.groupby("month", as_index=False).shortfall.mean()
    months = shortfall_rates.merge(run_sql(truncation_sql, large_data).to_pandas())
    assert months[months.cut_off].shortfall.min() == 1
    assert months[~months.cut_off].shortfall.max() < 0.05


def test_forecast_outperforms_trailing_mean(spark, large_data):
    cutoff = analytics.CUTOFF
    sql = f"""
    SELECT reporting_airline, origin, count(*) / max(months) AS trailing_mean
    FROM (
      SELECT *, count(DISTINCT month) OVER () AS months FROM ({analytics.LATEST_CLEAN_SQL})
      WHERE ({cutoff.year} - year) * 12 + {cutoff.month} - month BETWEEN 1 AND 6)
    GROUP BY ALL
    """
    forecast = analytics.seasonal_volume_forecast(
        spark, large_data, horizon=4
    ).toArrow()
    joined = forecast.to_pandas().merge(run_sql(sql, large_data).to_pandas()).dropna()
    errors = (
        joined[["forecast_flights", "trailing_mean"]]
        .sub(joined.actual_flights, axis=0)
        .abs()
    )
    assert errors.forecast_flights.mean() < errors.trailing_mean.mean()
