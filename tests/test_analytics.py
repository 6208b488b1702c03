"""Test graph, journey and approximate analytics against brute-force reference results."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from skyledger.operators import journeys, networks, sketches
from skyledger.queries import analytics
from skyledger.queries.common import (
    HAS_KEY,
    KEY_COLUMNS,
    LOAD_MONTH,
    OPERATED,
    read_clean,
)
from skyledger.queries.silver import SILVER_CLEAN_SQL
from tests.builders import (
    bronze_rows,
    cancelled_flight,
    create_data_dir,
    flight,
    values,
)
from tests.comparison import assert_same_rows, run_sql


def make_route_flights(routes: str, day: str = "2025-01-15") -> list[dict]:
    """Build one flight per space-separated route, where "AB" means origin A, destination B."""
    return [flight(day, origin=origin, dest=dest) for origin, dest in routes.split()]


def solve_pagerank(weights: Counter) -> dict[str, float]:
    """Solve the PageRank linear system, weighted by flight count per (origin, dest)."""
    airports = sorted({airport for route in weights for airport in route})
    transitions = np.array(
        [[weights[origin, dest] for dest in airports] for origin in airports], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    size = len(airports)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )
    return dict(zip(airports, scores, strict=True))


@pytest.mark.parametrize(
    "routes_per_block", [100, 4], ids=["one block", "several blocks"]
)
def test_hub_rank_matches_exact_pagerank(spark, routes_per_block):
    routes_by_month = {1: "AB AC AC AC AD AD BA BC BD BD BD EA EB", 2: "AB BA BC CB"}
    flights = make_route_flights(routes_by_month[1]) + make_route_flights(
        routes_by_month[2], "2025-02-01"
    )
    flights += [cancelled_flight(), flight(diverted=1.0), flight(year=None)]
    ranks = networks.hub_rank(bronze_rows(spark, flights), routes_per_block).collect()

    assert {row.month for row in ranks} == set(routes_by_month) and len(ranks) == 8
    for month, routes in routes_by_month.items():
        month_ranks = [row for row in ranks if row.month == month]
        expected = solve_pagerank(Counter(map(tuple, routes.split())))
        assert {row.airport: row.score for row in month_ranks} == pytest.approx(
            expected, 1e-10
        )
        departures = Counter(route[0] for route in routes.split())
        assert all(row.departures == departures[row.airport] for row in month_ranks)


@pytest.mark.parametrize(
    "routes_per_block", [100, 4], ids=["one block", "several blocks"]
)
def test_min_legs_finds_shortest_paths_of_any_length(spark, tmp_path, routes_per_block):
    flights = make_route_flights(
        "AB AB BC CD DE EF FG GA BD GH XY"
    ) + make_route_flights("AB BA BC", "2024-01-01")
    expected = run_sql(
        analytics.AIRLINE_MIN_LEGS_SQL, create_data_dir(tmp_path, flights_raw=flights)
    )
    assert max(expected["legs"].to_pylist()) == 6
    assert_same_rows(
        networks.min_legs(bronze_rows(spark, flights), routes_per_block), expected
    )


def test_hub_rank_matches_exact_pagerank_on_medium_data(spark, medium_data):
    sql = f"""
    SELECT year, month, origin, dest, count(*) FROM ({SILVER_CLEAN_SQL})
    WHERE {OPERATED} AND year IS NOT NULL GROUP BY ALL
    """
    weights = defaultdict(Counter)
    routes = run_sql(sql, medium_data).to_pylist()
    for year, month, origin, dest, flight_count in map(dict.values, routes):
        weights[year, month][origin, dest] = flight_count
    expected = {
        (*m, airport): score
        for m in weights
        for airport, score in solve_pagerank(weights[m]).items()
    }
    ranks = analytics.airport_hub_rank(spark, medium_data).collect()
    assert {row[:3]: row.score for row in ranks} == pytest.approx(expected, 1e-10)


def test_min_legs_matches_sql_with_multiple_blocks(spark, small_data):
    actual = networks.min_legs(read_clean(spark, small_data), routes_per_block=40)
    assert_same_rows(actual, run_sql(analytics.AIRLINE_MIN_LEGS_SQL, small_data))


@pytest.mark.parametrize(
    "max_legs", [1_000, 7, 1], ids=["whole", "in_blocks", "one_by_one"]
)
def test_splitting_long_rotation_preserves_delay_chains(spark, tmp_path, max_legs):
    rng, flights, minute = Random(3), [], 0
    for number in range(400):
        minute += rng.random() < 0.25
        origin, dest = ("AB", "BA")[(number + (rng.random() < 0.05)) % 2]
        delays = {
            "arrdelay": rng.choice([20.0] * 8 + [0.0, None]),
            "lateaircraftdelay": rng.choice([5.0, 9.0] * 4 + [0.0, None]),
        }
        leg = {
            "flight_number": number,
            "crsdeptime": minute,
            "origin": origin,
            "dest": dest,
        }
        flights.append(flight(**leg, **delays))
    data_dir = create_data_dir(tmp_path, flights_raw=flights)
    expected = run_sql(analytics.DELAY_PROPAGATION_CHAINS_SQL, data_dir)
    assert expected.num_rows > 50
    assert_same_rows(
        journeys.trace_delay_chains(bronze_rows(spark, flights), max_legs), expected
    )


def test_connection_requires_45_minutes_and_can_arrive_before_nonstop(spark):
    def make_leg(
        route: str, departure_time: int, elapsed_minutes: float, delay: float = 0.0
    ) -> dict:
        times = {
            "crsdeptime": departure_time,
            "depdelay": delay,
            "actualelapsedtime": elapsed_minutes,
        }
        return flight(origin=route[0], dest=route[1], **times)

    flights = [
        *[make_leg("HA", 600, 60)] * 3,
        make_leg("HB", 2330, 60),
        make_leg("AB", 745, 30),
        make_leg("AC", 744, 30),
        make_leg("BD", 830, 30, delay=30),
        make_leg("DH", 1200, 30),
    ]
    arrivals = journeys.earliest_arrivals(bronze_rows(spark, flights))
    assert values(arrivals, "hub", "airport", "arrival_minute", "nonstop_minute") == [
        ("H", "A", 420, 420),
        ("H", "B", 495, 1470),
        ("H", "D", 570, None),
    ]


@pytest.fixture(params=["awkward_data", "large_data"])
def counted_data(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(
    actual: list[tuple], exact_table, exact_columns: int, error: float
) -> None:
    """Assert the first `exact_columns` match and the rest are within relative `error` or absolute 2."""
    expected = sorted(tuple(row.values()) for row in exact_table.to_pylist())
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[exact_columns:] == pytest.approx(
            expected_row[exact_columns:], error, 2
        )


def test_airport_reach_approximates_exact_counts(spark, counted_data):
    exact_sql = f"""
    SELECT airport, year, count(*), count(DISTINCT reporting_airline), count(DISTINCT peer),
      count(DISTINCT tail_number)
    FROM (SELECT *, unnest([origin, dest]) AS airport, unnest([dest, origin]) AS peer
          FROM ({SILVER_CLEAN_SQL}) WHERE year IS NOT NULL)
    GROUP BY ALL
    """
    actual = values(analytics.approx_airport_reach(spark, counted_data))
    assert_estimates_within_tolerance(
        actual, run_sql(exact_sql, counted_data), exact_columns=3, error=0.05
    )


def test_reload_overlap_approximates_exact_counts(spark, counted_data):
    exact_sql = f"""
    SELECT unnest([{LOAD_MONTH}, 'all']) AS load_month, row({KEY_COLUMNS}) AS flight
    FROM flights_raw WHERE {HAS_KEY}
    """
    exact_sql = f"SELECT load_month, count(*), count(DISTINCT flight) FROM ({exact_sql}) GROUP BY ALL"
    actual = values(analytics.approx_reload_overlap(spark, counted_data))
    assert all(
        copies == row_count / flight_count
        for _, row_count, flight_count, copies in actual
    )
    counts = [row[:3] for row in actual]
    assert_estimates_within_tolerance(
        counts, run_sql(exact_sql, counted_data), exact_columns=2, error=0.03
    )


@pytest.mark.parametrize("estimate", [sketches.airport_reach, sketches.reload_overlap])
def test_estimates_ignore_duplicates_and_row_order(spark, estimate):
    def collect_estimates(flights):
        return values(
            estimate(flights).drop("movements", "row_count", "copies_per_flight")
        )

    flight_number = explode(sequence(lit(1), lit(20_000)))
    unique_flights = bronze_rows(spark, [flight()]).withColumn(
        "flight_number", flight_number
    )
    unique_flights = unique_flights.withColumn(
        "tail_number", col("flight_number").cast("string")
    )
    shuffled = unique_flights.union(unique_flights).repartition(5)
    assert (
        collect_estimates(unique_flights)
        == collect_estimates(shuffled)
        == collect_estimates(shuffled.coalesce(1))
    )
