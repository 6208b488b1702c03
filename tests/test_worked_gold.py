"""Tests for gold table thresholds and labels against hand-calculated values."""

from tests.builders import cancelled_flight, flight, values
from tests.test_gold import compute_gold_table


def test_time_period_boundaries_are_hours_6_10_15_and_20(spark):
    periods = {
        "Off-Peak (20-5)": (5, 20),
        "Morning Peak (6-9)": (6, 9),
        "Midday (10-14)": (10, 14),
        "Evening Peak (15-19)": (15, 19),
    }
    expected = {hour: period for period, hours in periods.items() for hour in hours}
    blocks = [f"{hour:02d}00-{hour:02d}59" for hour in expected] + ["x", "", None]
    flights = [
        flight(deptimeblk=block, arrdelay=delay)
        for block in blocks
        for delay in (15.0, 15.5)
    ]
    result_df = compute_gold_table(spark, "time_block_performance", flights)
    labels = values(result_df.filter("on_time_pct = 50"), "dep_hour", "time_period")
    assert labels == [(None, "Off-Peak (20-5)"), *sorted(expected.items())]


def test_daily_ops_labels_weekdays_and_uses_direction_specific_delay(spark):
    day_names = (
        "Monday Tuesday Wednesday Thursday Friday Saturday Sunday Unknown".split()
    )
    day_types = ["Weekday"] * 5 + ["Weekend"] * 2 + ["Weekday"]
    delays = {"depdelay": 15.0, "arrdelay": 15.5}
    flights = [flight(dayofmonth=day, dayofweek=day, **delays) for day in range(1, 9)]
    columns = "airport", "day_of_month", "day_of_week_name", "is_weekend", "direction"
    result_df = compute_gold_table(spark, "airport_daily_ops", flights)
    assert values(result_df, *columns, "on_time_pct", "avg_taxi_min") == [
        (airport, day + 1, day_names[day], day_types[day], *direction_metrics)
        for airport, *direction_metrics in [
            ("AAA", "Departure", 100, 10),
            ("BBB", "Arrival", 0, 5),
        ]
        for day in range(8)
    ]


def test_cancellation_codes_map_to_reasons(spark):
    flights = [cancelled_flight(cancellationcode=code) for code in (*"AAABCDa", None)]
    result_df = compute_gold_table(
        spark, "cancellation_analysis", flights + [flight()] * 2
    )
    assert values(result_df, *result_df.columns[4:8], "cancellation_reason") == [
        (None, 1, 10.0, 12.5, "Unknown"),
        ("A", 3, 30.0, 37.5, "Carrier"),
        ("B", 1, 10.0, 12.5, "Weather"),
        ("C", 1, 10.0, 12.5, "National Air System"),
        ("D", 1, 10.0, 12.5, "Security"),
        ("a", 1, 10.0, 12.5, "Unknown"),
    ]


def test_distance_group_boundaries_are_500_and_1500_miles(spark):
    short = "Short-haul (<500 mi)"
    medium = "Medium-haul (500-1500 mi)"
    expected = [
        (499.5, short),
        (500.0, medium),
        (1499.5, medium),
        (1500.0, "Long-haul (>1500 mi)"),
    ]
    flights = [
        flight(dest=str(miles), distance=miles, arrdelay=delay)
        for miles, _ in expected
        for delay in (15.0, 15.5)
    ]
    for table in ("route_monthly_kpi", "route_summary"):
        result_df = compute_gold_table(spark, table, flights).filter("on_time_pct = 50")
        assert values(result_df, "avg_distance_miles", "distance_group") == expected
    haul_columns = [f"operated_{haul}_haul" for haul in ("short", "medium", "long")]
    assert values(
        compute_gold_table(spark, "airline_monthly_kpi", flights), *haul_columns
    ) == [(2, 4, 2)]


def test_delay_buckets_end_at_0_15_60_and_120_minutes(spark):
    flights = [
        flight(arrdelay=bound + offset)
        for bound in (0, 15, 60, 120)
        for offset in (0.0, 0.5)
    ]
    suffixes = ("1_to_15", "16_to_60", "61_to_120", "over_120")
    buckets = [
        "flights_early_or_ontime",
        *(f"flights_delayed_{suffix}" for suffix in suffixes),
    ]
    assert values(
        compute_gold_table(spark, "airline_monthly_kpi", flights), *buckets
    ) == [(1, 2, 2, 2, 1)]


def test_carrier_and_late_aircraft_delay_is_controllable(spark):
    causes = (
        "carrierdelay",
        "weatherdelay",
        "nasdelay",
        "securitydelay",
        "lateaircraftdelay",
    )
    delays = dict(zip(causes, (1.0, 2.0, 4.0, 8.0, 16.0), strict=True))
    flights = [flight(arrdelay=15.5, **delays), flight(arrdelay=20.0, carrierdelay=0.0)]
    flights += [
        flight(arrdelay=15.0, **delays),
        flight(arrdelay=99.0, diverted=1.0, **delays),
    ]
    result_df = compute_gold_table(spark, "delay_cause_analysis", flights)
    means = (0.5, 2, 4, 8, 16)
    totals = (1, 2, 4, 8, 16)
    counts = (1,) * 5
    assert values(result_df, *result_df.columns[3:]) == [
        (2, *means, *totals, *counts, 17, 14, 54.84)
    ]


def make_month_flights(
    month: str, on_time: int, late: int, cancelled: int = 0, **overrides
) -> list[dict]:
    day = f"{month}-01"
    operated = [flight(day, **overrides)] * on_time + [
        flight(day, arrdelay=100.0, **overrides)
    ] * late
    return operated + [cancelled_flight(day, **overrides)] * cancelled


def test_trend_skips_missing_months_and_treats_one_point_change_as_stable(spark):
    flights = make_month_flights("2024-11", 50, 50) + make_month_flights(
        "2024-12", 51, 49
    )
    flights += make_month_flights("2025-03", 105, 95, 50) + make_month_flights(
        "2025-04", 103, 97
    )
    flights += make_month_flights("2025-05", 50, 50)
    change_columns = (
        "mom_otp_change",
        "mom_cancel_rate_change",
        "mom_arr_delay_change",
    )
    columns = (
        "prev_month_otp",
        *change_columns,
        "mom_volume_change_pct",
        "otp_trend_direction",
    )
    assert values(
        compute_gold_table(spark, "monthly_trend", flights), "year", "month", *columns
    ) == [
        (2024, 11, None, None, None, None, None, "Stable"),
        (2024, 12, 50.0, 1.0, 0.0, -1.0, 0.0, "Stable"),
        (2025, 3, 51.0, 1.5, 20.0, -1.5, 150.0, "Improving"),
        (2025, 4, 52.5, -1.0, -20.0, 1.0, -20.0, "Stable"),
        (2025, 5, 51.5, -1.5, 0.0, 1.5, -50.0, "Declining"),
    ]


def test_year_over_year_uses_twelve_row_lag(spark):
    months = ["2023-06", *(f"2024-{month:02d}" for month in range(1, 13))]
    flights = [
        row
        for late, month in enumerate(months)
        for row in make_month_flights(month, 4, late)
    ]
    result_df = compute_gold_table(spark, "monthly_trend", flights).filter(
        "yoy_otp IS NOT NULL"
    )
    assert values(result_df, "month", "yoy_otp", "yoy_otp_change") == [
        (12, 100.0, -75.0)
    ]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    counts_by_airline = {"A": (2, 0, 0), "B": (1, 0, 1), "C": (1, 2, 0), "D": (0, 0, 1)}
    flights = [
        row
        for airline, counts in counts_by_airline.items()
        for row in make_month_flights("2025-01", *counts, reporting_airline=airline)
    ]
    columns = ("reporting_airline", "otp_rank", "cancellation_rank", "volume_rank")
    assert values(compute_gold_table(spark, "monthly_trend", flights), *columns) == [
        ("A", 1, 1, 2),
        ("B", 1, 3, 2),
        ("C", 3, 1, 1),
        ("D", 4, 4, 4),
    ]
