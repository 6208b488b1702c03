"""Tests for the standard data quality rules and steward-defined rules."""

import duckdb
import pytest

from skyledger.operators import rules, steward_rules
from skyledger.queries import silver
from skyledger.schemas import STEWARD_RULES
from skyledger.session import unless_configured
from skyledger.sources.tables import create_local_df
from tests.builders import (
    bronze_rows,
    cancelled_flight,
    create_data_dir,
    flight,
    values,
)
from tests.comparison import run_sql

RULE_VIOLATION_CASES = [
    (flight(ingest_year=None), ["DQ01"]),
    (flight(month=None), ["DQ01"]),
    (flight(dayofmonth=None), ["DQ01"]),
    (flight(reporting_airline=None), ["DQ02"]),
    (flight(origin=None, dest=None), ["DQ03"]),
    (flight(distance=None), ["DQ04"]),
    (flight(month=13), ["DQ05"]),
    (flight(dayofmonth=32), ["DQ06"]),
    (flight(distance=0.0), ["DQ07"]),
    (flight(depdelay=-60.5), ["DQ08"]),
    (flight(arrdelay=1440.5), ["DQ09"]),
    (flight(deptime=2401, arrtime=None), ["DQ10"]),
    (flight(arrtime=-1), ["DQ10"]),
    (cancelled_flight(arrtime=900), ["DQ11"]),
    (cancelled_flight(arrdelay=0.0), ["DQ12"]),
    (flight(deptime=None), ["DQ13"]),
    (flight(airtime=85.5), ["DQ14"]),
    (flight(dest="AAA"), ["DQ15"]),
    (flight(dest="AAA", month=0, cancelled=1.0), ["DQ05", "DQ11", "DQ12", "DQ15"]),
]
VALID_EDGE_CASES = [
    flight(year=None, flightdate=None),
    flight(reporting_airline="", dest="aaa"),
    flight(
        month=12,
        dayofmonth=31,
        depdelay=-60.0,
        arrdelay=1440.0,
        deptime=0,
        arrtime=2400,
    ),
    flight(airtime=85.0),
    flight(deptime=None, cancelled=None),
    flight(deptime=None, diverted=1.0),
    cancelled_flight(),
]


def steward_rule(code: str, predicate: str | None) -> dict:
    return {
        "rule_code": code,
        "rule_name": "Test rule",
        "category": None,
        "predicate": predicate,
    }


def test_rejection_reason_lists_all_violated_rules_in_order(spark):
    rows = [
        row | {"flight_number": number}
        for number, (row, _) in enumerate(RULE_VIOLATION_CASES)
    ]
    reasons = values(
        rules.score(bronze_rows(spark, rows)), "flight_number", "rejection_reason"
    )
    actual_codes = [[name[:4] for name in reason.split(" | ")] for _, reason in reasons]
    assert actual_codes == [codes for _, codes in RULE_VIOLATION_CASES]


def test_boundary_values_and_null_comparisons_pass_all_rules(spark):
    bronze_df = bronze_rows(spark, VALID_EDGE_CASES)
    assert rules.clean_rows(bronze_df).count() == len(VALID_EDGE_CASES)
    assert rules.rejected_rows(bronze_df).isEmpty()


def test_scoring_lowercases_column_names(spark):
    bronze_df = bronze_rows(spark, [flight()])
    uppercase_df = bronze_df.toDF(*(name.upper() for name in bronze_df.columns))
    assert rules.score(uppercase_df).columns == [*bronze_df.columns, "rejection_reason"]


@pytest.fixture(
    params=[None, "true", "false"], ids=["ansi unset", "ansi on", "ansi off"]
)
def any_ansi_mode(request, spark):
    """Run a test under each ANSI mode and verify that it leaves the setting unchanged."""
    config_key = "spark.sql.ansi.enabled"
    with unless_configured(spark, {config_key: request.param} if request.param else {}):
        yield
        assert spark.conf.get(config_key, None) == request.param


def test_steward_rule_failures_are_counted_across_multiple_scans(spark):
    rule_set = [
        rules.Rule(f"S{n}", "Test rule", "Major", f"taxiout > {n}")
        for n in range(7, 12)
    ]
    failures = steward_rules.count_failures(
        bronze_rows(spark, [flight()]), rule_set, rules_per_scan=2
    )
    assert [failures[rule] for rule in rule_set] == [(1, 1)] * 3 + [(0, 0)] * 2


def test_rule_name_supports_special_characters(spark):
    rule = rules.Rule("S1", "It's ${a} \\n", "Major", "true")
    scored_df = rules.score(bronze_rows(spark, [flight()]), [rule])
    assert values(scored_df, "rejection_reason") == [rule.name]


def test_invalid_steward_rule_is_reported_without_blocking_other_rules(
    spark, any_ansi_mode
):
    invalid = ("invalid", None, None)
    expected = {
        "TaxiOut > 20": ("fired", 2, 1),
        "taxiout > 20 -- a remark": ("fired", 2, 1),
        "1 / (taxiout - 10) > 0": ("fired", 2, 1),
        "cancellationcode <> 'A'": ("silent", 0, 0),
        "CAST(tail_number AS INT) > 0": ("silent", 0, 0),
        None: invalid,
        "taxiout > (20 AND": invalid,
        "true) OR (true": invalid,
        "gate IS NULL": invalid,
        "taxiout + 1": invalid,
        "origin": invalid,
        "max(taxiout) > 20": invalid,
        "lag(taxiout) OVER (ORDER BY deptime) > 20": invalid,
        "taxiout > (SELECT 20)": invalid,
        "rand() < 0.5": invalid,
        "origin RLIKE '(' || dest": invalid,
    }
    rule_rows = [
        steward_rule(f"S{n:02d}", predicate) for n, predicate in enumerate(expected)
    ]
    bronze_df = bronze_rows(
        spark, [flight(), flight(taxiout=30.0), flight(taxiout=30.0, month=13)]
    )
    result_df = steward_rules.check_rules(
        bronze_df, create_local_df(spark, rule_rows, STEWARD_RULES)
    )
    outcomes = values(
        result_df, "rule_code", "status", "failed_rows", "failed_clean_rows"
    )
    assert dict(zip(expected, (row[1:] for row in outcomes), strict=True)) == expected
    assert set(values(result_df, "category")) == {"?"}


def test_steward_rule_counts_match_per_rule_reference_queries(spark, small_data):
    def get_expected_counts(predicate: str | None) -> tuple:
        sql = f"""
        SELECT count(*), count(*) FILTER (rejection_reason IS NULL)
        FROM ({silver.SILVER_SCORED_SQL}) WHERE {predicate or ""}
        """
        try:
            return tuple(run_sql(sql, small_data).to_pylist()[0].values())
        except duckdb.Error:
            return None, None

    rule_rows = run_sql("FROM steward_rules ORDER BY rule_code", small_data).to_pylist()
    expected = [
        (rule["rule_code"], *get_expected_counts(rule["predicate"]))
        for rule in rule_rows
    ]
    result_df = silver.steward_rule_check(spark, small_data)
    assert any(failed_count for _, failed_count, _ in expected)
    assert (
        values(result_df, "rule_code", "failed_rows", "failed_clean_rows") == expected
    )


def test_rescoring_flags_newly_rejected_rows(spark, tmp_path, any_ansi_mode):
    long_taxi = flight(taxiout=30.0)
    data_dir = create_data_dir(
        tmp_path,
        flights_raw=[flight(), long_taxi, long_taxi, long_taxi | {"month": 13}],
        steward_rules=[
            steward_rule("S2", "1 / (taxiout - 10) > 0"),
            steward_rule("S1", "gate"),
        ],
    )
    assert values(silver.steward_rule_check(spark, data_dir), "status") == [
        "fired",
        "invalid",
    ]
    assert values(silver.silver_rescore(spark, data_dir)) == [
        ("2025-01", None, 1, False),
        ("2025-01", "DQ05: Invalid month | S2: Test rule", 1, False),
        ("2025-01", "S2: Test rule", 2, True),
    ]
