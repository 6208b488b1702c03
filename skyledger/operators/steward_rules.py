"""Table-driven quality rules, which let data stewards add a rule by inserting a row."""

from collections.abc import Sequence
from itertools import batched

from pyspark import errors
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if

from skyledger.operators.rules import (
    UNKNOWN_CATEGORY,
    Rule,
    violates_any_sql,
    with_rule_sql_settings,
)
from skyledger.schemas import LONG, TEXT, build_schema
from skyledger.sources.tables import create_local_df

# Each rule grows the query plan, so larger rule sets are split across multiple scans.
RULES_PER_SCAN = 1_000

RULE_CHECK_SCHEMA = build_schema(
    rule_code=TEXT,
    rule_name=TEXT,
    category=TEXT,
    status=TEXT,
    failed_rows=LONG,
    failed_clean_rows=LONG,
)

# Errors that a well-formed predicate can still raise at runtime, e.g. on a malformed pattern.
_EVALUATION_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
    errors.SparkUpgradeException,
)


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """Read all rules from a steward rules table, sorted by code, without validating them."""
    return [
        Rule(
            row.rule_code,
            row.rule_name,
            UNKNOWN_CATEGORY if row.category is None else row.category,
            row.predicate or "",
        )
        for row in sorted(rules_df.collect(), key=lambda row: row.rule_code)
    ]


def _filter_valid_rules(bronze: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules whose predicate is a row-level boolean expression on bronze.

    Validation uses Spark's analyzer and reads no data. Wrapping the predicate in a lambda rejects
    subqueries and non-boolean types; wrapping it in an aggregate rejects aggregates, window
    functions, generators and functions like rand() or reflect().
    """

    def is_valid(rule: Rule) -> bool:
        try:
            bronze.selectExpr(rule.predicate)
            bronze.selectExpr(f"count_if(exists(array(0), _ -> {rule.condition}))")
        except (errors.AnalysisException, *_EVALUATION_ERRORS):
            return False
        return True

    return [rule for rule in rules if is_valid(rule)]


def count_failures(
    bronze: DataFrame, rules: Sequence[Rule], rules_per_scan: int = RULES_PER_SCAN
) -> dict[Rule, tuple[int, int]]:
    """Count the rows that violate each valid rule, and how many of them pass the standard rules."""
    bronze = with_rule_sql_settings(bronze, rules)
    failures = {}
    for rule_batch in batched(_filter_valid_rules(bronze, rules), rules_per_scan):
        failures |= _count_failures(bronze, rule_batch)
    return failures


def _count_failures(
    bronze: DataFrame, rules: Sequence[Rule]
) -> dict[Rule, tuple[int, int]]:
    """Count the violations of `rules` in a single scan.

    Some predicates raise even with ANSI mode off, e.g. on a malformed pattern. In that case the
    rule list is bisected to isolate and skip them.
    """
    flag_exprs = [
        f"{rule.condition} AS broken_{index}" for index, rule in enumerate(rules)
    ]
    flagged = bronze.selectExpr(f"{violates_any_sql()} AS rejected", *flag_exprs)
    counts = array(*map(count_if, flagged.columns[1:])).alias("counts")
    counts_by_status = flagged.groupBy("rejected").agg(counts)
    try:
        groups = counts_by_status.collect()
    except _EVALUATION_ERRORS:
        if len(rules) == 1:
            return {}
        middle = len(rules) // 2
        return _count_failures(bronze, rules[:middle]) | _count_failures(
            bronze, rules[middle:]
        )
    return {
        rule: (
            sum(group.counts[index] for group in groups),
            sum(group.counts[index] for group in groups if not group.rejected),
        )
        for index, rule in enumerate(rules)
    }


def check_rules(bronze: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Report each steward rule's status (fired, silent or invalid) and failed row counts."""
    rules = read_rules(rules_df)
    failures = count_failures(bronze, rules)

    def build_result(rule: Rule) -> dict:
        failed_rows, failed_clean_rows = failures.get(rule, (None, None))
        status = (
            "invalid" if failed_rows is None else "fired" if failed_rows else "silent"
        )
        values = (
            rule.code,
            rule.title,
            rule.category,
            status,
            failed_rows,
            failed_clean_rows,
        )
        return dict(zip(RULE_CHECK_SCHEMA.names, values, strict=True))

    return create_local_df(
        bronze.sparkSession, [build_result(rule) for rule in rules], RULE_CHECK_SCHEMA
    )
