"""Row-level quality rules, and the scoring that splits bronze into clean and rejected rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    get,
    lit,
    split,
    substring_index,
)

from skyledger.session import with_cloned_session

CRITICAL = "Critical"
MAJOR = "Major"
LOGICAL = "Logical"
UNKNOWN_CATEGORY = "?"
REASON_SEPARATOR = " | "

# SQL settings for rule predicates. With ANSI mode off, division by zero or a failed cast returns
# null, which is not a violation, so a single bad value cannot fail the job.
_DIALECT = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.caseSensitive": "false",
    "spark.sql.parser.escapedStringLiterals": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variable.substitute": "false",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule, violated when its SQL `predicate` is true; null is not a violation."""

    code: str
    title: str
    category: str
    predicate: str

    @property
    def name(self) -> str:
        """The label that identifies the rule in a rejection reason."""
        return f"{self.code}: {self.title}"

    @property
    def condition(self) -> str:
        """The predicate, parenthesized so that it can be embedded in a larger expression."""
        return f"({self.predicate}\n)"


# The standard rules: missing identifiers, out-of-range values and cross-field inconsistencies.
RULES = (
    Rule(
        "DQ01",
        "Null flight date",
        CRITICAL,
        "ingest_year IS NULL OR month IS NULL OR dayofmonth IS NULL",
    ),
    Rule("DQ02", "Null airline", CRITICAL, "reporting_airline IS NULL"),
    Rule("DQ03", "Null route", CRITICAL, "origin IS NULL OR dest IS NULL"),
    Rule("DQ04", "Null distance", CRITICAL, "distance IS NULL"),
    Rule("DQ05", "Invalid month", MAJOR, "month NOT BETWEEN 1 AND 12"),
    Rule("DQ06", "Invalid day", MAJOR, "dayofmonth NOT BETWEEN 1 AND 31"),
    Rule("DQ07", "Non-positive distance", MAJOR, "distance <= 0"),
    Rule("DQ08", "DepDelay out of range", MAJOR, "depdelay NOT BETWEEN -60 AND 1440"),
    Rule("DQ09", "ArrDelay out of range", MAJOR, "arrdelay NOT BETWEEN -60 AND 1440"),
    Rule(
        "DQ10",
        "Invalid time",
        MAJOR,
        "deptime NOT BETWEEN 0 AND 2400 OR arrtime NOT BETWEEN 0 AND 2400",
    ),
    Rule(
        "DQ11",
        "Cancelled with arrival time",
        LOGICAL,
        "cancelled = 1 AND arrtime IS NOT NULL",
    ),
    Rule(
        "DQ12",
        "Cancelled with arrival delay",
        LOGICAL,
        "cancelled = 1 AND arrdelay IS NOT NULL",
    ),
    Rule(
        "DQ13",
        "Operated flight missing deptime",
        LOGICAL,
        "cancelled = 0 AND diverted = 0 AND deptime IS NULL",
    ),
    Rule(
        "DQ14", "Airtime exceeds elapsed time", LOGICAL, "airtime > actualelapsedtime"
    ),
    Rule("DQ15", "Origin equals destination", LOGICAL, "origin = dest"),
)


def with_rule_sql_settings(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `df` with fixed SQL settings, so `selectExpr` evaluates `rules` consistently.

    The standard rules do not depend on session settings, so `df` is returned unchanged for them.
    """
    return df if set(rules) <= set(RULES) else with_cloned_session(df, _DIALECT)


def violates_any_sql(rules: Sequence[Rule] = RULES) -> str:
    """Build a non-null SQL expression that is true if a row violates any of `rules`."""
    terms = [rule.condition for rule in rules] or ["false"]
    # Combine pairwise to keep the expression tree shallow, even with thousands of rules.
    while len(terms) > 1:
        terms = [f"({' OR '.join(pair)})" for pair in batched(terms, 2)]
    return f"({terms[0]} IS TRUE)"


def violates_any(rules: Sequence[Rule] = RULES) -> Column:
    """Return whether a row violates any of the given standard `rules`; never null."""
    return expr(violates_any_sql(rules))


def _rejection_reason_sql(rules: Sequence[Rule]) -> str:
    def quote_literal(text: str) -> str:
        return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"

    name_exprs = [
        f"if({rule.condition}, {quote_literal(rule.name)}, NULL)" for rule in rules
    ]
    return f"concat_ws({', '.join([quote_literal(REASON_SEPARATOR), *name_exprs])})"


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names to match the silver and gold schemas."""
    return df.toDF(*(name.lower() for name in df.columns))


def score(bronze: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `rejection_reason`: the names of all rules a row violates, or null if it is clean.

    The reason string is only built for the few rows that violate a rule.
    """
    reason_sql = f"if({violates_any_sql(rules)}, {_rejection_reason_sql(rules)}, NULL) AS rejection_reason"
    return with_rule_sql_settings(lower_case_columns(bronze), rules).selectExpr(
        "*", reason_sql
    )


def clean_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that pass all standard rules, with the same schema as `score`."""
    passed = lower_case_columns(bronze).filter(~violates_any())
    return passed.withColumn("rejection_reason", lit(None).cast("string"))


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that violate any standard rule, with the same schema as `score`."""
    failed = lower_case_columns(bronze).filter(violates_any())
    return failed.withColumn("rejection_reason", expr(_rejection_reason_sql(RULES)))


def split_rejection_reason(reason: Column | str) -> Column:
    """Split a rejection reason into an array of rule names; null for a clean row."""
    return split(reason, re.escape(REASON_SEPARATOR))


def code_of(name: Column) -> Column:
    """Extract the code prefix from a rule name."""
    return substring_index(name, ": ", 1)


def get_rule_category(code: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Look up the category of a rule code; "?" if the code is not in `rules`."""
    codes = [rule.code for rule in rules]
    categories = [rule.category for rule in rules]
    position = array_position(lit(codes), code).cast("int")
    return coalesce(get(lit(categories), position - 1), lit(UNKNOWN_CATEGORY))
