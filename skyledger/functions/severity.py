"""Severity levels for checks and report entries."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, when

INFO, WARN, ERROR = "INFO", "WARN", "ERROR"

# Ordered from least to most severe; a severity's rank is its 1-based position.
SEVERITIES = (INFO, WARN, ERROR)


def severity_if(condition: Column, severity: str) -> Column:
    """Return `severity` where the condition is true, otherwise INFO."""
    return when(condition, severity).otherwise(INFO)


def severity_rank(severity: Column) -> Column:
    """Return 1 for INFO, 2 for WARN and 3 for ERROR."""
    return array_position(lit(list(SEVERITIES)), severity).cast("int")
