"""Data quality metrics for rejected rows.

Every function takes scored rows, either from `rules.score` or from the union of the two silver
tables, and first aggregates them by rejection reason. Reasons are split into rules only after that,
so the exploded data scales with the number of months and rules rather than flights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skyledger.functions.flights import (
    ROW_WEIGHT_COLUMN,
    percent,
    weighted_row_count,
    sum_if,
)
from skyledger.functions.months import label_to_month_index, load_month
from skyledger.functions.severity import ERROR, WARN, severity_if
from skyledger.operators.rules import (
    RULES,
    Rule,
    get_rule_category,
    code_of,
    split_rejection_reason,
)
from skyledger.schemas import STEWARD_RULES
from skyledger.sources.tables import create_local_df

REJECTION_CEILING_PCT = 5.0
DRIFT_LIMIT_PP = 1.0
HISTORY_MONTHS = 6


def condensed(scored: DataFrame) -> DataFrame:
    """Pre-aggregate to one weighted row per load month and reason, for the monthly checks."""
    grouped = scored.groupBy("ingest_year", "ingest_month", "rejection_reason")
    return grouped.agg(
        count("*").alias(ROW_WEIGHT_COLUMN), F.max("ingested_at").alias("ingested_at")
    )


def _count_by_reason(scored: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Aggregate `rows` and any extra `measures` by load month, `keys` and rejection reason."""
    measures = {"rows": weighted_row_count(scored), **measures}
    grouped = scored.groupBy("ingest_year", "ingest_month", *keys, "rejection_reason")
    counts = grouped.agg(*(measure.alias(name) for name, measure in measures.items()))
    return counts.select(load_month(), *keys, "rejection_reason", *measures)


def _explode_rules(reason_counts: DataFrame) -> DataFrame:
    """Explode each reason into one row per `rule_name`; `is_first` flags one row per input row."""
    exploded_rule = posexplode_outer(split_rejection_reason("rejection_reason")).alias(
        "place", "rule_name"
    )
    return reason_counts.select("*", exploded_rule).withColumn(
        "is_first", coalesce("place", lit(0)) == 0
    )


def _ranked_rules() -> Column:
    """Collect a group's violated rules into an array sorted by `violations` descending, then name."""
    entry = struct((-col("violations")).alias("order"), "rule_name", "violations")
    return sort_array(collect_list(when(col("rule_name").isNotNull(), entry)))


def _rule_codes_from_reason() -> Column:
    codes = transform(split_rejection_reason("rejection_reason"), code_of)
    return coalesce(codes, array().cast("array<string>"))


def monthly_quality(scored: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute all metrics for the monthly checks in a single scan, one row per load month.

    Besides counts and rates, `broken_rules` ranks the month's violated rules, `new_rules` lists
    those not violated in the previous month, and `silent_codes` lists rules with no violations.
    """
    is_clean = col("rule_name").isNull()
    reason_counts = _count_by_reason(scored, loaded_at=F.max("ingested_at"))
    monthly_stats = (
        _explode_rules(reason_counts)
        .groupBy("load_month", "rule_name")
        .agg(
            F.sum("rows").alias("violations"),
            sum_if(col("is_first"), "rows").alias("rows"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .groupBy("load_month")
        .agg(
            F.sum("rows").alias("total_rows"),
            sum_if(is_clean, "rows").alias("clean_rows"),
            sum_if(~is_clean, "rows").alias("rejected_rows"),
            F.max(when(is_clean, col("loaded_at"))).alias("last_clean_load"),
            _ranked_rules().alias("broken_rules"),
        )
        .withColumn("rejection_pct", percent(col("rejected_rows"), col("total_rows")))
        .withColumn(
            "rate_severity",
            severity_if(col("rejection_pct") > REJECTION_CEILING_PCT, ERROR),
        )
    )
    return _with_rule_changes(_with_drift(monthly_stats), rules)


def _with_drift(monthly_stats: DataFrame) -> DataFrame:
    # Months with no clean rows would distort the baseline, so they get their own window partition.
    trailing_window = (
        Window.partitionBy(col("clean_rows") > 0)
        .orderBy("load_month")
        .rowsBetween(-HISTORY_MONTHS, -1)
    )
    rate = col("rejection_pct").cast("decimal(5,2)")
    return (
        monthly_stats.withColumn(
            "prior_months", count("*").over(trailing_window).cast("int")
        )
        .withColumn(
            "trailing_pct", F.round(avg(rate).over(trailing_window), 2).cast("double")
        )
        .withColumn("drift_pp", F.round(col("rejection_pct") - col("trailing_pct"), 2))
        .withColumn(
            "drift_severity", severity_if(col("drift_pp") > DRIFT_LIMIT_PP, WARN)
        )
    )


def _with_rule_changes(monthly_stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    previous_month_window = Window.orderBy(
        label_to_month_index("load_month")
    ).rangeBetween(-1, -1)
    rule_names = col("broken_rules.rule_name")
    previous_names = col("names_before")

    def is_new(rule: Column) -> Column:
        return (size(previous_names) > 0) & ~array_contains(
            previous_names, rule.rule_name
        )

    all_codes = lit(sorted(rule.code for rule in rules))
    return (
        monthly_stats.withColumn(
            "names_before", first(rule_names).over(previous_month_window)
        )
        .withColumn("new_rules", F.filter("broken_rules", is_new))
        .withColumn(
            "silent_codes", array_except(all_codes, transform(rule_names, code_of))
        )
        .drop("names_before")
    )


def format_silent_rules() -> Column:
    """Format the `silent_codes` column of `monthly_quality` as a human-readable string."""
    joined_codes = array_join("silent_codes", ", ")
    return when(size("silent_codes") > 0, joined_codes).otherwise("all rules fired")


def rejection_rate(scored: DataFrame) -> DataFrame:
    """Return the rejection rate per load month, with severity ERROR above the threshold."""
    return monthly_quality(scored).select(
        "load_month",
        "total_rows",
        "clean_rows",
        "rejected_rows",
        "rejection_pct",
        col("rate_severity").alias("severity"),
    )


def rejection_drift(scored: DataFrame) -> DataFrame:
    """Each load month's rejection rate against the mean of the months before it; WARN on a rise."""
    monthly_stats = monthly_quality(scored).filter(col("clean_rows") > 0)
    return monthly_stats.select(
        "load_month",
        "rejection_pct",
        "prior_months",
        "trailing_pct",
        "drift_pp",
        col("drift_severity").alias("severity"),
    )


def rule_counts(scored: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Rank rules by violations per load month. A row counts toward every rule it violates."""
    exploded_rule = posexplode("broken_rules").alias("place", "rule")
    code = code_of(col("rule.rule_name"))
    violated_rules = monthly_quality(scored, rules).select("load_month", exploded_rule)
    return violated_rules.select(
        "load_month",
        code.alias("rule_code"),
        "rule.rule_name",
        get_rule_category(code, rules).alias("category"),
        "rule.violations",
        (col("place") + 1).alias("rule_rank"),
    )


def rule_catalog(scored: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """List every rule with its predicate and its violation statistics across all load months.

    `sole_cause_rows` counts rows that violate no other rule and would be clean without this one.
    """
    is_sole_cause = col("rejection_reason") == col("rule_name")
    rule_stats = (
        _explode_rules(_count_by_reason(scored))
        .groupBy("rule_name")
        .agg(
            F.sum("rows").alias("violations"),
            sum_if(is_sole_cause, "rows").alias("sole_cause_rows"),
            count_distinct("load_month").alias("months_fired"),
            F.min("load_month").alias("first_month"),
            F.max("load_month").alias("last_month"),
        )
    )
    entries = [
        {
            "rule_code": r.code,
            "rule_name": r.name,
            "category": r.category,
            "predicate": r.predicate,
        }
        for r in rules
    ]
    catalog = create_local_df(scored.sparkSession, entries, STEWARD_RULES)
    catalog_with_stats = catalog.join(rule_stats, "rule_name", "left").fillna(0)
    return catalog_with_stats.select(*catalog.columns, *rule_stats.columns[1:])


def silent_rules(scored: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rules with no violations in each load month."""
    return monthly_quality(scored, rules).select(
        "load_month",
        size("silent_codes").alias("silent_count"),
        format_silent_rules().alias("silent_rules"),
    )


def new_failure_modes(scored: DataFrame) -> DataFrame:
    """Return the rules violated in a load month but not in the previous calendar month.

    A month is skipped if the previous month had no violations.
    """
    new_rules = monthly_quality(scored).select("load_month", inline("new_rules"))
    return new_rules.select(
        "load_month", code_of(col("rule_name")).alias("rule_code"), "violations"
    )


def severity_counts(scored: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count violations, affected rows and fired rules per load month and category, including zeros."""
    categories = lit(sorted({rule.category for rule in rules}))
    codes = F.filter(
        _rule_codes_from_reason(),
        lambda code: get_rule_category(code, rules) == col("category"),
    )
    return (
        _count_by_reason(scored)
        .withColumn("category", explode(categories))
        .withColumn("codes", codes)
        .groupBy("load_month", "category")
        .agg(
            F.sum(col("rows") * size("codes")).alias("violations"),
            sum_if(size("codes") > 0, "rows").alias("affected_rows"),
            size(array_distinct(flatten(collect_set("codes"))))
            .cast("bigint")
            .alias("rules_fired"),
        )
    )


def rule_pairs(scored: DataFrame) -> DataFrame:
    """Count the rows that violate both rules of each pair; `overlap` is their Jaccard index.

    Each rule is also paired with itself, which yields its own total without a second scan.
    """
    by_reason = scored.filter(col("rejection_reason").isNotNull()).groupBy(
        "rejection_reason"
    )
    rule_total = F.max(when(col("rule_a") == col("rule_b"), col("both_rows")))
    union_count = col("a_rows") + col("b_rows") - col("both_rows")
    return (
        by_reason.count()
        .withColumn("rule_a", explode(_rule_codes_from_reason()))
        .withColumn("rule_b", explode(_rule_codes_from_reason()))
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("count").alias("both_rows"))
        .withColumn("a_rows", rule_total.over(Window.partitionBy("rule_a")))
        .withColumn("b_rows", rule_total.over(Window.partitionBy("rule_b")))
        .filter(col("rule_a") < col("rule_b"))
        .withColumn("overlap", col("both_rows") / union_count)
    )


def airline_scorecard(scored: DataFrame) -> DataFrame:
    """Return rejection counts and the most violated rule per load month and airline.

    `rejected_cancellations` counts cancellations missing from gold because their row was rejected.
    """
    keys = ["load_month", "reporting_airline"]
    is_rejected = col("rule_name").isNotNull()
    reason_counts = _count_by_reason(
        scored, "reporting_airline", cancellations=count_if(col("cancelled") == 1)
    )
    airline_stats = (
        _explode_rules(reason_counts)
        .groupBy(*keys, "rule_name")
        .agg(
            F.sum("rows").alias("violations"),
            sum_if(col("is_first"), "rows").alias("rows"),
            sum_if(col("is_first"), "cancellations").alias("cancellations"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("total_rows"),
            sum_if(is_rejected, "rows").alias("rejected_rows"),
            sum_if(is_rejected, "cancellations").alias("rejected_cancellations"),
            get(_ranked_rules(), 0).alias("top"),
        )
    )
    return airline_stats.withColumns(
        {
            "rejection_pct": percent(col("rejected_rows"), col("total_rows")),
            "top_rule": code_of(col("top.rule_name")),
            "top_rule_rows": coalesce("top.violations", lit(0)),
        }
    ).drop("top")
