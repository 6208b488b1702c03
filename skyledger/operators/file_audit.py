"""Audits of landed CSV text for problems that a typed load silently ignores.

The audits take the `chunks` from `landing.read_chunks` and reduce each to findings or counts in the
task that read it, so no raw text is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_position,
    col,
    concat,
    count_if,
    get,
    inline,
    inline_outer,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from skyledger.functions.csv_text import (
    parse_header,
    is_blank,
    split_fields,
    try_cast_field,
    unquote,
)
from skyledger.functions.flights import sum_if
from skyledger.functions.months import load_month
from skyledger.schemas import DATE, FILING, TEXT
from skyledger.sources.landing import folder_month, month_file_parts

# Ordered from narrowest to widest; numeric types widen from int to bigint to double.
_INFERRED_TYPES = ["int", "bigint", "double", "date", "string"]
_INT, _BIGINT, _DOUBLE, _DATE, _STRING = range(len(_INFERRED_TYPES))


def classify_paths(files: DataFrame) -> DataFrame:
    """Classify each path by how acquisition and the load treat it, without reading its content.

    Acquisition only counts `in_place` files, while the load accepts any path that contains a
    month. A `stray_loaded` file, such as a backup, therefore duplicates rows even though it was
    never acquired. The lines of a `stray_dropped` file never reach bronze.
    """
    placement = (
        when(col("month_key").isNotNull(), "in_place")
        .when(load_month().isNotNull(), "stray_loaded")
        .otherwise("stray_dropped")
    )
    paths = files.withColumns(folder_month("path") | month_file_parts())
    return paths.select("path", load_month(), placement.alias("placement"))


def _split_lines(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode chunks into the header and non-blank lines, each with its `line_no`."""
    line_no = col("first_line") + col("place")
    line = when(line_no == 1, col("header")).otherwise(col("line"))
    return (
        chunks.select(
            "*", posexplode(split("content", r"\r?\n")).alias("place", "line")
        )
        .filter((line_no == 1) | ~is_blank(col("line")))
        .select(*passthrough_cols, line_no.alias("line_no"), line.alias("line"))
    )


def _fails_cast(position: Column, text: Column) -> Column:
    """Check whether non-empty `text` fails to cast to the source column type at `position`."""
    cast_failed = lit(False)
    for data_type in dict.fromkeys(
        field.dataType for field in FILING if field.dataType != TEXT
    ):
        positions = [
            index for index, field in enumerate(FILING) if field.dataType == data_type
        ]
        cast_failed |= (
            position.isin(positions) & try_cast_field(text, data_type).isNull()
        )
    return (text != "") & cast_failed


def find_rescued_values(chunks: DataFrame) -> DataFrame:
    """Find values that fail to cast and lines whose field count differs from the header's."""
    lines = _split_lines(
        chunks.withColumn("width", size(split_fields("header"))), "path", "width"
    )
    fields = (
        lines.filter(col("line_no") > 1)
        .withColumn("fields", split_fields("line"))
        .withColumn("surplus", size("fields") - col("width"))
        .select(
            "*",
            posexplode(F.slice("fields", 1, len(FILING))).alias("position", "field"),
        )
        .withColumn("text", unquote(col("field")))
    )
    is_bad_value = _fails_cast(col("position"), col("text"))
    is_bad_line = (col("position") == 0) & (col("surplus") != 0)

    def build_finding(
        problem: Column, column_name: Column, raw_value_col: str
    ) -> Column:
        return struct(
            problem.alias("problem"),
            column_name.cast("string").alias("column_name"),
            col(raw_value_col).alias("raw_value"),
        )

    column_name = get(lit(FILING.names), "position")
    line_problem = when(col("surplus") < 0, "too_few_fields").otherwise(
        "too_many_fields"
    )
    findings = array(
        when(is_bad_value, build_finding(lit("bad_value"), column_name, "text")),
        when(is_bad_line, build_finding(line_problem, lit(None), "line")),
    )
    invalid_fields = fields.filter(is_bad_value | is_bad_line)
    return invalid_fields.select("path", "line_no", inline(array_compact(findings)))


def detect_schema_drift(chunks: DataFrame) -> DataFrame:
    """Find added and missing columns in each file's header, and count values in the added ones.

    Data lines are only split into fields for files with added columns.
    """
    actual = col("names")
    expected = lit(FILING.names)
    added = array_except(actual, array_append(expected, ""))
    differences = transform(
        concat(added, array_except(expected, actual)),
        lambda name: struct(
            name.alias("column_name"),
            nullif(array_position(actual, name), lit(0)).cast("int").alias("position"),
        ),
    )
    drifted = (
        chunks.withColumn("names", parse_header("header"))
        .withColumn("differences", differences)
        .withColumn(
            "content", when(size(added) > 0, chunks.content).otherwise(chunks.header)
        )
    )
    value = unquote(get("fields", col("position") - 1))
    change = when(col("position").isNull(), "missing").otherwise("added")
    return (
        _split_lines(drifted, "path", "differences")
        .withColumn("fields", split_fields("line"))
        .select("path", "line_no", "fields", inline_outer("differences"))
        .filter(col("column_name").isNotNull())
        .groupBy("path", "column_name", change.alias("change"), "position")
        .agg(count_if((col("line_no") > 1) & (value != "")).alias("filled_values"))
    )


def _narrowest_type(text: Column) -> Column:
    integer_type = (
        when(text.try_cast("int").isNotNull(), _INT)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        when(text.rlike(r"^-?[0-9]++\z"), integer_type)
        .when(text.rlike(r"^-?[0-9]++\.[0-9]++\z"), _DOUBLE)
        .when(try_cast_field(text, DATE).isNotNull(), _DATE)
        .otherwise(_STRING)
    )


def infer_schema(chunks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, per load month and column name.

    Values are aggregated by file and position, then named after the header field at that position.
    """
    month_chunks = (
        chunks.withColumns(folder_month("path"))
        .select("path", load_month(), "header", "first_line", "content")
        .filter(col("load_month").isNotNull())
    )
    text = col("text")
    is_header = col("line_no") == 1
    type_counts = (
        _split_lines(month_chunks, "path", "load_month")
        .select("*", posexplode(split_fields("line")).alias("position", "field"))
        .withColumn("text", unquote(col("field")))
        .withColumn("type", when(~is_header & (text != ""), _narrowest_type(text)))
        .groupBy(
            "path",
            "load_month",
            "position",
            "type",
            when(is_header, text).alias("name"),
        )
        .count()
    )
    column_stats = type_counts.groupBy("path", "load_month", "position").agg(
        lower(F.max("name")).alias("column_name"),
        F.min("type").alias("narrowest"),
        F.max("type").alias("widest"),
        sum_if(col("type").isNotNull(), "count").alias("filled_values"),
    )
    narrowest = F.min("narrowest")
    widest = F.max("widest")
    common_type = when((widest <= _DOUBLE) | (narrowest == widest), widest).otherwise(
        _STRING
    )
    return (
        column_stats.filter(col("column_name") != "")
        .groupBy("load_month", "column_name")
        .agg(
            get(lit(_INFERRED_TYPES), common_type).alias("inferred_type"),
            F.sum("filled_values").alias("filled_values"),
        )
    )
