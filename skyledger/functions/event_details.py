"""Extract metrics from the JSON `details` of a flow event. Malformed JSON yields no metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

_ROWS_PATH = "flow_progress.metrics.num_output_rows"
_EXPECTATIONS_PATH = "flow_progress.data_quality.expectations"


def _extract_detail(path: str, data_type: str) -> Column:
    # The parser stops after the first value. Wrap the JSON so that trailing content is rejected.
    wrapped_json = concat(lit('[[{"details":'), "details", lit("}]]"))
    return try_variant_get(
        try_parse_json(wrapped_json), f"$[0][0].details.{path}", data_type
    )


def rows_written() -> Column:
    """Return an event's output row count, or 0 if it is not a JSON integer or digit string."""
    value = _extract_detail(_ROWS_PATH, "variant")
    value_type = schema_of_variant(value)
    text = value.try_cast("string")
    is_count = (value_type == "BIGINT") | (
        (value_type == "STRING") & text.rlike(r"^[0-9]+\z")
    )
    return coalesce(when(is_count, text.try_cast("bigint")), lit(0))


def expectation_entries() -> Column:
    """Return an event's expectation results as an array of variants."""
    return _extract_detail(_EXPECTATIONS_PATH, "array<variant>")


def integer_field(entry: Column, name: str) -> Column:
    """Return a field of a variant object, or 0 if it is not a JSON integer."""
    value = try_variant_get(entry, f"$.{name}", "variant")
    is_integer = schema_of_variant(value) == "BIGINT"
    return coalesce(when(is_integer, value.try_cast("bigint")), lit(0))
