"""Column expressions for the source CSV dialect: splitting lines and casting fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, StringType

# A field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Stricter than Spark's casts, which also accept padded text, "NaN", "1d" and partial dates.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]{1,308}+(?:\.[0-9]*+)?|\.[0-9]++)\z"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column | str) -> Column:
    """Split a line into an array of fields, preserving quotes and empty fields."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = substring(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_header(header: Column | str) -> Column:
    """Parse a header line into unquoted, lowercase column names."""
    return transform(split_fields(header), lambda name: lower(unquote(name)))


def is_blank(line: Column) -> Column:
    """Match lines with only spaces and control characters, which Spark's CSV reader skips."""
    return ~line.rlike(r"[^\x00-\x20]")


def try_cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is malformed."""
    if isinstance(data_type, StringType):
        return field
    if isinstance(data_type, DateType):
        pattern = _ISO_DATE_PATTERN
    elif isinstance(data_type, DoubleType):
        pattern = _DECIMAL_PATTERN
    else:
        pattern = _INTEGER_PATTERN
    return when(field.rlike(pattern), field.try_cast(data_type))
