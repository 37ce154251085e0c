"""Helpers for quoting column names, handling non-finite numbers and parsing strings safely."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    from_json,
    lit,
    transform,
    when,
)

# Spark's casts accept additional formats ('1d', '0x1p3', a bare date) and are slow on invalid
# input, so strings are validated against these patterns first.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATETIME_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so it may contain dots, spaces or brackets."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return expr(quote_identifier(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lower-case name until it doesn't collide with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal, avoiding the JVM call per element that ``F.lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(strings: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return collection_literal(list(strings), "array<string>")


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator so that filter pushdown can't evaluate it twice."""
    return explode(array(value))


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regex, in schema order."""
    return [name for name in df.columns if re.search(pattern, name)]


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; null if invalid, infinite on overflow."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a string as a 32-bit integer; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_time(text: Column, *, fraction: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``; null if invalid. ``fraction`` allows fractional seconds."""
    pattern = _DATETIME_PATTERN + (r"(?:\.[0-9]+)?" if fraction else "") + r" *\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def to_finite_double(df: DataFrame, name: str) -> Column:
    """Convert a numeric or string column to doubles; invalid and non-finite values become null."""
    if df.schema[name].dataType.typeName() == "string":
        return finite(parse_decimal(column(name)))
    return finite(column(name).cast("double"))


def to_finite_double_array(df: DataFrame, names: Iterable[str]) -> Column:
    """Convert multiple columns as ``to_finite_double`` does, returning a single array.

    The finiteness check runs once over the array: a check per column would make the generated
    method too large for the JVM to compile.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    subarrays = [
        (
            array(*[parse_decimal(column(name)) for name in group])
            if is_string
            else expr(
                f"array({', '.join(f'double({quote_identifier(name)})' for name in group)})"
            )
        )
        for is_string, group in groupby(names, lambda name: name in string_cols)
    ]
    return transform(concat(*subarrays), finite)


def is_temporal_column(df: DataFrame, name: str) -> bool:
    """Check whether a column has a date or timestamp type."""
    return df.schema[name].dataType.typeName() in ("date", "timestamp", "timestamp_ntz")


def coerce_to_timestamp(df: DataFrame, name: str) -> Column:
    """Cast or parse a column to ``timestamp_ntz``; unparseable values become null."""
    value = column(name)
    return (
        value.cast("timestamp_ntz")
        if is_temporal_column(df, name)
        else parse_time(value.cast("string"))
    )
