"""Transform multi-step wafer tables using a mapping of columns to process steps.

The mapping has ``entry_no``, ``column_title``, ``process_step``, ``block_id`` and ``column_type``.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    min_by,
    transform,
    when,
)

from waferlytics.functions.hours import epoch_micros
from waferlytics.functions.values import (
    column,
    collection_literal,
    to_finite_double,
    to_finite_double_array,
    quote_identifier,
    string_array_literal,
    coerce_to_timestamp,
)
from waferlytics.operators.partitioning import collect_metadata
from waferlytics.operators.periods import period_boundary_probabilities
from waferlytics.operators.quantiles import bin_number, element_quantiles
from waferlytics.operators.reshaping import unpivot

# Recognized values of the mapping's column_type.
INDICATOR = "indicator"
START_TIME = "start_time"
TOOL = "pequipment"
CHAMBER = "Chamber"
CONTEXT_TYPES = (CHAMBER, "dxcontextid", "fdccontextid", TOOL)

# Module key placeholders for an unmapped context column and a null context value, respectively.
DEFAULT_CONTEXT = 0
UNKNOWN_CONTEXT = "nan"


@dataclass(frozen=True)
class ProcessStep:
    """The columns of a wafer table that describe one process step."""

    name: str
    start_time: str
    tool: str | None
    chamber: str | None
    indicators: tuple[str, ...]


def complete_mapping(
    table: DataFrame, mapping: DataFrame, *, indicator_data: bool = False
) -> DataFrame:
    """Add a mapping row, flagged as ``added``, for each context column missing from a step.

    ``in_table`` indicates whether the completed table has the column. Indicator data has no
    context columns, so no rows are added when ``indicator_data`` is true.
    """
    in_table = _is_table_column(table)
    existing = mapping.withColumns({"added": lit(False), "in_table": in_table})
    if indicator_data:
        return existing
    added = _missing_context_entries(mapping).withColumns(
        {"added": lit(True), "in_table": lit(True)}
    )
    return existing.unionByName(added, allowMissingColumns=True)


def complete_table(
    table: DataFrame, mapping: DataFrame, *, indicator_data: bool = False
) -> DataFrame:
    """Add the context columns from ``complete_mapping`` to the wafer table, filled with 0."""
    if indicator_data:
        return table
    missing_entries = collect_metadata(
        _missing_context_entries(mapping), "context columns"
    )
    col_names = sorted(row.column_title for row in missing_entries)
    return table.withColumns({name: lit(DEFAULT_CONTEXT) for name in col_names})


def _is_table_column(table: DataFrame) -> Column:
    return array_contains(string_array_literal(table.columns), col("column_title"))


def _missing_context_entries(mapping: DataFrame) -> DataFrame:
    col_type = col("column_type")
    mapped_types = collect_set(when(col_type.isin(*CONTEXT_TYPES), col_type))
    return (
        mapping.dropna(subset="process_step")
        .groupBy("process_step")
        .agg(
            min_by("block_id", "entry_no").alias("block_id"),
            array_except(lit(list(CONTEXT_TYPES)), mapped_types).alias("absent"),
        )
        .select("process_step", "block_id", explode("absent").alias("column_type"))
        .withColumn("column_title", concat_ws("_", "process_step", col_type))
    )


def _collect_mapping_entries(
    table: DataFrame, mapping: DataFrame
) -> list[tuple[str, str, str]]:
    """Collect the distinct (step, type, title) entries for the table's columns, in entry order."""
    entries = mapping.filter(_is_table_column(table)).select(
        "entry_no", "process_step", "column_type", "column_title"
    )
    rows = collect_metadata(entries, "mapped columns")
    rows.sort(key=lambda row: (row.entry_no is None, row.entry_no or 0))
    return list(dict.fromkeys(row[1:] for row in rows))


def resolve_steps(
    table: DataFrame,
    mapping: DataFrame,
    selected_indicators: Collection[str] | None = None,
) -> list[ProcessStep]:
    """Return the named steps that have a start time and at least one indicator in the table.

    If ``selected_indicators`` is given, other indicators are ignored. If a step has several start
    time, tool or chamber columns, the first mapping entry is used.
    """
    cols_by_step: dict[str, dict[str, list[str]]] = {}
    for step, col_type, name in _collect_mapping_entries(table, mapping):
        if (
            col_type != INDICATOR
            or selected_indicators is None
            or name in selected_indicators
        ):
            cols_by_step.setdefault(step, {}).setdefault(col_type, []).append(name)
    return [
        ProcessStep(
            name=step,
            start_time=cols_by_type[START_TIME][0],
            tool=cols_by_type.get(TOOL, [None])[0],
            chamber=cols_by_type.get(CHAMBER, [None])[0],
            indicators=tuple(cols_by_type[INDICATOR]),
        )
        for step, cols_by_type in cols_by_step.items()
        if step and START_TIME in cols_by_type and INDICATOR in cols_by_type
    ]


def coerce_text_columns(
    table: DataFrame, mapping: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Unpivot string-typed start time and indicator columns into their raw and parsed values."""
    string_cols = {
        field.name for field in table.schema if field.dataType.typeName() == "string"
    }
    entries = dict.fromkeys(
        (name, col_type)
        for _, col_type, name in _collect_mapping_entries(table, mapping)
        if col_type in (START_TIME, INDICATOR) and name in string_cols
    )
    null = lit(None)
    timestamps = [
        coerce_to_timestamp(table, name) if col_type == START_TIME else null
        for name, col_type in entries
    ]
    numbers = [
        to_finite_double(table, name) if col_type == INDICATOR else null
        for name, col_type in entries
    ]
    return unpivot(
        table,
        keep,
        column_title=string_array_literal(name for name, _ in entries),
        column_type=string_array_literal(col_type for _, col_type in entries),
        raw_text=_typed_array([column(name) for name, _ in entries], "string"),
        as_time=_typed_array(timestamps, "timestamp_ntz"),
        as_number=_typed_array(numbers, "double"),
    )


def pack_steps(
    table: DataFrame, steps: Sequence[ProcessStep], response: str, **context: Column
) -> DataFrame:
    """Pack each wafer with a response ``y`` into context columns and arrays indexed by step."""
    step_arrays = {
        "start_time": _typed_array(
            [coerce_to_timestamp(table, s.start_time) for s in steps], "timestamp_ntz"
        ),
        "module": _typed_array([_module_name(step) for step in steps], "string"),
        "xs": _typed_array(
            [to_finite_double_array(table, step.indicators) for step in steps],
            "array<double>",
        ),
    }
    columns = {**context, "y": to_finite_double(table, response), **step_arrays}
    return table.select(*columns.values()).toDF(*columns).dropna(subset="y")


def period_edges(
    packed: DataFrame, steps: Sequence[ProcessStep], num_periods: int
) -> list[list[float]]:
    """Compute the bin edges that split each step's start times into equal-frequency periods."""
    start_micros = transform("start_time", _time_axis)
    edges = element_quantiles(
        packed,
        start_micros,
        len(steps),
        period_boundary_probabilities(num_periods),
        packed.count(),
    )
    return [step_edges or [] for step_edges in edges]


def explode_steps(
    packed: DataFrame, steps: Sequence[ProcessStep], edges: Sequence[Sequence[float]]
) -> DataFrame:
    """Explode packed wafers into one row per wafer and step with a valid ``start_time``.

    Each row has the step's ``module`` (``tool:chamber``), its ``time_period`` binned by the step's
    ``period_edges``, and the step's indicator values in the array ``xs``.
    """
    step_arrays = {name: col(name) for name in ("start_time", "module", "xs")}
    step_rows = unpivot(
        packed,
        [name for name in packed.columns if name not in step_arrays],
        process_step=string_array_literal(step.name for step in steps),
        edges=collection_literal(edges, "array<array<double>>"),
        **step_arrays,
    )
    step_edges = [get("edges", i) for i in range(max(map(len, edges), default=0))]
    period = bin_number(_time_axis(col("start_time")), step_edges)
    return (
        step_rows.dropna(subset="start_time")
        .withColumn("time_period", period)
        .drop("edges")
    )


def explode_indicator_values(
    step_rows: DataFrame, steps: Sequence[ProcessStep]
) -> DataFrame:
    """Explode each ``explode_steps`` row into one row per ``indicator`` with a non-null ``x``."""
    indicators_by_step = collection_literal(
        {step.name: step.indicators for step in steps}, "map<string, array<string>>"
    )
    id_cols = [name for name in step_rows.columns if name != "xs"]
    values = unpivot(
        step_rows,
        id_cols,
        x=col("xs"),
        indicator=indicators_by_step[col("process_step")],
    )
    return values.dropna(subset="x")


def _time_axis(time: Column) -> Column:
    return epoch_micros(time).cast("double")


def _typed_array(items: Sequence[Column], element_type: str) -> Column:
    return array(*items).cast(f"array<{element_type}>")


def _module_name(step: ProcessStep) -> Column:
    sql_exprs = [
        f"coalesce(string({quote_identifier(name) if name else DEFAULT_CONTEXT}), '{UNKNOWN_CONTEXT}')"
        for name in (step.tool, step.chamber)
    ]
    return expr(" || ':' || ".join(sql_exprs))
