"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def executed_rows(spark: SparkSession) -> Iterator[list[tuple[str, int]]]:
    """Yield a list, filled on exit, of (description, output rows) per scan or MapInArrow node run."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = _scala_seq_converter(spark)

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = as_list(store.executionsList(max(store.executionsCount() - 1, 0), 1))
        return latest[0].executionId() if latest else -1

    row_counts = []
    baseline_id = get_latest_execution_id()
    yield row_counts
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        metrics = as_list(store.executionMetrics(execution_id).toSeq())
        value_by_id = {pair._1(): pair._2() for pair in metrics}
        for node in as_list(store.planGraph(execution_id).allNodes()):
            if node.name().startswith(
                ("Scan parquet", "Scan binaryFile", "MapInArrow")
            ):
                ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_list(node.metrics())
                }
                count = value_by_id.get(ids["number of output rows"], "0").replace(
                    ",", ""
                )
                row_counts.append((node.desc(), int(count)))


def _scala_seq_converter(spark: SparkSession) -> Callable:
    return lambda sequence: list(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(sequence)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    expected = rows_of(expected) if isinstance(expected, DataFrame) else expected
    left = sorted(actual, key=_sort_key)
    right = sorted(expected, key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    mismatches = [
        (got, wanted) for got, wanted in zip(left, right) if not _is_close(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ, first {mismatches[0]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match the DuckDB query's result."""
    expected = connect(data_dir).sql(sql)
    assert actual.columns == expected.columns
    assert [_duckdb_type(dtype) for _, dtype in actual.dtypes] == list(
        map(str, expected.types)
    )
    assert_same_rows(actual, expected.fetchall())


def _duckdb_type(spark_type: str) -> str:
    if spark_type.startswith("array<"):
        return _duckdb_type(spark_type.removeprefix("array<").removesuffix(">")) + "[]"
    return _DUCKDB_TYPES[spark_type]


def _sort_key(row: Sequence) -> tuple[str, str]:
    """Sort by exact fields, then floats, offset to keep short decimals off rounding boundaries."""
    cells = [
        cell
        for field in row
        for cell in (field if isinstance(field, list) else [field])
    ]
    exact = [cell for cell in cells if not isinstance(cell, float)]
    floats = [round(cell * 1e6 + 0.314, 0) for cell in cells if isinstance(cell, float)]
    return repr(exact), repr([floats, [cell is None for cell in cells]])


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return False
