"""Wide wafer tables: one row per wafer, one column per parameter."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, count, lit, regr_count

from waferlytics.functions.values import to_finite_double_array, string_array_literal
from waferlytics.operators.centering import center
from waferlytics.operators.levels import Observations
from waferlytics.operators.reshaping import unpivot, with_blank_row


@dataclass(frozen=True)
class Wafers:
    """A wafer table with its numeric columns packed into one array for analysis.

    ``table`` has context columns such as ``lot``, and the array ``values``: the response, then
    the ``parameters``. Missing values are null, never NaN. This layout keeps the query plan small
    even with thousands of parameters, and each wafer remains a single row to join or shuffle.
    """

    table: DataFrame
    parameters: tuple[str, ...]

    @classmethod
    def select(
        cls,
        table: DataFrame,
        parameters: Sequence[str],
        response: Column,
        **context: Column
    ) -> "Wafers":
        """Build an instance from the given parameter, response and context columns of a table."""
        if not parameters:
            raise ValueError("the table has no parameter columns")
        values = array_prepend(to_finite_double_array(table, parameters), response)
        packed = table.select(*context.values(), values).toDF(*context, "values")
        return cls(packed, tuple(parameters))

    @property
    def context(self) -> list[str]:
        """The columns of ``table`` other than ``values``."""
        return [name for name in self.table.columns if name != "values"]

    def transform(self, func: Callable[..., DataFrame], *args) -> "Wafers":
        """Return a copy with ``table`` replaced by ``func(table, *args)``."""
        return replace(self, table=func(self.table, *args))

    def centered(self, group_cols: Sequence[str], statistic: str = "mean") -> "Wafers":
        """Subtract a per-group statistic from all parameters and the response."""
        return self.transform(center, group_cols, statistic)

    def long(self) -> DataFrame:
        """Unpivot to one row per wafer and parameter: context, ``y``, ``parameter`` and ``x``."""
        y, xs = self.split("values")
        names = string_array_literal(self.parameters)
        return unpivot(
            self.table.withColumn("y", y), [*self.context, "y"], parameter=names, x=xs
        )

    def split(self, values_col: str) -> tuple[Column, Column]:
        """Split a column with the layout of ``values`` into the response and parameter array."""
        return col(values_col)[0], F.slice(values_col, 2, len(self.parameters))

    def observations(self) -> Observations:
        """Build the input for ``fit_levels``, with every parameter even if there are no wafers."""
        return Observations(
            with_blank_row(self.table),
            expand=lambda df: replace(self, table=df).long(),
            keys=("parameter",),
            width=len(self.parameters),
        )

    def complete_pairs(self) -> DataFrame:
        """Return the context, ``parameter``, ``x`` and ``y`` where both values are non-null."""
        pairs = self.long().dropna(subset=["x", "y"])
        return pairs.select(*self.context, "parameter", "x", "y")

    def variables(self, response_name: str) -> DataFrame:
        """Unpivot to one ``value`` row per wafer and ``variable``, including the response."""
        names = string_array_literal([response_name, *self.parameters])
        return unpivot(self.table, self.context, variable=names, value=col("values"))


def screen_parameters(wafers: Wafers) -> DataFrame:
    """Count each parameter's values and flag parameters that are all null or constant."""
    flagged_wafers = wafers.transform(
        lambda table: table.withColumn("is_wafer", lit(True))
    )
    non_null_count = count("x")
    return (
        flagged_wafers.transform(with_blank_row)
        .long()
        .groupBy("parameter")
        .agg(
            non_null_count.alias("present"),
            (count("is_wafer") - non_null_count).alias("missing"),
            regr_count("y", "x").alias("pairs"),
            (non_null_count == 0).alias("all_missing"),
            ((non_null_count > 0) & (F.min("x") == F.max("x"))).alias("single_valued"),
        )
    )
