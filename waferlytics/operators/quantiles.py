"""Exact quantiles for groups of any size, and equal-frequency binning.

Spark's ``percentile`` holds every distinct value of a group in one task, which is only safe for
small groups. For large groups, sketches first bracket each quantile. Collapsing the values outside
the brackets preserves the quantiles and leaves only a few distinct values for ``percentile``.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    percentile_approx,
    posexplode_outer,
    raise_error,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from waferlytics.functions.values import collection_literal
from waferlytics.operators.joins import join_lookup

QUARTILES = (0.25, 0.5, 0.75)

# Maximum number of distinct values passed to ``percentile`` per group.
MAX_DISTINCT_VALUES = 250_000

# Above this row count, computing brackets pays off if they are reused several times.
TARGET_BRACKETED_ROWS = 20_000

# The relative rank error of approximate quantiles is at most 1 / APPROXIMATE_ACCURACY.
APPROXIMATE_ACCURACY = 2_000

# Each narrowing pass splits a bracket into _NUM_SLICES equal-frequency slices and keeps the one
# containing the quantile plus _MARGIN_SLICES on each side, which exceeds the sketch's error.
_NUM_SLICES = 1_000
_MARGIN_SLICES = 2
_SHRINK_FACTOR = _NUM_SLICES // (2 * _MARGIN_SLICES + 4)

_INPUT_CHANGED_MESSAGE = "the input changed between the passes of an exact quantile"


def group_quantiles(
    values: DataFrame, keys: Sequence[str], shares: Sequence[float], max_group_rows: int
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``value`` per group of non-null keys.

    ``shares`` are the quantile probabilities. Returns the keys, ``n`` and the ``quantiles`` array
    for each group; nulls are ignored. ``max_group_rows`` is an upper bound on the group size and
    determines the number of passes.
    """
    values = values.select(*keys, "value")
    count = F.count("value").alias("n")
    if max_group_rows <= MAX_DISTINCT_VALUES:
        exact_quantiles = percentile("value", list(shares))
        return values.groupBy(*keys).agg(count, exact_quantiles.alias("quantiles"))

    bracketed = join_lookup(
        values, _brackets(values, keys, shares, max_group_rows), keys
    )
    validated = when(
        col("n") > 0, coalesce("quantiles", raise_error(_INPUT_CHANGED_MESSAGE))
    )
    return _quantiles_within_brackets(bracketed, keys, shares).withColumn(
        "quantiles", validated
    )


class QuantileTracker:
    """Compute exact quantiles per array element for data that changes little between calls.

    Brackets are cached across calls. As long as row counts confirm that they still contain an
    element's quantiles, one scan is enough; brackets are recomputed only for the other elements.
    """

    def __init__(self, width: int, shares: Sequence[float], max_rows: int):
        self._shares, self._max_rows = shares, max_rows
        self._brackets: list[list[dict] | None] = [None] * width

    def measure(
        self, df: DataFrame, values: Column, start_index: int = 0
    ) -> list[list[float] | None]:
        """Like ``element_quantiles``, but only for the elements from ``start_index`` onwards."""
        width, shares = len(self._brackets), self._shares
        long_df = df.select(posexplode_outer(values).alias("position", "value"))
        long_df = long_df.filter((col("position") >= start_index) & isnotnull("value"))
        if self._max_rows <= TARGET_BRACKETED_ROWS:
            rows = group_quantiles(
                long_df, ["position"], shares, self._max_rows
            ).collect()
            results = {row.position: row.quantiles for row in rows}
        else:
            unresolved = dict.fromkeys(range(start_index, width))
            results = self._within(long_df) if any(self._brackets) else unresolved
            if cache_misses := [
                position for position in results if not results[position]
            ]:
                results |= self._narrow_again(
                    long_df.filter(col("position").isin(cache_misses))
                )
        return [results.get(position) for position in range(start_index, width)]

    def _narrow_again(self, long_df: DataFrame) -> dict[int, list[float]]:
        for row in _brackets(
            long_df, ["position"], self._shares, self._max_rows
        ).collect():
            self._brackets[row.position] = [
                bracket.asDict() for bracket in row.brackets
            ]
        results = self._within(long_df)
        if not all(results.values()):
            raise RuntimeError(_INPUT_CHANGED_MESSAGE)
        return results

    def _within(self, long_df: DataFrame) -> dict[int, list[float] | None]:
        cached_brackets = collection_literal(
            self._brackets, "array<array<struct<low: double, high: double>>>"
        )
        bracketed = long_df.withColumn("brackets", cached_brackets[col("position")])
        return dict(
            _quantiles_within_brackets(bracketed, ["position"], self._shares)
            .drop("n")
            .collect()
        )


def approximate_group_quantiles(
    values: DataFrame, keys: Sequence[str], shares: Sequence[float]
) -> DataFrame:
    """Approximate ``group_quantiles`` in a single pass using a sketch."""
    estimate = percentile_approx("value", list(shares), APPROXIMATE_ACCURACY)
    return values.groupBy(*keys).agg(
        F.count("value").alias("n"), estimate.alias("quantiles")
    )


def element_quantiles(
    df: DataFrame, values: Column, width: int, shares: Sequence[float], max_rows: int
) -> list[list[float] | None]:
    """Return exact quantiles for each of an array's ``width`` elements, or None if it is all null."""
    quantile_fn = partial(group_quantiles, shares=shares, max_group_rows=max_rows)
    return (
        _collect_element_quantiles(df, values, width, quantile_fn)
        if shares
        else [[]] * width
    )


def approximate_element_quantiles(
    df: DataFrame, values: Column, width: int, shares: Sequence[float]
) -> list[list[float] | None]:
    """Approximate ``element_quantiles`` in a single pass using a sketch."""
    return _collect_element_quantiles(
        df, values, width, partial(approximate_group_quantiles, shares=shares)
    )


def bin_number(value: Column, inner_edges: Sequence[float | Column]) -> Column:
    """Return the number of edges strictly below the value, so equal values always share a bin."""
    first_bin = when(value.isNotNull(), 0)
    return sum(((value > edge).cast("int") for edge in inner_edges), first_bin)


def _collect_element_quantiles(
    df: DataFrame,
    values: Column,
    width: int,
    quantile_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> list[list[float] | None]:
    long_df = df.select(posexplode_outer(values).alias("position", "value"))
    element_rows = quantile_fn(long_df, ["position"]).collect()
    results = {row.position: row.quantiles for row in element_rows if row.n}
    return [results.get(position) for position in range(width)]


def _brackets(
    values: DataFrame, keys: Sequence[str], shares: Sequence[float], max_group_rows: int
) -> DataFrame:
    """Compute ``brackets`` per group: an interval with few distinct values around each quantile."""
    brackets = [_bracket(lit(float("-inf")), lit(float("inf")))] * len(shares)
    bracketed = values
    max_candidate_rows = max_group_rows
    while True:
        narrowed = array(*map(_narrow_bracket, brackets, shares)).alias("brackets")
        group_brackets = bracketed.groupBy(*keys).agg(narrowed)
        max_candidate_rows //= _SHRINK_FACTOR
        if max_candidate_rows <= MAX_DISTINCT_VALUES:
            return group_brackets
        bracketed = join_lookup(values, group_brackets, keys)
        brackets = [col("brackets")[index] for index in range(len(shares))]


def _bracket(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _narrow_bracket(bracket: Column, share: float) -> Column:
    """Build an aggregate that narrows the bracket around the two values adjacent to the quantile."""
    value = col("value")
    value_in_bracket = when((value > bracket["low"]) & (value < bracket["high"]), value)
    probabilities = expr(
        f"array({', '.join(f'{n / _NUM_SLICES}D' for n in range(_NUM_SLICES + 1))})"
    )
    slice_edges = percentile_approx(value_in_bracket, probabilities, _NUM_SLICES)

    target_rank = share * (F.count("value") - 1) - count_if(value <= bracket["low"])
    slices_per_value = try_divide(lit(_NUM_SLICES), F.count(value_in_bracket))
    low_index = floor(floor(target_rank) * slices_per_value) - _MARGIN_SLICES
    high_index = ceil((ceil(target_rank) + 1) * slices_per_value) + _MARGIN_SLICES
    low = when(
        low_index >= 0, get(slice_edges, least(low_index, lit(_NUM_SLICES)).cast("int"))
    )
    high = when(
        high_index <= _NUM_SLICES,
        get(slice_edges, greatest(high_index, lit(0)).cast("int")),
    )
    return _bracket(
        coalesce(low, F.min(bracket["low"])), coalesce(high, F.max(bracket["high"]))
    )


def _quantiles_within_brackets(
    bracketed: DataFrame, keys: Sequence[str], shares: Sequence[float]
) -> DataFrame:
    """Compute ``n`` and ``quantiles`` per group.

    ``quantiles`` is null unless row counts confirm that ``brackets`` contain them. Values in the
    same gap between brackets are first collapsed into one weighted row by a plain hash aggregate.
    """
    value = col("value")
    brackets = [col("brackets")[index] for index in range(len(shares))]
    below_low = {
        f"below_{index}": value < bracket["low"]
        for index, bracket in enumerate(brackets)
    }
    up_to_high = {
        f"up_to_{index}": value <= bracket["high"]
        for index, bracket in enumerate(brackets)
    }
    in_any_bracket = reduce(
        or_, (~col(low) & col(high) for low, high in zip(below_low, up_to_high))
    )
    weighted_values = (
        bracketed.withColumns(below_low | up_to_high)
        .groupBy(
            *keys, *below_low, *up_to_high, when(in_any_bracket, value).alias("inside")
        )
        .agg(F.min(value).alias("least"), F.count(value).alias("weight"))
    )

    def weighted_count_if(flag: str) -> Column:
        return zeroifnull(F.sum(when(col(flag), col("weight"))))

    count = F.sum("weight")
    brackets_valid = lit(True)
    for share, low, high in zip(shares, below_low, up_to_high):
        target_rank = share * (count - 1)
        brackets_valid &= (weighted_count_if(low) <= floor(target_rank)) & (
            weighted_count_if(high) > ceil(target_rank)
        )
    exact_quantiles = percentile("least", list(shares), col("weight"))
    return weighted_values.groupBy(*keys).agg(
        count.alias("n"), when(brackets_valid, exact_quantiles).alias("quantiles")
    )
