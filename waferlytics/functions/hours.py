"""Hour ranges and hourly partitions, the unit of work for the tick jobs.

Fab timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert
through the session time zone and would shift timestamps in a DST gap, so they are avoided here.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    hour,
    lit,
    lpad,
    make_timestamp_ntz,
    minute,
    month,
    second,
    timestamp_add,
    year,
)

HOUR_PARTITIONS = ("year", "month", "day", "hour")
ONE_HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)


def time_literal(time: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    seconds = (time - time_literal(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp column to the hour."""
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def _zero_pad(number: Column, width: int = 2) -> Column:
    return lpad(number.cast("string"), width, "0")


def hour_partitions(time: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month``, ``day`` and ``hour`` partition columns."""
    return {
        "year": _zero_pad(year(time), 4),
        "month": _zero_pad(month(time)),
        "day": _zero_pad(dayofmonth(time)),
        "hour": _zero_pad(hour(time)),
    }


def format_compact_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    parts = [
        *hour_partitions(time).values(),
        _zero_pad(minute(time)),
        _zero_pad(second(time)),
    ]
    return concat(*parts)


def floor_hour(time: datetime) -> datetime:
    """Truncate a datetime to the hour."""
    return time.replace(minute=0, second=0, microsecond=0)


def has_hour_partitions(df: DataFrame) -> bool:
    """Check whether the DataFrame has all the hourly partition columns."""
    return set(HOUR_PARTITIONS) <= set(df.columns)


@dataclass(frozen=True)
class HourRange:
    """A range of clock hours from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime

    @classmethod
    def of(cls, first: datetime, last: datetime | None = None) -> "HourRange":
        """Create a range from times truncated to the hour; ``last`` defaults to ``first``."""
        hours = cls(floor_hour(first), floor_hour(last or first))
        if hours.last < hours.first:
            raise ValueError(
                f"the last hour {hours.last} lies before the first {hours.first}"
            )
        return hours

    @property
    def end(self) -> datetime:
        """The exclusive upper bound of the range."""
        return self.last + ONE_HOUR

    def starts(self) -> list[datetime]:
        """Return the start time of every hour in the range."""
        return [
            self.first + ONE_HOUR * i
            for i in range((self.end - self.first) // ONE_HOUR)
        ]

    def holds(self, time: Column) -> Column:
        """Check whether ``time`` is in range. Does not prune Parquet scans; see ``rows_of``."""
        return (time >= time_literal(self.first)) & (time < time_literal(self.end))

    def rows_of(self, df: DataFrame, time: str) -> DataFrame:
        """Filter to the rows whose ``time`` column is in the range.

        If the DataFrame has hourly partitions, they must be derived from ``time``; partitions
        outside the range are pruned.
        """
        filtered_df = df.filter(self.holds(col(time)))
        if not has_hour_partitions(df):
            return filtered_df
        partition_cols = [col(name).cast("int") for name in HOUR_PARTITIONS]
        return filtered_df.filter(
            self.holds(make_timestamp_ntz(*partition_cols, lit(0), lit(0)))
        )
