"""Time range pruning, to read only the stored rows that a batch can affect."""

import operator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.times import MICROSECOND, period_index

_MAX_TIME_RANGES = 32
_TIME_RANGE_DURATION = timedelta(hours=6)
_HOUR = timedelta(hours=1)


def event_hour(time_col: str) -> Column:
    """Return the hourly partition key for a timestamp column."""
    return period_index(F.col(time_col), _HOUR)


@dataclass(frozen=True)
class Neighbourhood:
    """A small set of time ranges, in microseconds, covering a batch's rows plus a margin.

    A single range would be correct, but one row arriving a day late would force a full-day scan.
    """

    stretches: list[tuple[int, int]]

    @classmethod
    def of(
        cls, batch: DataFrame, time_col: str, reach: timedelta, until: str | None = None
    ) -> "Neighbourhood":
        """Build ranges covering each row's ``time_col`` (up to ``until``), padded by ``reach``."""
        min_ts = F.min(F.unix_micros(time_col))
        max_ts = F.max(F.unix_micros(until or time_col))
        bounds = (min_ts.alias("start"), max_ts.alias("end"))
        periods = batch.groupBy(
            period_index(F.col(time_col), _TIME_RANGE_DURATION)
        ).agg(*bounds)
        ranges = periods.select("start", "end").take(_MAX_TIME_RANGES + 1)
        if len(ranges) > _MAX_TIME_RANGES:
            ranges = batch.agg(*bounds).collect()
        margin = reach // MICROSECOND
        return cls([(start - margin, end + margin) for start, end in ranges])

    def touches(self, hour: int) -> bool:
        """Return whether an `event_hour` partition overlaps any range."""
        hour_micros = _HOUR // MICROSECOND
        return any(
            low // hour_micros <= hour <= high // hour_micros
            for low, high in self.stretches
        )

    def begins_by(self, hour: int) -> bool:
        """Return whether an interval ending in the given `event_hour` could overlap any range."""
        return any(low // (_HOUR // MICROSECOND) <= hour for low, _ in self.stretches)

    def overlaps(self, start_col: str, end_col: str | None = None) -> Column:
        """Build a filter for rows whose timestamp or interval overlaps any range.

        The filter supports Parquet predicate pushdown.
        """
        predicates = (
            f"{end_col or start_col} >= timestamp_micros({low}) AND {start_col} <= timestamp_micros({high})"
            for low, high in self.stretches
        )
        return reduce(operator.or_, map(F.expr, predicates), F.lit(False))
