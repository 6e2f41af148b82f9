"""Skew-resistant running aggregates over ordered groups.

A plain window sorts each group in a single task, and in network data one connection or one class
can hold a third of all rows. `OrderedGroups` samples the table, range-partitions every oversized
group into consecutive slices, evaluates the window within each slice, and carries over the totals
of the preceding slices. Sampling only determines the slice boundaries; results are always exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowwarden.functions.arrays import count_at_most
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.session import get_shuffle_partitions

MIN_SLICE_ROWS = 500
MAX_SLICE_ROWS = 20_000_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows whose partial results can be merged across slices."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> RunningAggregate:
    """Return the sum over the group's preceding rows; 0 for its first row."""
    return RunningAggregate(
        value,
        over_window=F.sum,
        over_slice=lambda value, sort_key: F.sum(value),
        combine=lambda carried, local: F.zeroifnull(carried) + F.zeroifnull(local),
    )


def max_preceding(value: Column) -> RunningAggregate:
    """Return the maximum over the group's preceding rows; null for its first row."""
    return RunningAggregate(
        value,
        over_window=F.max,
        over_slice=lambda value, sort_key: F.max(value),
        combine=F.greatest,
    )


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value in the group's preceding rows; null if there is none."""
    return RunningAggregate(
        value,
        over_window=lambda value: F.last(value, ignorenulls=True),
        over_slice=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=lambda carried, local: F.coalesce(local, carried),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and totally ordered within each group by ``order_by``.

    All `look_back` calls on one instance share a single scan and shuffle. If no group is oversized,
    they also share the sort, and a later ``groupBy`` on the keys needs no additional shuffle.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cut_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        split_hot: bool = True,
    ) -> "OrderedGroups":
        """Group a DataFrame. It is read more than once, so materialize it first if it is expensive.

        If no group is oversized, set ``split_hot`` to False to skip the extra scans.
        """
        # Sort by the hash first: it compares faster than string keys with a common prefix.
        hashed = df.withColumn("_group", F.xxhash64(F.lit(0), *keys))
        position = F.struct("_group", *order_by)
        boundaries = _compute_slice_boundaries(hashed, position) if split_hot else []
        if boundaries:
            hashed = hashed.withColumn(
                "_slice", _slice_index(hashed, position, boundaries)
            )
            hashed = _force_exchange_reuse(hashed.repartition(*keys, "_slice"))
        elif keys:
            hashed = hashed.repartition(*keys)
        return cls(hashed, tuple(keys), tuple(order_by), len(boundaries))

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_group", "_slice")

    def look_back(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add one column per aggregate, computed over the preceding rows of each row's group."""
        window = self._window().rowsBetween(*_PRECEDING_ROWS_FRAME)
        df = self._rows.withColumns(
            {
                name: agg.over_window(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        carried = dict.fromkeys(aggregates, F.lit(None))
        if self._cut_count:
            sort_key = F.struct(*self._order)
            prior_slices = self._slice_order().rowsBetween(*_PRECEDING_ROWS_FRAME)
            slice_totals = self._per_slice(
                self._rows,
                *(
                    agg.over_slice(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                ),
            )
            prior_totals = {
                n: agg.over_window(F.col(n)).over(prior_slices)
                for n, agg in aggregates.items()
            }
            df = self._with_carried(df, slice_totals, **prior_totals)
            carried = {name: F.col("_carried")[name] for name in aggregates}
        combined = {
            name: agg.combine(carried[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return replace(self, _rows=df.withColumns(combined).drop("_carried"))

    def runs(
        self, attributes: Column, is_same_run: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Sessionize each group into runs of consecutive rows, splitting where ``is_same_run`` is false.

        ``is_same_run`` compares the ``attributes`` structs of the previous and current row. Adds the
        attributes of the run's ``first`` row and of the ``previous`` row (null at the start of a
        run), and the row's 1-based ``position`` in the run. Runs are computed within each slice;
        only those that span a slice boundary are merged, using one summary row per slice.
        """
        window = self._window()
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        current_row = F.struct(
            attributes.alias("marks"), F.col("_place").alias("place")
        )
        new_run_start = F.when(~is_same_run(F.col("previous"), attributes), current_row)
        df = self._rows.withColumns(
            {
                "previous": F.lag(attributes).over(window),
                "_place": F.count("*").over(running_window),
            }
        ).withColumns(
            {
                "_inner": F.last(new_run_start, True).over(running_window),
                "_head": F.first(current_row).over(running_window),
            }
        )
        start = F.coalesce("_inner", "_head")
        previous = F.col("previous")
        if self._cut_count:
            slices = self._per_slice(
                df,
                F.count("*").alias("size"),
                F.max_by(attributes, "_place").alias("tail"),
                F.max_by("_inner", "_place").alias("inner"),
                F.first("_head").alias("head"),
            )
            prior_slices = self._slice_order().rowsBetween(*_PRECEDING_ROWS_FRAME)
            slices = slices.withColumns(
                {
                    "ahead": F.zeroifnull(F.sum("size").over(prior_slices)),
                    "previous": F.lag("tail").over(self._slice_order()),
                }
            )
            spans_boundary = F.coalesce(
                is_same_run(F.col("previous"), F.col("head.marks")), F.lit(False)
            )
            last_local_start = F.coalesce(
                "inner", F.when(~spans_boundary, F.col("head"))
            )
            open_run_start = F.last(
                _shift_position(last_local_start, F.col("ahead")), True
            ).over(prior_slices)
            carried_start = F.when(
                spans_boundary, _shift_position(open_run_start, -F.col("ahead"))
            )
            df = self._with_carried(
                df, slices, start=carried_start, previous=F.col("previous")
            )
            start = F.coalesce("_inner", "_carried.start", "_head")
            previous = F.coalesce("previous", "_carried.previous")
        position = F.col("_place") - start["place"] + 1
        previous = F.when(position > 1, previous)
        sessionized = df.withColumns(
            {"first": start.marks, "previous": previous, "position": position}
        )
        return sessionized.drop(
            "_group", "_slice", "_place", "_inner", "_head", "_carried"
        )

    def _window(self) -> WindowSpec:
        partition_cols = [*self._keys, "_slice"] if self._cut_count else self._keys
        return Window.partitionBy("_group", *partition_cols).orderBy(*self._order)

    def _slice_order(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_slice")

    def _per_slice(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            df.filter("_slice IS NOT NULL")
            .groupBy(*self._keys, "_slice")
            .agg(*aggregates)
        )

    def _with_carried(
        self, df: DataFrame, slices: DataFrame, **carried: Column
    ) -> DataFrame:
        """Add ``_carried``: the values carried over to each row's slice from preceding slices."""
        join_key = F.struct(*self._keys, "_slice")
        values = F.struct(*(value.alias(name) for name, value in carried.items()))
        per_slice = slices.select(join_key.alias("_part"), values.alias("_carried"))
        per_slice = broadcast_if_small(per_slice, 2 * self._cut_count)
        return df.join(per_slice, join_key == F.col("_part"), "left").drop("_part")


def _shift_position(start: Column, offset: Column) -> Column:
    return start.withField("place", start["place"] + offset)


def _force_exchange_reuse(shuffled: DataFrame) -> DataFrame:
    """Make all branches of a plan reuse the same shuffle exchange.

    Catalyst would otherwise push each branch's filters and projections below the exchange, and then
    scan and shuffle once per branch. A nondeterministic filter that references every column blocks
    both pushdowns.
    """
    return shuffled.filter((F.spark_partition_id() >= 0) | (F.xxhash64("*") == 0))


def _compute_slice_boundaries(df: DataFrame, position: Column) -> list[Row]:
    """Sample boundaries (group hash and position as JSON) for groups larger than two slices.

    Targets a few slices per task, or more if a slice would exceed `MAX_SLICE_ROWS`.
    """
    row_count = df.count()
    target_rows = math.ceil(
        row_count / (get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK)
    )
    slice_rows = min(max(MIN_SLICE_ROWS, target_rows), MAX_SLICE_ROWS)
    if row_count <= slice_rows:
        return []
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    window = Window.partitionBy("position._group").orderBy("position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries = (
        df.select(position.alias("position"))
        .sample(step / slice_rows, seed=0)
        .withColumns(
            {
                "place": F.row_number().over(window),
                "size": F.count("*").over(full_window),
            }
        )
        .filter(f"size > {2 * step} AND place % {step} = 0")
        .select(
            "position._group",
            "place",
            F.to_json("position", _JSON_TIMESTAMP_OPTIONS).alias("text"),
        )
    )
    return sorted(boundaries.collect())


def _slice_index(df: DataFrame, position: Column, boundaries: list[Row]) -> Column:
    """Return a slice index that increases with the group's sort order; null for unsplit groups."""
    position_type = df.select(position).schema[0].dataType
    boundaries_json = F.lit(f"[{','.join(row.text for row in boundaries)}]")
    split_points = F.from_json(
        boundaries_json, ArrayType(position_type), _JSON_TIMESTAMP_OPTIONS
    )
    is_oversized = F.expr(
        f"_group IN ({', '.join({f'{row[0]}L' for row in boundaries})})"
    )
    return F.when(is_oversized, count_at_most(split_points, len(boundaries), position))
