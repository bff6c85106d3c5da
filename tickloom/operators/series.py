"""Skew-resistant window functions for series that are too large for one task.

A window partitioned by symbol sorts a symbol's whole history in a single task, and one symbol can
be a third of the table. Fixed time buckets do not remove the skew: a burst, or one tick resent a
billion times, still lands in one bucket.

A long ``Series`` is therefore split into ``Segments`` of roughly equal size, and windows run per
segment. Each segment needs only a small amount of state from the preceding ones:

* ``Series.trailing`` prepends overlap rows, for frames with a fixed row lookback;
* ``Segments.running`` merges in one partial aggregate, for unbounded preceding frames;
* ``Segments.stitched`` corrects independently computed results at the segment boundaries.

Results match a plain window regardless of where the boundaries fall. The rows are shuffled once,
and if no series needs splitting the plan is that of a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.cuts import (
    IS_OVERLAP,
    LAST_SEGMENT,
    SEGMENT,
    find_segment_boundaries,
)

_DUMMY_KEY = "_timeline"
_INTERNAL_COLUMNS = (SEGMENT, LAST_SEGMENT, IS_OVERLAP, _DUMMY_KEY)


class RunningAggregate(NamedTuple):
    """A cumulative aggregate and the function that combines two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum of non-null values, which is null if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_count() -> RunningAggregate:
    """Build a cumulative row count."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Build a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Build a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def is_last_in_window(window: WindowSpec) -> Column:
    """Check whether a row is the last in its window partition."""
    return F.lead(F.lit(False), default=True).over(window)


@dataclass(frozen=True)
class Series:
    """Rows that form one series per non-null value of ``keys``, sorted by ``order``.

    ``order`` should be unique within a series, as tied rows stay in one segment. Finding segment
    boundaries takes an extra scan, so materialize input that is expensive or may change.
    ``is_short`` skips the scan for series known to be short, such as those within a top-N slice.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_short: bool = False

    @classmethod
    def single(cls, rows: DataFrame, order: Sequence[str]) -> "Series":
        """Create a single series from all rows."""
        # The key is always 0. A literal would be constant-folded, causing nested loop joins.
        key = F.hash(order[0]).bitwiseAND(0)
        return cls(rows.withColumn(_DUMMY_KEY, key), [_DUMMY_KEY], order)

    def split(self) -> "Segments":
        """Split long series into segments, leaving each short series as a single segment."""
        boundaries = (
            None
            if self.is_short
            else find_segment_boundaries(self.rows, self.keys, self.order)
        )
        rows = boundaries.assign(self.rows) if boundaries else self.rows
        return Segments(rows, self.keys, self.order, has_cuts=boundaries is not None)

    def padded(self, lookback: int, anchor: Column | bool = True) -> "Segments":
        """Split into segments that start with copies of preceding rows, flagged ``IS_OVERLAP``.

        The overlap includes the last ``lookback`` rows and the last ``lookback`` rows matching
        ``anchor``, so a lookup such as "the last row with a price" works however old that row is.

        These rows are almost always just before a boundary and are copied in the same pass. The
        split series are scanned a second time only if an entire segment may lack them.
        """
        if lookback == 0:
            return self.split().transform(_mark_non_overlap)
        keys, order = self.keys, self.order
        boundaries = (
            None
            if self.is_short
            else find_segment_boundaries(self.rows, keys, order, lookback, anchor)
        )
        if boundaries is None:
            return Segments(_mark_non_overlap(self.rows), keys, order, has_cuts=False)
        if boundaries.have_lead_ins:
            rows = boundaries.assign_overlapping(self.rows)
        else:
            assigned = boundaries.assign(self.rows)
            rows = _mark_non_overlap(assigned).unionByName(
                self._lent_rows(assigned, lookback, anchor)
            )
        return Segments(rows, keys, order, has_cuts=True)

    def trailing(
        self,
        lookback: int,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
        anchor: Column | bool = True,
    ) -> "Segments":
        """Add window columns with ``compute``, whose lookback must fit the ``padded`` overlap."""
        segments = self.padded(lookback, anchor)
        computed = compute(segments.rows, segments.window)
        return replace(segments, rows=computed.filter(~F.col(IS_OVERLAP)))

    def _lent_rows(
        self, rows: DataFrame, lookback: int, anchor: Column | bool
    ) -> DataFrame:
        """Copy the last ``lookback`` anchor rows and non-anchor rows preceding each segment."""
        newest_first = [F.desc(name) for name in self.order]
        tail_window = Window.partitionBy(*self.keys, SEGMENT, "_is_anchor").orderBy(
            *newest_first
        )
        tail_rows = (
            rows.filter(F.col(LAST_SEGMENT).isNotNull())
            .withColumn("_is_anchor", F.lit(anchor))
            .withColumn("_from_end", F.row_number().over(tail_window))
            .filter(F.col("_from_end") <= lookback)
        )
        # Copy a row up to the segment where `lookback` newer rows with its anchor flag have appeared.
        anchor_window = Window.partitionBy(*self.keys, "_is_anchor").orderBy(
            *self.order
        )
        last_target_segment = F.coalesce(
            F.lead(SEGMENT, lookback).over(anchor_window), LAST_SEGMENT
        )
        return (
            tail_rows.withColumn("_until", last_target_segment)
            .filter(F.col("_until") > F.col(SEGMENT))
            .withColumn(SEGMENT, F.explode(F.sequence(F.col(SEGMENT) + 1, "_until")))
            .select(*rows.columns, F.lit(True).alias(IS_OVERLAP))
        )


def _mark_non_overlap(rows: DataFrame) -> DataFrame:
    return rows.withColumn(IS_OVERLAP, F.lit(False))


@dataclass(frozen=True)
class Segments:
    """Series whose rows are assigned to segments that each fit one task. Created by ``Series``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool
    descending: bool = False

    @property
    def segment_keys(self) -> list[str]:
        """The columns that identify a segment."""
        return [*self.keys, SEGMENT] if self.has_cuts else [*self.keys]

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by segment."""
        return Window.partitionBy(*self.segment_keys).orderBy(*self._along(self.order))

    def to_frame(self) -> DataFrame:
        """Return the rows without the internal segment columns."""
        return self.rows.drop(*_INTERNAL_COLUMNS)

    def reversed(self) -> "Segments":
        """Reverse the sort order, so that a lookback becomes a lookahead."""
        return replace(self, descending=not self.descending)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Segments":
        """Apply ``func`` to filter the rows or add columns."""
        return replace(self, rows=func(self.rows))

    def cut_ones(self) -> "Segments":
        """Keep only the series that were split. Requires ``has_cuts``."""
        return replace(self, rows=self.rows.filter(F.col(LAST_SEGMENT).isNotNull()))

    def running(
        self, *, before: bool = False, **aggregates: RunningAggregate
    ) -> "Segments":
        """Add cumulative aggregates, excluding the current row if ``before`` is set.

        Split series are scanned twice, so the aggregates should not depend on other windows.
        """
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, -1 if before else 0
        )
        rows = self.rows.withColumns(
            {
                name: spec.aggregate(spec.value).over(running_window)
                for name, spec in aggregates.items()
            }
        )
        if not self.has_cuts:
            return replace(self, rows=rows)
        # One row per segment of a split series, so the segment limit bounds the broadcast size.
        prefix_totals = F.broadcast(self._earlier_totals(aggregates))
        combined = {
            name: spec.combine(F.col(f"_earlier.{name}"), F.col(name))
            for name, spec in aggregates.items()
        }
        rows = rows.join(prefix_totals, self.segment_keys, "left").withColumns(combined)
        return replace(self, rows=rows.select(*self.rows.columns, *aggregates))

    def stitched(
        self, fix_boundaries: Callable[[DataFrame, WindowSpec, Column], DataFrame]
    ) -> DataFrame:
        """Apply ``fix_boundaries`` to correct the results at the start of each segment.

        The callback receives the rows, a window, and a flag for the first row of each segment. In
        that window a flagged row follows its predecessor in the full series. Only each segment's
        first and last rows share a per-series partition; the rest stay partitioned by segment.
        """
        is_first = F.col("_opens")
        rows = self.rows.withColumn("_opens", F.row_number().over(self.window) == 1)
        window = self.window
        if self.has_cuts:
            is_interior = ~is_first & ~is_last_in_window(self.window)
            rows = rows.withColumn("_inside", F.when(is_interior, F.col(SEGMENT)))
            window = Window.partitionBy(*self.keys, "_inside").orderBy(
                *self._along(self.order)
            )
        return fix_boundaries(rows, window, is_first).drop(
            "_opens", "_inside", *_INTERNAL_COLUMNS
        )

    def _along(self, columns: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.descending else F.asc(name) for name in columns]

    def _earlier_totals(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each segment, compute the aggregates over all preceding segments."""
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self._along([SEGMENT]))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        segment_totals = [
            spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
        ]
        prefix_totals = [
            spec.aggregate(F.col(name)).over(preceding_window).alias(name)
            for name, spec in aggregates.items()
        ]
        return (
            self.cut_ones()
            .rows.groupBy(*self.segment_keys)
            .agg(*segment_totals)
            .select(*self.segment_keys, F.struct(*prefix_totals).alias("_earlier"))
        )
