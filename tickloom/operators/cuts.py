"""Range partitioning of long series into segments to avoid data skew.

Segment boundaries are quantiles of each series' sort order, estimated from a uniform sample.
Sampling only affects how the work is distributed. Results do not depend on the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.session import get_parallelism

SEGMENT_ROWS_SETTING = "spark.tickloom.segmentRows"
DEFAULT_SEGMENT_ROWS = 2_000_000
MIN_SEGMENT_ROWS = 256
# Segments grow rather than exceed this count, which bounds the data collected or broadcast.
MAX_SEGMENTS = 100_000
# A series is split only if it spans more segments than this.
MAX_UNSPLIT_SEGMENTS = 4
SAMPLES_PER_SEGMENT = 100
MAX_SAMPLES = MAX_SEGMENTS * SAMPLES_PER_SEGMENT

SEGMENT = "_segment"
# Null for a series that was not split.
LAST_SEGMENT = "_last_segment"
# True for rows copied into a later segment to fill its lookback window.
IS_OVERLAP = "_is_lent"


@dataclass(frozen=True)
class SegmentBoundaries:
    """One row per long series, holding its keys and the end positions of its segments.

    A boundary's *overlap* is the range at the end of a segment that holds all rows needed for the
    next segment's lookback. The ``_lead_ins`` column stores where each overlap starts.
    """

    table: pa.Table
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def have_lead_ins(self) -> bool:
        """Whether every boundary has an overlap range."""
        return "_lead_ins" in self.table.column_names

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``SEGMENT``, and the ``LAST_SEGMENT`` of its series."""
        return self._located(df).select(*df.columns, SEGMENT, LAST_SEGMENT)

    def assign_overlapping(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but also copy overlap rows into the next segment."""
        segment = F.col(SEGMENT)
        in_overlap = F.struct(*self.order) >= F.get("_lead_ins", segment)
        overlap_flags = F.when(in_overlap, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        return (
            self._located(df)
            .select(
                *df.columns,
                SEGMENT,
                LAST_SEGMENT,
                F.explode(overlap_flags).alias(IS_OVERLAP),
            )
            .withColumn(SEGMENT, segment + F.col(IS_OVERLAP).cast("int"))
        )

    def _located(self, df: DataFrame) -> DataFrame:
        # MAX_SEGMENTS limits the number of boundaries, and therefore the broadcast size.
        boundaries = F.broadcast(df.sparkSession.createDataFrame(self.table))
        df = df.join(boundaries, list(self.keys), "left")
        df = df.withColumns({LAST_SEGMENT: F.array_size("_cuts"), SEGMENT: F.lit(0)})
        # A row's segment is the number of boundaries before it. The binary search is unrolled into
        # projections, which stay in generated code and read the broadcast array in place.
        segment = F.col(SEGMENT)
        sort_key = F.struct(*self.order)
        max_boundaries = pc.max(pc.list_value_length(self.table["_cuts"])).as_py()
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate = segment + (1 << bit)
            is_past_boundary = F.get("_cuts", candidate - 1) < sort_key
            df = df.withColumn(
                SEGMENT, F.when(is_past_boundary, candidate).otherwise(segment)
            )
        return df


def rows_per_segment(spark: SparkSession, total_rows: int) -> int:
    """Choose a segment size at which no unsplit series exceeds one core's share of the rows."""
    max_rows = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    target_rows = max(
        total_rows // (get_parallelism(spark) * MAX_UNSPLIT_SEGMENTS), MIN_SEGMENT_ROWS
    )
    return max(min(target_rows, max_rows), total_rows // MAX_SEGMENTS + 1)


def _samples_per_segment(total_rows: int, segment_rows: int, lookback: int) -> int:
    """Size the sample so ``lookback`` samples span at most 10% of a segment, if limits allow."""
    target_samples = max(SAMPLES_PER_SEGMENT, 10 * lookback)
    return min(target_samples, segment_rows, MAX_SAMPLES * segment_rows // total_rows)


def find_segment_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int = 1,
    is_anchor: Column | bool = True,
) -> SegmentBoundaries | None:
    """Find segment boundaries in two cheap passes, or return None if no series needs splitting.

    An overlap starts ``lookback`` samples before its boundary, counting only samples that satisfy
    ``is_anchor``. Samples are actual rows, so it always holds at least that many matching rows.
    """
    total_rows = df.count()
    segment_rows = rows_per_segment(df.sparkSession, total_rows)
    if total_rows <= MAX_UNSPLIT_SEGMENTS * segment_rows:
        return None
    segment_samples = _samples_per_segment(total_rows, segment_rows, lookback)
    samples = df.sample(segment_samples / segment_rows, seed=0).select(
        *keys, F.struct(*order).alias("_at"), F.lit(is_anchor).alias("_is_anchor")
    )
    window = Window.partitionBy(*keys).orderBy("_at")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    needs_split = (
        F.count("*").over(full_window) > MAX_UNSPLIT_SEGMENTS * segment_samples
    )
    is_segment_end = F.row_number().over(window) % segment_samples == 0
    lookback_start = F.expr(
        f"lag(if(_is_anchor, _at, NULL), {lookback:d}) IGNORE NULLS"
    ).over(window)
    prev_boundary = F.lag("_at", segment_samples).over(window)
    overlap_start = F.when(
        prev_boundary.isNull() | (lookback_start > prev_boundary), lookback_start
    )
    sorted_boundaries = F.sort_array(F.collect_list(F.struct("_at", "_lead_in")))
    table = (
        samples.withColumns(
            {"_is_cut": needs_split & is_segment_end, "_lead_in": overlap_start}
        )
        .filter("_is_cut")
        .groupBy(*keys)
        .agg(
            sorted_boundaries["_at"].alias("_cuts"),
            sorted_boundaries["_lead_in"].alias("_lead_ins"),
        )
        .toArrow()
    )
    if pc.list_flatten(table["_lead_ins"]).null_count:
        table = table.drop_columns("_lead_ins")
    return SegmentBoundaries(table, keys, order) if table.num_rows else None
