"""Point-in-time dashboard snapshots, for auditing the data available to each answer.

Joining each question to its ticks would multiply the row count by the snapshot size. Instead,
ticks and questions are shuffled once into a single timeline. Each task scans its segments in order
and buffers only the most recent window of ticks in memory.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import BASE_SYMBOL, RECENT_TICKS, TRACKED_COINS
from tickloom.functions.numbers import finite
from tickloom.operators.cuts import IS_OVERLAP
from tickloom.operators.series import Series


def _timeline(questions: DataFrame, ticks: DataFrame, limit: int) -> DataFrame:
    """Union and sort ticks and questions. A question's snapshot is the preceding ``slice_ticks`` ticks."""
    is_question = F.col("is_question")
    tick_rows = ticks.filter(F.col("ts").isNotNull()).select(
        "ts",
        F.lit(False).alias("is_question"),
        F.col("seq").alias("id"),
        "symbol",
        finite(F.col("price")).alias("price"),
    )
    question_rows = questions.select(
        F.col("asked_at").alias("ts"),
        F.lit(True).alias("is_question"),
        F.col("question_id").alias("id"),
    )
    combined = tick_rows.unionByName(question_rows, allowMissingColumns=True)
    segments = Series.single(combined, ["ts", "is_question", "id"]).padded(
        limit, ~is_question
    )
    tick_count = F.count_if(~is_question).over(
        segments.window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        segments.rows.withColumn(
            "slice_ticks", F.least(tick_count, F.lit(limit)).cast("int")
        )
        .filter(~(is_question & F.col(IS_OVERLAP)))
        .sortWithinPartitions(*segments.segment_keys, *segments.order)
        .select(*combined.columns, "slice_ticks")
    )


class _SnapshotMatrices:
    """Snapshots for a batch of questions, as matrices with one row per question, latest tick first.

    For each question, ``ends`` holds the exclusive end index into ``ticks`` and ``sizes`` holds
    the number of ticks in its snapshot.
    """

    def __init__(
        self, ticks: pa.RecordBatch, ends: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.ticks = ticks
        self.ends = ends
        self.sizes = sizes
        symbols = ticks["symbol"].dictionary_encode()
        self.names = symbols.dictionary
        # Pad each row with at least one -1 index, which selects a sentinel with no symbol or price.
        offsets = np.arange(sizes.max() + 1)
        indices = np.where(offsets < sizes[:, None], ends[:, None] - 1 - offsets, -1)
        self.codes = np.append(symbols.indices.fill_null(-1), np.int32(-1))[indices]
        self.prices = np.append(ticks["price"].fill_null(np.nan), np.nan)[indices]

    def symbol_counts(self) -> pa.Array:
        code_diffs = np.diff(np.sort(self.codes, axis=1), axis=1)
        return pa.array(np.count_nonzero(code_diffs, axis=1), pa.int32())

    def time_spans(self) -> list[pa.Array]:
        bounds = (self.ends - self.sizes, self.ends - 1)
        return [
            self.ticks["ts"].take(pa.array(bound, mask=self.sizes == 0))
            for bound in bounds
        ]

    def last_prices(self, symbol: str) -> np.ndarray:
        has_price = self._quoted(symbol)
        latest_prices = self.prices[np.arange(len(has_price)), has_price.argmax(axis=1)]
        return np.where(has_price.any(axis=1), latest_prices, 0.0)

    def mean_prices(self, symbol: str) -> pa.Array:
        has_price = self._quoted(symbol)
        counts = has_price.sum(axis=1)
        means = self.prices.sum(axis=1, where=has_price) / np.maximum(counts, 1)
        return pa.array(means, mask=counts == 0)

    def _quoted(self, symbol: str) -> np.ndarray:
        code = self.names.index(symbol).as_py()
        return (self.codes == code) & (code >= 0) & ~np.isnan(self.prices)


def get_snapshots_as_of_questions(
    questions: DataFrame,
    ticks: DataFrame,
    limit: int = RECENT_TICKS,
    symbols: Sequence[str] = tuple(TRACKED_COINS),
    mean_symbol: str = BASE_SYMBOL,
) -> DataFrame:
    """Summarize the latest ``limit`` ticks as of the time each question was asked.

    Each of ``symbols`` gets a column with its latest price in the snapshot, or 0 if it has none.
    """

    def compute_snapshots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tick_buffer = []
        for batch in batches:
            is_tick = pc.invert(batch["is_question"]).to_numpy(zero_copy_only=False)
            ticks = pa.concat_batches([*tick_buffer, batch.filter(is_tick)])
            tick_buffer = [ticks.slice(max(len(ticks) - limit, 0))]
            question_batch = batch.filter(~is_tick)
            if len(question_batch) == 0:
                continue
            ends = len(ticks) - is_tick.sum() + np.cumsum(is_tick)[~is_tick]
            snapshots = _SnapshotMatrices(
                ticks, ends, question_batch["slice_ticks"].to_numpy()
            )
            output_arrays = [
                question_batch["id"],
                question_batch["slice_ticks"],
                snapshots.symbol_counts(),
                *snapshots.time_spans(),
                *map(snapshots.last_prices, symbols),
                snapshots.mean_prices(mean_symbol),
            ]
            yield pa.record_batch(output_arrays, names=list(column_types))

    column_types = {
        "question_id": "bigint",
        "slice_ticks": "int",
        "slice_symbols": "int",
        "oldest_ts": "timestamp",
        "newest_ts": "timestamp",
        **{symbol.lower(): "double" for symbol in symbols},
        f"{mean_symbol.lower()}_mean": "double",
    }
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    return _timeline(questions, ticks, limit).mapInArrow(compute_snapshots, schema)
