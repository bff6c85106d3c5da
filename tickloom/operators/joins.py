"""Skew-tolerant lookup and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.series import Series


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` of any size with few rows per join key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise
    splits skewed partitions across tasks. Skew handling requires both sides to read directly from
    a shuffle, which an aggregate on the join keys does not; the rebalance hint adds that shuffle.
    """
    return rows.join(table.hint("rebalance"), list(keys), how)


def with_last_quote(rows: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Return the rows flagged ``is_probe``, with ``quote_ts`` and ``quote_price`` added.

    All other rows are quotes. Each probe matches the latest quote at or before its ``ts``,
    restricted to the same symbol if ``by_symbol`` is set. Probes and quotes are sorted into one
    series, so a probe never matches more than one quote.
    """
    is_quote = ~F.col("is_probe")
    order_by = ["ts", "is_probe", "seq"]

    def forward_fill_quote(segment: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_frame = window.rowsBetween(Window.unboundedPreceding, 0)
        return segment.withColumns(
            {
                f"quote_{name}": F.last(F.when(is_quote, F.col(name)), True).over(
                    cumulative_frame
                )
                for name in ("ts", "price")
            }
        )

    series = (
        Series(rows, ["symbol"], order_by)
        if by_symbol
        else Series.single(rows, order_by)
    )
    return (
        series.trailing(1, forward_fill_quote, is_quote)
        .to_frame()
        .filter("is_probe")
        .drop("is_probe")
    )


def price_as_of(
    probes: DataFrame,
    ticks: DataFrame,
    time_col: str,
    id_col: str,
    by_symbol: bool = False,
) -> DataFrame:
    """Add ``quote_ts`` and ``quote_price`` from the latest tick at or before each probe's time.

    ``time_col`` is the probe timestamp column, and ``id_col`` is a bigint column that breaks ties.
    If ``by_symbol`` is set, a probe only matches ticks with the same ``symbol``.
    """
    keys = ["symbol"] if by_symbol else []
    quotes = ticks.select(*keys, "ts", F.lit(False).alias("is_probe"), "seq", "price")
    probe_rows = probes.select(
        *keys,
        F.col(time_col).alias("ts"),
        F.lit(True).alias("is_probe"),
        F.col(id_col).alias("seq"),
        F.struct(*probes.columns).alias("probe"),
    )
    combined = quotes.unionByName(probe_rows, allowMissingColumns=True)
    return with_last_quote(combined, by_symbol).select(
        "probe.*", "quote_ts", "quote_price"
    )
