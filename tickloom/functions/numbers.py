"""Price arithmetic and formatting."""

import decimal
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MEAN_DECIMALS = 6


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def relative_change(value: Column, base: Column) -> Column:
    """Return ``value / base - 1``, or null if ``base`` is null or 0."""
    return F.try_divide(value, base) - 1


def format_dollars(value: Column, decimals: int = 2) -> Column:
    """Format an amount like ``$1,234.50``, rounding the double's exact value half to even."""
    # Doubles this large are whole numbers and must be cast to bigint to show all their digits.
    large_integer = F.when(F.abs(value) >= 2.0**53, value.try_cast("bigint"))
    formatted = F.coalesce(
        F.format_number(large_integer, decimals), F.format_number(value, decimals)
    )
    return F.concat(F.lit("$"), formatted)


def _format_mean(prices: Sequence[float]) -> str | None:
    if len(prices) == 0:
        return None
    with decimal.localcontext(decimal.Context(prec=decimal.MAX_PREC)):
        total = sum(decimal.Decimal(repr(float(price))) for price in prices)
        quotient, remainder = divmod(abs(total).scaleb(_MEAN_DECIMALS), len(prices))
        magnitude = int(quotient) + (2 * remainder >= len(prices))
        return f"{decimal.Decimal(-magnitude if total < 0 else magnitude).scaleb(-_MEAN_DECIMALS):f}"


def exact_mean_text(prices: Column) -> Column:
    """Format the mean of a short array of finite prices, rounded half up to six decimal places.

    Returns null for an empty array. Prices are summed as the exact decimals sent by the feed,
    without rounding. This makes the output deterministic, which is required because prompts
    are used as cache keys.
    """

    @F.pandas_udf(StringType())
    def format_means(price_arrays: pd.Series) -> pd.Series:
        return price_arrays.map(_format_mean)

    return format_means(prices)
