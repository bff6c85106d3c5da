"""Mixing sources to target weights, by repeating each document a Poisson number of times."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    COPIES_PER_TASK,
    replicate_rows,
    stored,
    get_unique_column_name,
)
from tickloom.operators.joins import lookup

TEMPERATURE = 2.0
# Less of a Poisson distribution lies beyond so many standard deviations than a draw can resolve.
_MAX_STD_DEVIATIONS = 10


def _build_poisson_tables(rates: pa.Array) -> pa.Array:
    """For each rate, the ``least`` count that can be drawn, and the distribution from there on."""
    tables = []
    for rate in rates.to_pylist():
        reach = _MAX_STD_DEVIATIONS * (math.sqrt(rate) + 1)
        least = max(math.floor(rate - reach), 0)
        counts = np.arange(least + 1, rate + reach if rate else 0)
        # Each probability is the one before times rate / count; logarithms keep that in range.
        logs = np.concatenate([[0.0], np.cumsum(np.log(rate / counts))])
        below = np.cumsum(np.exp(logs - logs.max()))
        tables.append({"least": least, "cumulative": below[:-1] / below[-1]})
    return pa.array(
        tables, pa.struct({"least": pa.int64(), "cumulative": pa.list_(pa.float64())})
    )


def _source_join_key() -> Column:
    """The source as a join key under which null is a source like any other."""
    return F.array(F.col("source").cast("string"))


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """``(source, size, weight, rate)``: how often a source's documents appear in the mix.

    The arguments are those of ``mix_sources``, and ``weight`` is the share of the mix.
    """
    numbers = [epochs, temperature, *(weights or {}).values()]
    if not temperature or not all(0 <= number < math.inf for number in numbers):
        raise ValueError(
            "Weights and epochs must be finite and not negative; temperature positive"
        )
    size = F.octet_length("text") if size is None else size
    total_size = F.sum(F.greatest(size, F.lit(0))).cast("double").alias("size")
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(total_size)
    sizes = stored(sizes, "source-sizes")
    total, largest = sizes.agg(F.sum("size"), F.max("size")).first()
    if weights is None:
        wish = F.pow(F.col("size") / (largest or 1), 1 / temperature)
    else:
        wish = F.when(F.lit(False), 0.0)
        for source, weight in weights.items():
            wish = wish.when(F.col("source").eqNullSafe(source), float(weight))
    wish = F.zeroifnull(F.when(F.col("size") > 0, wish))
    weight = wish / (sizes.agg(F.sum(wish)).first()[0] or 1)
    rate = F.zeroifnull(F.try_divide(weight * (epochs * (total or 0)), "size"))
    return sizes.select("source", "size", weight.alias("weight"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat and leave out documents so that each ``source`` has its weight, in a shuffled order.

    The mix is expected to be ``epochs`` times the size of the input, measured by ``size``, which is
    the text's bytes unless given. ``weights`` are relative, and a source that they leave out gets
    none. Without them a source weighs its size to the power ``1 / temperature``.

    A document's count is drawn from the Poisson distribution with its source's rate, by inverting
    that distribution at a hash of ``seed``, id and text. So a rerun gives the same mix however the
    input is partitioned. Adds ``copy`` (from 0), ``n_copies``, and ``shuffle_key``, by which the
    result is sorted.

    A null source is a source of its own, named ``None`` in ``weights``. A null text has size 0 but
    is drawn like any other; a source without any size gets no weight, and weights of absent sources
    go to the others. Null ids are drawn too, and repeated rows each get the same count. No rows
    give no rows.
    """
    name = get_unique_column_name(docs, "source")
    table = get_unique_column_name(docs, "table")
    rates = compute_sampling_rates(docs, weights, temperature, epochs, size)
    tabulate = F.arrow_udf(
        _build_poisson_tables, "least long, cumulative array<double>"
    )
    tables = rates.select(_source_join_key().alias(name), tabulate("rate").alias(table))
    # Stored, the tables have a measured size, and are broadcast only if that is small.
    tables = stored(tables, "poisson-tables")
    highest = rates.agg(F.max("rate")).first()[0] or 0

    bits = F.xxhash64(F.lit(seed).cast("long"), "doc_id", "text")
    uniform = (F.shiftrightunsigned("shuffle_key", 12) + 0.5) / 2.0**52
    steps = F.size(F.filter(F.col(table)["cumulative"], lambda below: below < uniform))
    counted = (
        lookup(docs.withColumn(name, _source_join_key()), tables, [name])
        .withColumn("shuffle_key", bits)
        .withColumn("n_copies", F.col(table)["least"] + steps)
        .drop(name, table)
    )
    copies = replicate_rows(
        counted, "n_copies", "copy", spread=highest > COPIES_PER_TASK / 100
    )
    scattered = copies.withColumn("shuffle_key", F.xxhash64("shuffle_key", "copy"))
    return scattered.orderBy("shuffle_key")
