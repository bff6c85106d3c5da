"""Concurrency and batch limits for the stubs that replace external services in a dry run."""

from pyspark.sql import SparkSession

from tickloom.session import get_parallelism

_CALLS_PER_TASK = 1_000_000


def offline_limits(spark: SparkSession) -> dict[str, int]:
    """Return limits that use every core, since stubs respond instantly and have no rate limit."""
    cores = get_parallelism(spark)
    return {"max_in_flight": cores, "calls_per_commit": cores * _CALLS_PER_TASK}
