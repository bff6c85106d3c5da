"""Spark session configuration. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Defaults for every write and stream, unless overridden in the session.
JOB_CONFIG = {
    # Spark's default timestamp encoding has no statistics, so time filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
SESSION_CONFIG = {
    **JOB_CONFIG,
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    config = {**SESSION_CONFIG, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_config(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like ``configured``, but apply only the settings that are not already set in the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return configured(spark, defaults)


@contextmanager
def writing(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer for ``rows`` with the ``JOB_CONFIG`` defaults applied."""
    with with_default_config(rows.sparkSession, JOB_CONFIG):
        yield rows.write
