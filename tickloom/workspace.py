"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import configured, is_local, writing
from tickloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_SETTING = "spark.tickloom.scratchScope"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can read and write.

    A local session falls back to a temporary folder if none is configured. On a cluster the setting
    is required, because a temporary folder would not be shared between nodes.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    parent = spark.conf.get(_SCOPE_SETTING, None) or _get_application_folder(spark)
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/tickloom/{spark.sparkContext.applicationId}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a ``with`` block's intermediate results in a temporary folder that is deleted on exit.

    DataFrames created in the block may depend on those files, so write or collect them before exit.
    """
    with (
        files.temporary_folder(spark, _get_application_folder(spark)) as folder,
        configured(spark, {_SCOPE_SETTING: folder}),
    ):
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Downstream steps then avoid recomputation, start from a truncated lineage, benefit from column
    pruning, and choose join strategies based on the actual data size.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, label)
    with writing(rows) as writer:
        writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def portions(rows: DataFrame, place: Column, size: int) -> Iterator[DataFrame]:
    """Yield ``rows`` in chunks of about ``size`` rows, so that a slow job can save its progress.

    Each row is assigned to a chunk by ``place`` (such as a hash) modulo the number of chunks. If
    there are multiple chunks, they are materialized first so they stay stable while the job runs.
    """
    num_chunks = math.ceil(rows.count() / size)
    if num_chunks <= 1:
        yield rows
        return
    spark = rows.sparkSession
    path = make_unique_path(spark, "portions")
    chunked_df = rows.withColumn("portion", F.pmod(place, F.lit(num_chunks)))
    with writing(chunked_df.hint("rebalance", "portion")) as writer:
        writer.parquet(path, partitionBy="portion")
    materialized_df = spark.read.schema(chunked_df.schema).parquet(path)
    for chunk_id in range(num_chunks):
        yield materialized_df.filter(F.col("portion") == chunk_id).drop("portion")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
