"""Tests for rolling up expired ticks into the hourly archive."""

import math
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, collect_rows, tick
from tickloom import schemas
from tickloom.functions.clock import DAY, HOUR, utc_date
from tickloom.jobs.retention import TickArchive
from tickloom.sources import files
from tickloom.sources.tables import COMMIT_COLUMN, CatalogTable

CUTOFF = DAY + HOUR
TICKS = [
    tick(1, "A", 0, 1.0),
    tick(2, "A", HOUR - 1, -3.0),
    tick(3, "A", 5, math.nan),
    tick(4, None, HOUR, None),
    tick(5, "A", CUTOFF - 0.000001, 7.0),
    tick(6, "A", CUTOFF, 8.0),
    tick(7, "A", 2 * DAY, 9.0),
    tick(8, "A", None, 2.0),
]
EXPECTED_ARCHIVE = [
    (at(0), "A", 3, 2, -1.0, -3.0, 1.0),
    (at(HOUR), None, 1, 0, None, None, None),
    (at(DAY), "A", 1, 1, 7.0, 7.0, 7.0),
]
LATE_TICK = tick(9, "A", 60, 8.0)
EXPECTED_ARCHIVE_WITH_LATE_TICK = [
    (at(0), "A", 4, 3, 2.0, -3.0, 8.0),
    *EXPECTED_ARCHIVE[1:],
]
PARTITION_LAYOUTS = [[], ["tick_day"], ["tick_day", COMMIT_COLUMN]]


def make_partitioned_ticks_df(spark, ticks):
    partition_columns = {"tick_day": utc_date("ts"), COMMIT_COLUMN: F.lit("")}
    return (
        make_df(spark, ticks, schemas.TICKS).withColumns(partition_columns).coalesce(1)
    )


@pytest.fixture(params=PARTITION_LAYOUTS, ids=["whole", "by-day", "by-commit"])
def stored(request, spark, tmp_path):
    table = CatalogTable(f"ticks_{uuid.uuid4().hex}", location=str(tmp_path / "ticks"))
    table.create(spark, make_partitioned_ticks_df(spark, TICKS).schema, *request.param)
    table.append(make_partitioned_ticks_df(spark, TICKS))
    return table


@pytest.fixture
def archive(side_table):
    return TickArchive(side_table)


def state(spark, table, archive):
    columns = (
        "hour_start symbol ticks priced_ticks avg_price min_price max_price".split()
    )
    return collect_rows(table.read(spark, schemas.TICKS)), collect_rows(
        archive.read(spark), *columns
    )


def test_expired_and_late_ticks_are_archived_exactly_once(
    spark, stored, archive, tmp_path
):
    initial_files = set(tmp_path.rglob("*.parquet"))
    obsolete_dirs = archive.expire(spark, stored, at(10)) + archive.expire(
        spark, stored, at(CUTOFF)
    )
    assert archive.expire(spark, stored, at(CUTOFF)) == []
    assert state(spark, stored, archive) == (TICKS[5:], EXPECTED_ARCHIVE)

    stored.append(make_partitioned_ticks_df(spark, [LATE_TICK]))
    assert archive.expire(spark, stored, at(10)) == []
    obsolete_dirs += archive.expire(spark, stored, at(CUTOFF))
    assert state(spark, stored, archive) == (TICKS[5:], EXPECTED_ARCHIVE_WITH_LATE_TICK)

    active_files = [
        Path(name) for name in stored.read(spark, schemas.TICKS).inputFiles()
    ]
    assert not any(
        file.is_relative_to(folder) for file in active_files for folder in obsolete_dirs
    )
    assert not any("2024-01-03" in folder for folder in obsolete_dirs)
    assert initial_files <= set(tmp_path.rglob("*.parquet"))


def test_interrupted_run_recovers_without_data_loss_or_double_counting(
    spark, stored, archive, monkeypatch
):
    allowed_moves = iter(stored.partition_columns(spark)[:1])

    def fail_before_last_move(spark, path, make_folder=files.make_folder):
        if "/part=" in path and not next(allowed_moves, None):
            raise InterruptedError
        make_folder(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "make_folder", fail_before_last_move)
        archive.expire(spark, stored, at(CUTOFF))
    stored.append(make_partitioned_ticks_df(spark, [LATE_TICK]))
    archive.expire(spark, stored, at(1))
    assert state(spark, stored, archive) == (TICKS[5:], EXPECTED_ARCHIVE_WITH_LATE_TICK)


def test_partition_values_are_read_from_catalog(spark, stored, tmp_path):
    spark.sql(f"ALTER TABLE {stored.name} SET LOCATION '{tmp_path}/elsewhere'")
    expected_days = (
        ["2024-01-01", "2024-01-02", "2024-01-03"]
        if stored.partition_columns(spark)
        else []
    )
    assert stored.partition_values(spark, "tick_day")[:3] == expected_days


def test_expire_rejects_non_catalog_table(spark, table, archive):
    with pytest.raises(ValueError, match="catalog table"):
        archive.expire(spark, table, at(0))
