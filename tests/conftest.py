import os
import uuid

import pytest

from tests.odd_data import write_edge_case_data
from tickloom.operators.cuts import SEGMENT_ROWS_SETTING
from tickloom.session import build_session, configured
from tickloom.sources.tables import CatalogTable, FolderTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.run import StreamRun


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    """Parametrize a test over the standard and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def calls(spark):
    """Return an accumulator that Spark tasks can increment."""
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def tiny_segments(spark):
    """Force even short series to be split into segments; production only splits hot symbols."""
    with configured(spark, {SEGMENT_ROWS_SETTING: 3}):
        yield


@pytest.fixture
def topic(spark, tmp_path):
    folder_topic = FolderTopic(str(tmp_path / "topic"))
    folder_topic.create(spark)
    return folder_topic


@pytest.fixture
def table(tmp_path):
    return FolderTable(str(tmp_path / "table"))


@pytest.fixture(params=["folder", "catalog"])
def any_table(request, table):
    return (
        table
        if request.param == "folder"
        else CatalogTable(f"table_{uuid.uuid4().hex}")
    )


@pytest.fixture
def side_table(tmp_path):
    return FolderTable(str(tmp_path / "side-table"))


@pytest.fixture
def run(tmp_path):
    return StreamRun.catch_up(str(tmp_path / "checkpoint"))
