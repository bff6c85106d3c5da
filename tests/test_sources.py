"""Tests for table and topic connectors, lakehouse configuration and the shared folder."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import at, collect_column, make_df, collect_rows
from tickloom import workspace
from tickloom.session import configured, with_default_config
from tickloom.sources.lakehouse import Lakehouse, ObjectStore
from tickloom.sources.tables import (
    CatalogTable,
    FolderTable,
    open_table,
    require_non_overlapping_tables,
)
from tickloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)

SCHEMA = "seq bigint, price double, part string"


def test_missing_table_reads_as_empty(spark, any_table):
    assert any_table.read(spark, SCHEMA).toArrow().shape == (0, 3)


def test_append_adds_rows(spark, any_table):
    for seq in (1, 2):
        any_table.append(make_df(spark, [(seq, 1.0, "a")], SCHEMA))
    assert collect_rows(any_table.read(spark, SCHEMA)) == [(1, 1.0, "a"), (2, 1.0, "a")]


def test_replace_overwrites_existing_rows(spark, any_table):
    for rows in ([(1, 1.0, "a")], [(2, None, None)], []):
        any_table.replace(make_df(spark, rows, SCHEMA))
        assert collect_rows(any_table.read(spark, SCHEMA)) == rows


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    FolderTable(str(tmp_path)).replace(make_df(spark, [(1, 1.0, "a")], SCHEMA))
    assert (tmp_path / "notes.txt").exists()


def test_upsert_replaces_by_key(spark, any_table):
    for rows in (
        [(1, 1.0, "a"), (2, 2.0, "a"), (3, 3.0, "b")],
        [(2, 9.0, "a"), (4, 4.0, "c")],
    ):
        any_table.upsert(make_df(spark, rows, SCHEMA), ["seq"], "part")
    assert collect_column(any_table.read(spark, SCHEMA, "part"), "price") == [
        1.0,
        9.0,
        3.0,
        4.0,
    ]


def test_folder_table_reads_recursively_and_ignores_non_parquet_files(spark, table):
    for seq, folder in enumerate(["", "/2024", "/2024/day=1/late"]):
        FolderTable(table.path + folder).append(
            make_df(spark, [(seq, 1.0, "a")], SCHEMA)
        )
    Path(table.path, "2024", "metadata.json").write_text("{}")
    assert collect_rows(table.read(spark, SCHEMA), "seq") == [(0,), (1,), (2,)]


def test_overlapping_tables_are_rejected(spark, table):
    sibling_table = FolderTable(f"{table.path}-clean")
    require_non_overlapping_tables(spark, table, sibling_table)
    with pytest.raises(ValueError, match="overlap"):
        require_non_overlapping_tables(
            spark, table, sibling_table, FolderTable(f"{table.path}/x/../clean")
        )


def test_connector_is_resolved_from_address():
    assert open_table("s3a://bucket/ticks") == FolderTable("s3a://bucket/ticks")
    assert open_table("lake.ticks", "iceberg") == CatalogTable("lake.ticks", "iceberg")
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("kafka://one:9092,two:9092/ticks") == KafkaTopic(
        "one:9092,two:9092", "ticks"
    )
    assert open_topic("kafka://one/t?a=1&b=2") == KafkaTopic(
        "one", "t", {"a": "1", "b": "2"}
    )
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        open_topic("kafka://one:9092")


def test_folder_topic_assigns_seq_in_publish_order(spark, topic):
    def publish(keys):
        topic.publish(
            make_df(spark, [(key, b"{}") for key in keys], "key string, payload binary")
        )

    publish("abc")
    original_contents = {
        file: file.read_bytes() for file in Path(topic.path).rglob("*.parquet")
    }
    publish("de")
    # Temporarily corrupt the oldest files so that publishing fails if it reads them.
    for file in original_contents:
        file.write_bytes(b"damaged")
    publish("")
    publish("f")
    for file, content in original_contents.items():
        file.write_bytes(content)
    seqs, keys = zip(*collect_rows(topic.read(spark), "seq", "key"))
    assert keys == tuple("abcdef") and len(set(seqs)) == 6


def test_reading_missing_topic_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FolderTopic(str(tmp_path / "mistyped")).read(spark)


def test_kafka_record_seq_is_unique_across_partitions(spark):
    records = make_df(
        spark,
        [
            (b"k", b"{}", partition, offset, at(0))
            for partition in range(3)
            for offset in range(3)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert (
        collect_column(from_kafka_records(records), "topic_partition") == [0, 1, 2] * 3
    )


def test_kafka_options():
    topic = KafkaTopic("broker:9092", "ticks", {"kafka.security.protocol": "SSL"})
    connection_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "ticks",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert topic.read_options("latest", 64) == connection_options | read_options
    assert topic.write_options() == connection_options | {"topic": "ticks"}


def test_lakehouse_configures_object_store_and_hides_credentials_in_repr():
    # Dummy credentials for this test.
    store = ObjectStore("http://store.invalid:9000", "made-up-id", "made-up-secret")
    lakehouse = Lakehouse("s3a://warehouse/", store=store)
    settings = lakehouse.settings()
    assert settings["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert settings["spark.sql.catalog.lake.warehouse"] == "s3a://warehouse/"
    assert lakehouse.table("ticks") == CatalogTable("lake.ticks", "iceberg")
    assert lakehouse.checkpoint("ingest") == "s3a://warehouse/checkpoints/ingest"
    assert "made-up" not in repr(lakehouse)


def test_intermediate_results_persist_in_shared_folder_until_scope_exits(spark):
    with workspace.scratch_scope(spark):
        [uri] = workspace.materialize(
            spark.range(1, numPartitions=1), "rows"
        ).inputFiles()
        file = Path(uri.removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_shared_folder_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.tickloom.neverSet")
    with pytest.raises(ValueError, match="all executors share"):
        workspace.get_shared_folder(spark)


def test_config_is_restored_and_session_values_override_defaults(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.tickloom.neverSet"]

    def get_config_values():
        return [spark.conf.get(key, None) for key in config_keys]

    with with_default_config(spark, dict.fromkeys(config_keys, 3)):
        assert get_config_values() == ["8", "3"]
    with configured(spark, dict.fromkeys(config_keys, 3)):
        assert get_config_values() == ["3", "3"]
    assert get_config_values() == ["8", None]
