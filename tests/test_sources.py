"""Tests for sources, sinks and the shared checkpoint directory."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stopline.jobs.registry import load_exports
from stopline.schemas import REGISTRY_TABLES
from stopline.session import build_session
from stopline.sources import sinks, storage, streams
from stopline.sources.exports import write_export
from stopline.sources.picture_files import read_image_folder
from stopline.sources.tables import conform_to_schema, read_table
from tests.support.compare import assert_same_rows, configured, rows
from tests.support.tables import save_tables


@pytest.mark.parametrize("dialect", ["json", "csv"])
def test_exports_round_trip_losslessly(spark, awkward_dir, tmp_path, dialect):
    for name in REGISTRY_TABLES:
        write_export(
            read_table(spark, awkward_dir, name),
            f"{tmp_path}/{name}.{dialect}",
            dialect,
        )
    for name, loaded in load_exports(
        spark, str(tmp_path), f"{tmp_path}/typed", dialect=dialect
    ).items():
        assert_same_rows(loaded, read_table(spark, awkward_dir, name))
    assert spark.read.parquet(f"{tmp_path}/typed/unfit_rows.parquet").isEmpty()


def test_rows_with_schema_mismatches_are_reported(spark, tmp_path):
    lines = [
        '{"id": 1, "rule_name": "Parking", "fine": 5}',
        '{"id": "two", "rule_name": "Speeding"}',
    ]
    Path(tmp_path, "road_rules.json").write_text("\n".join(lines))
    loaded = load_exports(spark, str(tmp_path), str(tmp_path), names=["road_rules"])
    assert rows(loaded["road_rules"]) == [(1, "Parking", 5.0)]
    assert rows(spark.read.parquet(f"{tmp_path}/unfit_rows.parquet")) == [
        (lines[1], "road_rules")
    ]


def test_loosely_typed_table_is_cast_to_declared_schema(spark):
    raw_rules = spark.createDataFrame(
        [("7", "free", "x")], "ID string, FINE string, note string"
    )
    assert rows(conform_to_schema(raw_rules, "road_rules")) == [(7, None, None)]


def test_read_table_uses_latest_directory_containing_table(spark, tmp_path):
    base_dir = save_tables(tmp_path / "base", cars=[{"id": 1}], cameras=[{"id": "a"}])
    version_dirs = [
        save_tables(tmp_path / f"v{car}", cars=[{"id": car}]) for car in (2, 3)
    ]
    assert [
        rows(read_table(spark, base_dir, name, version_dirs), "id")
        for name in ("cars", "cameras")
    ] == [[(3,)], [("a",)]]
    with pytest.raises(FileNotFoundError):
        read_table(spark, base_dir, "cars", [f"{tmp_path}/mistyped"])


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    with pytest.raises(PySparkException):
        sinks.write_once(
            spark.range(99).filter(F.assert_true(F.col("id") < 98).isNull()),
            f"{tmp_path}/table",
        )
    assert not Path(tmp_path, "table").exists()
    assert [
        sinks.write_once(spark.range(n), f"{tmp_path}/table").count() for n in (3, 3)
    ] == [3, 3]
    with pytest.raises(FileExistsError, match="another request"):
        sinks.write_once(spark.range(1, 4), f"{tmp_path}/table")


def test_write_once_rejects_existing_non_table_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        sinks.write_once(spark.range(3), str(tmp_path))


def test_append_inserts_only_new_keys_and_ignores_uncommitted_files(spark, tmp_path):
    def append_keys(*keys):
        records = [(key, date(2025, 3, key) if key % 3 else None) for key in keys]
        return sinks.append_new_rows(
            spark.createDataFrame(records, "key int, day date"),
            str(tmp_path),
            ["key"],
            "day",
        )

    assert append_keys(1, 1, 3) == 2
    shutil.copytree(
        tmp_path / "day=2025-03-01",
        tmp_path / "_temporary/0/task_1_0001_m_000000/day=2025-03-09",
    )
    assert [append_keys(), append_keys(1, 2, 3, 6), append_keys(2, 6)] == [0, 2, 0]
    assert rows(spark.read.parquet(str(tmp_path)), "key") == [(1,), (2,), (3,), (6,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_session_defaults_do_not_override_user_config(spark):
    with configured(spark, {"spark.sql.parquet.columnarReaderBatchSize": "16"}):
        assert (
            build_session().conf.get("spark.sql.parquet.columnarReaderBatchSize")
            == "16"
        )
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "1024"


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage._get_fallback_folder(Mock(master="yarn", getCheckpointDir=lambda: None))


def test_read_image_folder_parses_camera_and_frame_number_from_path(spark, tmp_path):
    for name in ("cam_01/take2_0017.png", "main street/3.mp4", "cam_01/notes.txt"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"content")
    actual = rows(
        read_image_folder(spark, str(tmp_path), "red"),
        "camera_id",
        "frame_no",
        "run_light",
    )
    assert actual == [
        ("cam_01", None, "red"),
        ("cam_01", 17, "red"),
        ("main street", 3, "red"),
    ]


def test_kafka_address_parsing_and_column_mapping(spark, empty_dir):
    assert streams.parse_kafka_address("kafka://a:9092,b:9092/frames") == (
        "a:9092,b:9092",
        "frames",
    )
    assert streams.parse_kafka_address("/data/frames") is None
    with pytest.raises(ValueError):
        streams.parse_kafka_address("kafka://a:9092")
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    renamed = streams.from_kafka_columns(spark.createDataFrame([], kafka_schema))
    assert renamed.schema == read_table(spark, empty_dir, "frame_messages").schema
