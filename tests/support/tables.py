"""Helpers for building small test tables from dicts. Omitted columns default to null."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopline.schemas import TABLE_SCHEMAS
from stopline.sources.streams import read_table_stream

START = datetime(2025, 3, 9, tzinfo=UTC)

CAMERAS = [
    {"id": "still", "detector": "red_light"},
    {
        "id": "lively",
        "detector": "red_light",
        "diff_threshold": 6,
        "dynamic_baseline": True,
    },
    {"id": "oneway", "detector": "direction"},
    {"id": "ramp", "detector": "direction"},
    {"id": "idle"},
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_blob(
    camera: str, seq: int, cx: int, cy: int, blob_idx: int = 0, **other: object
) -> dict:
    """Build a vehicle-sized square blob centred on ``(cx, cy)``. The light defaults to red."""
    geometry = {
        "x": cx - 25,
        "y": cy - 25,
        "w": 50,
        "h": 50,
        "area": 2401.0,
        "cx": cx,
        "cy": cy,
    }
    return {
        "camera_id": camera,
        "seq": seq,
        "blob_idx": blob_idx,
        "light": "Red",
        **geometry,
        **other,
    }


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows))


def save_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def load_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_into_thirds(rows: Sequence[dict]) -> list[Sequence[dict]]:
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


class FileStreamHarness:
    """A streaming source directory read one file per micro-batch, with sibling checkpoint and target directories."""

    def __init__(self, spark: SparkSession, base_dir: Path, name: str):
        self.spark = spark
        self.name = name
        self.path = base_dir / "inbox"
        self.checkpoint = str(base_dir / "checkpoint")
        self.target = str(base_dir / "target")
        self.path.mkdir(parents=True)
        self.delivered, self.opened = 0, time.time()

    def deliver(self, *batches: Iterable[dict]) -> DataFrame:
        """Write one Parquet file per batch and return the streaming DataFrame."""
        for rows in batches:
            staging_path = self.path.with_name("unfinished")
            pq.write_table(_to_arrow_table(self.name, rows), staging_path)
            os.utime(staging_path, (self.opened, self.opened + self.delivered))
            staging_path.rename(self.path / f"{self.delivered}.parquet")
            self.delivered += 1
        return read_table_stream(
            self.spark, str(self.path), self.name, files_per_batch=1
        )

    def crash_before_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )
