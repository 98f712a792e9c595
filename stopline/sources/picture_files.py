"""Read and write individual image files, with one folder per camera."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stopline.sources.storage import Location


def read_image_folder(
    spark: SparkSession, folder: str, light: str | None = None
) -> DataFrame:
    """Read files at ``<folder>/<camera>/<name>`` into the ``frame_files`` schema, plus a ``path`` column.

    ``frame_no`` is the last number in the file name before the extension; ``captured_at`` is the modification time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    without_extension = F.regexp_replace("path", r"\.[^./]*\z", "")
    return files.select(
        F.regexp_extract("path", r"([^/]+)/[^/]+\z", 1).alias("camera_id"),
        F.regexp_extract(without_extension, r"(\d+)[^\d/]*\z", 1)
        .try_cast("bigint")
        .alias("frame_no"),
        F.col("modificationTime").alias("captured_at"),
        F.lit(light).cast("string").alias("run_light"),
        F.col("content").alias("file_bytes"),
        "path",
    )


def write_image_folder(images: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``<folder>/camera=<camera_id>/<file_name>`` directly from the executors."""
    uri = Location(images.sparkSession, folder).uri()

    def write_partition(rows: Iterable[Row]) -> None:
        filesystem, root = fs.FileSystem.from_uri(uri)
        last_created_dir = None
        for camera_id, file_name, content in rows:
            camera_dir = (
                f"{root}/no_camera"
                if camera_id is None
                else f"{root}/camera={quote(camera_id, safe='')}"
            )
            if camera_dir != last_created_dir:
                filesystem.create_dir(last_created_dir := camera_dir)
            with filesystem.open_output_stream(
                f"{camera_dir}/{quote(file_name, safe='')}", compression=None
            ) as file:
                file.write(content)

    images.select("camera_id", "file_name", "content").foreachPartition(write_partition)
