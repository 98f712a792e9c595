"""Table-driven camera configuration, so that no code branches on a camera's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.settings import CAMERA_DEFAULTS, DETECTORS


def camera_config(cameras: DataFrame, *detectors: str) -> DataFrame:
    """Return ``camera_id``, ``detector`` and all settings for cameras using the given detectors (default: all)."""
    existing_cols = set(cameras.columns)
    settings = [
        (
            f"coalesce({name}, {default}) as {name}"
            if name in existing_cols
            else f"{default} as {name}"
        )
        for name, default in CAMERA_DEFAULTS.items()
    ]
    matching_cameras = cameras.filter(F.col("detector").isin(*(detectors or DETECTORS)))
    return matching_cameras.selectExpr("id as camera_id", "detector", *settings)


def attach_camera_config(
    df: DataFrame, cameras: DataFrame, *detectors: str
) -> DataFrame:
    """Join rows to their camera's configuration, keeping only cameras using the given detectors (default: all)."""
    return df.join(camera_config(cameras, *detectors), "camera_id")


def filter_by_detector(df: DataFrame, cameras: DataFrame, *detectors: str) -> DataFrame:
    """Keep only rows from cameras using the given detectors (default: all)."""
    return df.join(camera_config(cameras, *detectors), "camera_id", "left_semi")


def camera_settings(*extra_cols: str) -> Column:
    """Pack the joined camera configuration and any ``extra_cols`` into one struct, for steps that run in Python."""
    return F.struct("detector", *CAMERA_DEFAULTS, *extra_cols).alias("camera")
