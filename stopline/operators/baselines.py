"""Vehicle detection for red-light cameras by differencing each frame against a baseline image of the road.

A frame replaces the baseline only while the approach zone is empty, unless the camera sets ``dynamic_baseline``.
Each result therefore depends on earlier frames, so the frames are processed with ``run_chunked_scan``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from stopline.functions import rules
from stopline.imaging import codec, motion
from stopline.imaging.codec import Decoder
from stopline.imaging.regions import Region, find_outer_regions
from stopline.operators.cameras import attach_camera_config, camera_settings
from stopline.scaling.relay import run_chunked_scan
from stopline.scaling.tasks import with_computed_column
from stopline.schemas import SHAPE_SCHEMA
from stopline.settings import RED_LIGHT

CHUNK_FRAMES = 512
_BASELINE_SAMPLE_SIZE = 9


class Baseline:
    """Holds the packed, preprocessed reference image that a camera's next frame is compared against."""

    def __init__(self, camera: dict, packed: bytes | None = None):
        self.camera, self.packed = camera, packed

    def compare(self, packed_frame: bytes) -> tuple[np.ndarray, list[Region]]:
        """Return the motion mask and vehicles of the next preprocessed frame, updating the baseline if allowed.

        The first frame has no baseline to compare against, so it yields no vehicles.
        """
        baseline = codec.unpack(self.packed or packed_frame)
        _, mask = motion.motion_mask(
            codec.unpack(packed_frame), baseline, self.camera["diff_threshold"]
        )
        vehicles = [
            region
            for region in find_outer_regions(mask)
            if rules.is_vehicle(RED_LIGHT, self._fields(region))
        ]
        if self.camera["dynamic_baseline"] or not any(
            rules.in_approach_zone(self._fields(v)) for v in vehicles
        ):
            self.packed = packed_frame
        return mask, vehicles

    def _fields(self, region: Region) -> rules.FieldGetter:
        return {**self.camera, **region._asdict()}.get


def red_light_blobs(
    frames: DataFrame,
    cameras: DataFrame,
    chunk_frames: int = CHUNK_FRAMES,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Replace the ``picture`` of sequenced red-light frames with one row per vehicle, in preprocessed coordinates."""

    def preprocess_and_pack(picture: bytes | None) -> bytes | None:
        frame = motion.decode_full_frame(picture, decoder)
        return None if frame is None else codec.pack(motion.preprocess_frame(frame))

    def prepare(rows: DataFrame) -> DataFrame:
        return with_computed_column(
            rows, "working", BinaryType(), preprocess_and_pack, F.col("picture")
        ).drop("picture")

    red_light_frames = attach_camera_config(frames, cameras, RED_LIGHT).select(
        *frames.columns, camera_settings()
    )
    scan = _BaselineScan(frames.drop("camera_id", "picture").schema)
    return run_chunked_scan(
        red_light_frames,
        scan,
        chunk_frames,
        lead_in_frames=chunk_frames // 8,
        prepare=prepare,
    ).results.drop("chunk")


class _BaselineScan:
    """Scans one chunk, skipping frames without a preprocessed image. The state is the packed baseline."""

    def __init__(self, frame_schema: StructType):
        shape_schema = StructType.fromDDL(SHAPE_SCHEMA)
        self.order = ["seq"]
        self.gives = StructType(frame_schema.fields + shape_schema.fields)
        self.frame_columns = frame_schema.names
        self.shape_schema = to_arrow_schema(shape_schema)

    def guess(self, lead_in: pa.Table, until: int) -> bytes | None:
        """Estimate the baseline by replaying the lead-in frames from a median image, which filters out passing cars."""
        images = lead_in["working"].drop_null().to_pylist()
        if not images:
            return None
        sample = [
            codec.unpack(image)
            for image in images[:: max(1, len(images) // _BASELINE_SAMPLE_SIZE)]
        ]
        baseline = Baseline(
            lead_in["camera"][0].as_py(),
            codec.pack(np.median(sample, axis=0).astype(np.uint8)),
        )
        for image in images:
            baseline.compare(image)
        return baseline.packed

    def run(
        self, rows: pa.Table, state: bytes | None, start: int, until: int
    ) -> tuple[pa.Table, bytes | None]:
        baseline = Baseline(rows["camera"][0].as_py(), state)
        row_indices = []
        blobs = []
        for row_idx, packed_frame in enumerate(rows["working"]):
            if packed_frame.is_valid:
                _, vehicles = baseline.compare(packed_frame.as_py())
                row_indices += [row_idx] * len(vehicles)
                blobs += [
                    {"blob_idx": index, **region._asdict()}
                    for index, region in enumerate(vehicles)
                ]
        frames = rows.select(self.frame_columns).take(pa.array(row_indices, pa.int32()))
        blob_table = pa.Table.from_pylist(blobs, self.shape_schema)
        return (
            pa.Table.from_arrays(frames.columns + blob_table.columns, self.gives.names),
            baseline.packed,
        )
