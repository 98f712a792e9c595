"""Streaming jobs over detected blobs, for sites that run their own object detector.

Each camera's frames must arrive in order across micro-batches, and a frame must not span batches. Order within a
batch does not matter. Late rows are recorded separately. Rules are applied before the shuffle, so only hits, vehicles
and each camera's latest frame are shuffled, packed into a few columnar bundles. State retains only active tracks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from stopline.functions import rules
from stopline.operators.cameras import attach_camera_config
from stopline.operators.crossings import label_hits
from stopline.operators.shapes import count_frames_and_hits
from stopline.operators.tracking import POINT_FIELDS, TRACK_STRUCT, Tracker
from stopline.scaling.joins import broadcast_if_small, union_all
from stopline.scaling.tasks import preaggregate_batches
from stopline.schemas import BLOB_KEY, BOX_COLUMNS, TRACK_KEY
from stopline.settings import DIRECTION, RED_LIGHT
from stopline.sources.sinks import read_appended, read_upserted, snapshot_upserts
from stopline.streaming.batches import publish_each_batch

_BLOB_SCHEMA = "camera_id string, seq bigint, blob_idx int, x int, y int, w int, h int"
_LATE_FIELD = f"late struct<{_BLOB_SCHEMA}, ts timestamp>"
_VIOLATION_STATE_SCHEMA = (
    f"last_seq bigint, violations bigint, tracks array<{TRACK_STRUCT}>"
)
_TRACK_OUTPUT_SCHEMA = """camera_id string, track_id bigint, first_seq bigint, last_seq bigint, n_points bigint,
    last_x int, last_y int, ended boolean"""
_TRACK_STATE_SCHEMA = f"""last_seq bigint, next_id bigint, tracks array<{TRACK_STRUCT}>,
    extents array<struct<first_seq: bigint, n_points: bigint>>"""

# Sentinel for a null timestamp, because pandas converts integer columns with nulls to floats and loses precision.
_NULL_TIMESTAMP = -(2**63)


def start_blob_violations(
    blobs: DataFrame,
    cameras: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends red-light and direction violations to ``target``.

    Rows at or before their camera's last processed frame are duplicates or arrived too late to be tracked. They
    are stored in the same table and can be read with ``read_late_blobs``.
    """
    detector = F.col("detector")
    enriched_df = attach_camera_config(blobs, cameras)
    flagged_df = enriched_df.select(
        "camera_id",
        "blob_idx",
        *POINT_FIELDS,
        "down_line",
        F.coalesce(F.unix_micros("ts"), F.lit(_NULL_TIMESTAMP)).alias("micros"),
        F.coalesce(
            (detector == RED_LIGHT) & rules.runs_red_light(), F.lit(False)
        ).alias("hit"),
        ((detector == DIRECTION) & rules.is_vehicle(DIRECTION)).alias("tracked"),
    )
    output_schema = (
        f"{_BLOB_SCHEMA}, running_count bigint, micros bigint, tracked boolean"
    )
    violations_df = _apply_with_camera_state(
        flagged_df,
        ["hit", "tracked"],
        _find_violations,
        output_schema,
        _VIOLATION_STATE_SCHEMA,
    )
    output_df = violations_df.select(
        *violations_df.drop("micros", "tracked").columns,
        F.timestamp_micros(F.nullif("micros", F.lit(_NULL_TIMESTAMP))).alias("ts"),
        F.when(F.col("tracked"), DIRECTION).otherwise(RED_LIGHT).alias("detector"),
    )
    return _publish_with_late_rows(output_df, enriched_df, target, checkpoint, every)


def read_blob_violations(spark: SparkSession, target: str) -> DataFrame:
    """Read the violations detected so far, with labels and a running count per camera."""
    output_df = read_appended(
        spark,
        target,
        f"{_BLOB_SCHEMA}, running_count bigint, ts timestamp, detector string",
    )
    return label_hits(output_df.where("detector is not null"))


def read_late_blobs(spark: SparkSession, target: str) -> DataFrame:
    """Read the late rows that the violation or track job recorded in ``target``."""
    return (
        read_appended(spark, target, _LATE_FIELD)
        .dropna()
        .select("late.*")
        .select(*BLOB_KEY, "ts", *BOX_COLUMNS)
    )


def start_track_table(
    blobs: DataFrame,
    cameras: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the tracks of direction cameras into ``target`` as they grow or end, and record late rows."""
    enriched_df = attach_camera_config(blobs, cameras, DIRECTION)
    points = enriched_df.select(
        "camera_id",
        "blob_idx",
        *POINT_FIELDS,
        rules.is_vehicle(DIRECTION).alias("tracked"),
    )
    changes = _apply_with_camera_state(
        points, ["tracked"], _update_tracks, _TRACK_OUTPUT_SCHEMA, _TRACK_STATE_SCHEMA
    )
    write_snapshot = partial(
        snapshot_upserts, blobs.sparkSession, target, _TRACK_OUTPUT_SCHEMA, TRACK_KEY
    )
    return _publish_with_late_rows(
        changes, enriched_df, target, checkpoint, every, write_snapshot
    )


def read_track_table(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest state of every track, active or ended."""
    return read_upserted(spark, target, _TRACK_OUTPUT_SCHEMA, TRACK_KEY).where(
        "track_id is not null"
    )


def start_batch_summary(
    blobs: DataFrame,
    cameras: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Log frame and red-light hit counts per camera for each micro-batch. A replayed batch is logged only once."""
    return publish_each_batch(
        blobs,
        target,
        checkpoint,
        every,
        make=lambda batch_df, _: count_frames_and_hits(batch_df, cameras),
    )


def read_batch_summary(spark: SparkSession, target: str) -> DataFrame:
    """Aggregate the batch log into per-camera totals, which reconcile with the input."""
    entries = read_appended(
        spark, target, "camera_id string, n_frames bigint, n_violations bigint"
    )
    return entries.groupBy("camera_id").agg(
        F.sum("n_frames").alias("n_frames"),
        F.sum("n_violations").alias("n_violations"),
        F.count("*").alias("n_batches"),
    )


def _apply_with_camera_state(
    blobs: DataFrame,
    flag_cols: list[str],
    state_func: Callable,
    result_schema: str,
    state_schema: str,
) -> DataFrame:
    """Apply ``state_func`` to each camera's flagged blobs and latest frame.

    A camera with existing state also emits a row whose ``finished`` column is its last frame from earlier batches.
    """
    output_schema = StructType.fromDDL(result_schema).add("finished", "long")

    def filter_flagged_or_latest(table: pa.Table) -> pa.Table:
        cameras = table["camera_id"].combine_chunks().dictionary_encode()
        seqs = table["seq"].to_numpy()
        max_seqs = np.full(len(cameras.dictionary), np.iinfo(np.int64).min)
        np.maximum.at(max_seqs, cameras.indices, seqs)
        return table.filter(
            reduce(
                pc.or_kleene,
                table.select(flag_cols).columns,
                pa.array(seqs == max_seqs[cameras.indices]),
            )
        )

    def process_camera(
        key: tuple, bundles: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.exists:
            yield pd.DataFrame(
                [
                    dict.fromkeys(output_schema.names)
                    | {"camera_id": key[0], "finished": state.get[0]}
                ]
            )
        yield from (
            results.assign(finished=None) for results in state_func(key, bundles, state)
        )

    by_camera = preaggregate_batches(
        blobs, "camera_id", filter_flagged_or_latest
    ).groupBy("camera_id")
    return by_camera.applyInPandasWithState(
        process_camera,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _publish_with_late_rows(
    results: DataFrame,
    blobs: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None,
    after_publish: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that publishes ``results`` together with any late blobs.

    All blobs also bypass the stateful operator, without a shuffle, so that late rows can be identified downstream.
    """

    def with_late_rows(batch_df: DataFrame, _: int) -> DataFrame:
        high_water_marks = broadcast_if_small(
            batch_df.select("camera_id", "finished").dropna()
        )
        candidates_df = batch_df.select("late", "late.camera_id").join(
            high_water_marks, "camera_id"
        )
        late_df = candidates_df.where("late.seq <= finished").select("late").distinct()
        return union_all(
            [
                batch_df.where("late is null and finished is null").drop("finished"),
                late_df,
            ]
        )

    blob_struct = F.struct(
        *BLOB_KEY, *BOX_COLUMNS, F.col("ts").cast("timestamp").alias("ts")
    ).alias("late")
    combined_df = union_all([results, blobs.select(blob_struct)])
    return publish_each_batch(
        combined_df,
        target,
        checkpoint,
        every,
        make=with_late_rows,
        then=after_publish,
        persist=True,
    )


class _CameraBatch:
    """One camera's rows in a micro-batch, sorted, deduplicated and stored as NumPy arrays in ``columns``."""

    def __init__(self, bundles: Iterator[pd.DataFrame], last_seq: int | None):
        bundles_pdf = pd.concat(bundles).drop(columns="camera_id")
        columns = {
            name: np.concatenate(chunks.to_numpy())
            for name, chunks in bundles_pdf.items()
        }
        seq = columns["seq"]
        blob_idx = columns["blob_idx"]
        order = np.lexsort((blob_idx, seq))
        unique_indices = order[
            np.append(
                True, (np.diff(seq[order]) != 0) | (np.diff(blob_idx[order]) != 0)
            )
        ]
        self.columns = {
            name: values[unique_indices] for name, values in columns.items()
        }

        high_water_mark = int(seq.min()) - 1 if last_seq is None else last_seq
        self.last_seq = max(high_water_mark, int(seq.max()))
        self.late = self.columns["seq"] <= high_water_mark
        self.to_track = self.columns["tracked"] & ~self.late

    def points(self) -> Iterator[tuple]:
        """Return the tracker's input tuples for the rows selected by ``to_track``."""
        return zip(
            *(self.columns[name][self.to_track].tolist() for name in POINT_FIELDS)
        )


def _find_violations(
    key: tuple, bundles: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    last_seq, violation_count, tracks = state.get if state.exists else (None, 0, [])
    batch = _CameraBatch(bundles, last_seq)
    tracker = Tracker(tracks)
    is_hit = batch.columns["hit"] & ~batch.late
    if assignments := tracker.follow(batch.points()):
        _, p1, p2, _ = np.array(assignments, float).T
        is_hit[batch.to_track] = rules.crossed_down(
            {"p1": p1, "p2": p2, "down_line": batch.columns["down_line"][0]}.get
        )
    state.update((batch.last_seq, violation_count + int(is_hit.sum()), tracker.live))

    if is_hit.any():
        hits = {
            name: batch.columns[name][is_hit]
            for name in ("seq", "blob_idx", *BOX_COLUMNS, "micros", "tracked")
        }
        yield pd.DataFrame(
            {
                "camera_id": key[0],
                **hits,
                "running_count": violation_count + is_hit.cumsum()[is_hit],
            }
        )


def _update_tracks(
    key: tuple, bundles: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    last_seq, next_id, tracks, extents = (
        state.get if state.exists else (None, 1, [], [])
    )
    batch = _CameraBatch(bundles, last_seq)
    tracker = Tracker(tracks, next_id)
    track_stats = {
        track_id: (*extent, seq, cx, cy)
        for (track_id, seq, cx, cy, *_), extent in zip(tracks, extents)
    }
    for (seq, _, _, _, _, cx, cy), (track_id, _, _, _) in zip(
        batch.points(), tracker.follow(batch.points())
    ):
        first_seq, n_points = (
            track_stats[track_id][:2] if track_id in track_stats else (seq, 0)
        )
        track_stats[track_id] = first_seq, n_points + 1, seq, cx, cy
    tracker.expire(batch.last_seq)
    active_ids = [track_id for track_id, *_ in tracker.live]
    state.update(
        (
            batch.last_seq,
            tracker.next_id,
            tracker.live,
            [track_stats[track_id][:2] for track_id in active_ids],
        )
    )

    if track_stats:
        changes = [
            (*key, track_id, *stats, track_id not in active_ids)
            for track_id, stats in track_stats.items()
        ]
        columns = [
            *TRACK_KEY,
            "first_seq",
            "n_points",
            "last_seq",
            "last_x",
            "last_y",
            "ended",
        ]
        yield pd.DataFrame(changes, columns=columns)
