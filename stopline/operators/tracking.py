"""Track vehicles across frames.

A blob is assigned to the oldest active track whose centroid lies within the blob's width and height of its
top-left corner; otherwise it starts a new track. A track stays active for five frames after its last point.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopline.operators.shapes import FRAMES_PER_CHUNK
from stopline.scaling.joins import broadcast_if_small, join_lookup
from stopline.scaling.ordering import before_here
from stopline.scaling.relay import CHUNK_KEY, ScanResult, run_chunked_scan
from stopline.schemas import BLOB_KEY, BOX_COLUMNS, FRAME_KEY, TRACK_KEY
from stopline.settings import MAX_TRACK_AGE

POINT_FIELDS = ["seq", *BOX_COLUMNS, "cx", "cy"]

# State of an active track as of its latest point.
TRACK_STRUCT = "struct<track_id: bigint, seq: bigint, cx: int, cy: int, previous_cy: int, centre_y: double>"

_ASSIGNMENT_SCHEMA = "local_id bigint, p1 int, p2 int, previous_centre_y double"
_WARMUP_FRAMES = 250


class Tracker:
    """Maintains one camera's active tracks as ``TRACK_STRUCT`` tuples, oldest first.

    Negative ids mark tracks whose relative age is unverified. ``contests`` records each pair of these that
    matched the same blob, where the first was chosen only because it was assumed to be older.
    """

    def __init__(self, active_tracks: Iterable[Sequence] = (), next_id: int = 1):
        self.live = [tuple(track) for track in active_tracks]
        self.next_id = next_id
        self.contests: set[tuple[int, int]] = set()

    def expire(self, seq: int) -> None:
        """Evict tracks that are too old to match a blob in frame ``seq``."""
        min_seq = seq - MAX_TRACK_AGE
        self.live = [track for track in self.live if track[1] >= min_seq]

    def follow(self, points: Iterable[Sequence[int]]) -> list[tuple]:
        """Assign the next blobs, given as ``POINT_FIELDS``, to tracks.

        Returns, for each blob, its track's id, two previous ``cy`` values and previous box-centre y coordinate.
        """
        assignments, current_seq = [], None
        for seq, x, y, w, h, cx, cy in points:
            if seq != current_seq:
                self.expire(current_seq := seq)
            for index, (
                track_id,
                _,
                track_x,
                track_y,
                previous_cy,
                centre_y,
            ) in enumerate(self.live):
                if -w <= track_x - x <= w and -h <= track_y - y <= h:
                    self.live[index] = track_id, seq, cx, cy, track_y, y + h / 2
                    assignments.append((track_id, track_y, previous_cy, centre_y))
                    if track_id < -1:
                        self._note_contests(index, x, y, w, h)
                    break
            else:
                self.live.append((self.next_id, seq, cx, cy, None, y + h / 2))
                assignments.append((self.next_id, None, None, None))
                self.next_id += 1
        return assignments

    def _note_contests(self, index: int, x: int, y: int, w: int, h: int) -> None:
        for other_id, _, track_x, track_y, *_ in self.live[index + 1 :]:
            if other_id < 0 and abs(track_x - x) <= w and abs(track_y - y) <= h:
                self.contests.add((self.live[index][0], other_id))


def with_previous_positions(
    vehicles: DataFrame, chunk_frames: int = FRAMES_PER_CHUNK
) -> DataFrame:
    """Add previous track positions to deduplicated vehicle blobs, which is all that line-crossing checks need.

    ``p1`` and ``p2`` are the track's two previous ``cy`` values, and ``previous_centre_y`` is the y coordinate of
    its previous box centre. Even a camera with no gaps in traffic is processed in parallel, with
    ``chunk_frames`` frames per task. A track's ``local_id`` is valid only within its ``chunk``.
    """
    return _run_tracking_scan(vehicles, chunk_frames).results


def track_vehicles(
    vehicles: DataFrame, chunk_frames: int = FRAMES_PER_CHUNK
) -> DataFrame:
    """Add the positions from ``with_previous_positions`` and a ``track_id`` numbered from 1 per camera."""
    points, boundary_states = _run_tracking_scan(vehicles, chunk_frames)
    local_id = F.col("local_id")
    id_lookup = _resolve_global_track_ids(boundary_states).drop("stale", "state")
    inherited_id = F.element_at("inherited", local_id.cast("int"))
    track_id = (
        F.when(local_id > 0, F.col("earlier_tracks") + local_id)
        .otherwise(inherited_id)
        .alias("track_id")
    )
    joined = points.join(broadcast_if_small(id_lookup), CHUNK_KEY)
    return joined.select(*vehicles.columns, track_id, "p1", "p2", "previous_centre_y")


def match_blobs_to_tracks(vehicles: DataFrame, tracks: DataFrame) -> DataFrame:
    """Match blobs to known ``(camera_id, seq, track_id, tx, ty)`` positions without updating the tracks.

    Returns each blob's match count and lowest matching id. The join is limited to tracks in the blob's
    own frame, which fits at most 200 vehicles.
    """
    is_near = F.expr("abs(bigint(x) - tx) <= w and abs(bigint(y) - ty) <= h")
    same_frame = [
        F.col(f"blob.{column}") == F.col(f"track.{column}") for column in FRAME_KEY
    ]
    matched = vehicles.alias("blob").join(
        tracks.alias("track"), [*same_frame, is_near], "left"
    )
    return matched.groupBy([f"blob.{column}" for column in BLOB_KEY]).agg(
        F.min("track_id").alias("track_id"), F.count("track_id").alias("n_matches")
    )


def expire_tracks(points: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return the tracks that have expired as of their camera's latest frame in ``blobs``."""
    point = F.struct("seq", "blob_idx", "cx", "cy")
    tracks = points.groupBy(TRACK_KEY).agg(
        F.min(point).alias("first"),
        F.max(point).alias("last"),
        F.count("*").alias("n_points"),
    )
    latest_frames = blobs.groupBy("camera_id").agg(F.max("seq").alias("now"))
    expired = join_lookup(tracks, latest_frames, "camera_id", "inner").where(
        f"now - last.seq > {MAX_TRACK_AGE}"
    )
    aliases = {"seq": "seq", "cx": "x", "cy": "y"}
    endpoint_exprs = [
        f"{end}.{field} as {end}_{name}"
        for end in ("first", "last")
        for field, name in aliases.items()
    ]
    return expired.selectExpr(
        *TRACK_KEY,
        *endpoint_exprs,
        "n_points",
        f"last.seq + {MAX_TRACK_AGE + 1} as ended_seq",
    )


def build_track_history(points: DataFrame) -> DataFrame:
    """Return each point with the centroids of all preceding points in its track, oldest first.

    A track's last row holds its whole path, so the output grows quadratically with track length.
    Filter ``points`` to the tracks of interest if vehicles may stay in view for hours.
    """
    history_window = before_here(
        Window.partitionBy(TRACK_KEY).orderBy("seq", "blob_idx")
    )
    with_history = points.withColumn(
        "history", F.collect_list(F.struct("cx", "cy")).over(history_window)
    )
    return with_history.select(
        *BLOB_KEY, "track_id", F.size("history").alias("n_earlier"), "history"
    )


def _run_tracking_scan(vehicles: DataFrame, chunk_frames: int) -> ScanResult:
    if chunk_frames <= MAX_TRACK_AGE:
        raise ValueError(
            f"A chunk must be longer than the {MAX_TRACK_AGE} frames that a track can go unseen"
        )

    def find_stale_chunks(boundary_states: DataFrame) -> DataFrame:
        return (
            _resolve_global_track_ids(boundary_states)
            .where("stale")
            .select(*CHUNK_KEY, "state")
        )

    scan = _TrackScan(vehicles.drop("camera_id").schema)
    return run_chunked_scan(
        vehicles,
        scan,
        chunk_frames,
        min(_WARMUP_FRAMES, chunk_frames),
        review=find_stale_chunks,
    )


class _BoundaryState(NamedTuple):
    """The active ``tracks`` at a chunk boundary, without ids and with frame numbers relative to that boundary.

    A chunk's final state also holds their local ``ids``, how many tracks it ``opened``, and its tracker's ``contests``.
    """

    tracks: Sequence[list] = ()
    ids: Sequence[int] = ()
    opened: int = 0
    contests: Sequence[Sequence[int]] = ()

    @classmethod
    def load(cls, state: bytes | None) -> _BoundaryState:
        return cls(*json.loads(state or "[]"))

    def dump(self) -> bytes:
        return json.dumps(self).encode()


class _TrackScan:
    """Runs the tracker on one chunk. New tracks get local ids from 1; the n inherited tracks get -n to -1."""

    def __init__(self, blob_schema: StructType):
        assignment_schema = StructType.fromDDL(_ASSIGNMENT_SCHEMA)
        self.order = ["seq", "blob_idx"]
        self.gives = StructType(blob_schema.fields + assignment_schema.fields)
        self.placement = to_arrow_schema(assignment_schema)

    def guess(self, warmup_rows: pa.Table, end: int) -> bytes | None:
        return self.run(warmup_rows, None, end, end)[1]

    def run(
        self, rows: pa.Table, state: bytes | None, start: int, end: int
    ) -> tuple[pa.Table, bytes | None]:
        inherited = _BoundaryState.load(state).tracks
        numbered = enumerate(inherited, -len(inherited))
        tracker = Tracker(
            (local_id, start + offset, *rest) for local_id, (offset, *rest) in numbered
        )
        assignments = tracker.follow(
            zip(*(rows[name].to_numpy().tolist() for name in POINT_FIELDS))
        )
        for field, values in zip(self.placement, zip(*assignments)):
            rows = rows.append_column(field, pa.array(values, field.type))
        tracker.expire(end)
        tracks = [[seq - end, *rest] for _, seq, *rest in tracker.live]
        ids = [track[0] for track in tracker.live]
        return (
            rows,
            _BoundaryState(
                tracks, ids, tracker.next_id - 1, sorted(tracker.contests)
            ).dump(),
        )


def _resolve_global_track_ids(boundary_states: DataFrame) -> DataFrame:
    """Resolve the global ids of inherited tracks by scanning each camera's chunks in order, one small row per chunk.

    Older tracks have lower ids, so the ids also give the correct order. A chunk that started with the right tracks in
    another order is ``stale`` only if that changed a tie-break, so cars parked for weeks need no extra pass.
    """
    output_schema = StructType.fromDDL(
        "camera_id string, chunk bigint, earlier_tracks bigint, inherited array<bigint>, stale boolean, state binary"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def resolve_camera_chunks(chunks: pa.Table) -> pa.Table:
        records, active_tracks, id_offset, next_chunk = [], {}, 0, None
        for row in chunks.sort_by("chunk").to_pylist():
            initial, final = (
                _BoundaryState.load(row["handover"][side]) for side in ("taken", "left")
            )
            expected_tracks = (
                dict(sorted(active_tracks.items()))
                if row["chunk"] == next_chunk
                else {}
            )
            state, ids = _BoundaryState(list(expected_tracks.values())).dump(), []
            is_stale = len(expected_tracks) != len(initial.tracks)
            for track in initial.tracks:
                ids.append(
                    next(
                        (
                            track_id
                            for track_id, expected in expected_tracks.items()
                            if expected == track
                        ),
                        id_offset + 1,
                    )
                )
                if expected_tracks.pop(ids[-1], None) is None:
                    is_stale, id_offset = True, id_offset + 1
            is_stale |= any(
                ids[matched_id] > ids[other_id]
                for matched_id, other_id in final.contests
            )
            records.append(
                (row["camera_id"], row["chunk"], id_offset, ids, is_stale, state)
            )
            active_tracks = {
                id_offset + local_id if local_id > 0 else ids[local_id]: track
                for local_id, track in zip(final.ids, final.tracks)
            }
            id_offset, next_chunk = id_offset + final.opened, row["chunk"] + 1
        return pa.table(list(zip(*records)), schema=arrow_schema)

    return boundary_states.groupBy("camera_id").applyInArrow(
        resolve_camera_chunks, output_schema
    )
