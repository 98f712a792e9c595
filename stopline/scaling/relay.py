"""Exact, parallel execution of a stateful scan over each camera's frames.

A camera's timeline is split into chunks that run in parallel. Each chunk estimates its initial state
from the frames just before it. A join then compares each estimate with the previous chunk's final
state, and only mismatched chunks are rerun. Road scene state is short-lived, so a timeline of any length
converges to the result of a sequential scan in a few passes. If an incorrect state keeps propagating,
later passes run increasingly long spans of chunks sequentially, keeping the number of passes logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopline.functions.times import floor_div
from stopline.scaling.joins import broadcast_if_small, union_all
from stopline.scaling.tasks import repartition_across_cores
from stopline.sources.storage import materialize, release

CHUNK_KEY = ["camera_id", "chunk"]

# One metadata row per chunk records its initial state (taken), its final state (left), and the number of
# consecutive chunks over which the final state has been unchanged (age).
_BOOKKEEPING = "camera_id string, chunk bigint, handover struct<taken: binary, left: binary, age: bigint>"
_REACH_PER_AGE = 3
_SPAN_GROWTH = 4
_FEW_CHUNKS = 1000


class StatefulScan(Protocol):
    """An ordered scan over one camera's rows. States are bytes, and are equal if they produce equal results."""

    order: list[str]
    gives: StructType

    def guess(self, lead_in: pa.Table, until: int) -> bytes | None:
        """Estimate the state at the start of frame ``until`` from the rows just before it."""

    def run(
        self, rows: pa.Table, state: bytes | None, start: int, until: int
    ) -> tuple[pa.Table, bytes | None]:
        """Return the results and final state for frames in ``[start, until)``. A None state starts from scratch."""


class ScanResult(NamedTuple):
    """A scan's ``results`` and each chunk's ``handover``: its initial (``taken``) and final (``left``) state."""

    results: DataFrame
    handovers: DataFrame


def run_chunked_scan(
    rows: DataFrame,
    scan: StatefulScan,
    chunk_frames: int,
    lead_in_frames: int,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    review: Callable[[DataFrame], DataFrame] | None = None,
) -> ScanResult:
    """Run a stateful scan over rows with ``camera_id`` and ``seq``. The results include a ``chunk`` column.

    An empty chunk resets the state for the next one. Put expensive per-row work in ``prepare``: later passes
    apply it only to the chunks being rerun, repartitioned across all cores. If different states can produce
    equal results, pass a ``review`` callback that takes the handovers and returns the chunks to rerun, each
    with its initial ``state``.
    """
    schema = StructType(
        StructType.fromDDL(_BOOKKEEPING).fields + scan.gives.fields
    ).toNullable()
    runner = _ChunkRunner(scan, chunk_frames, to_arrow_schema(schema))
    chunk_id, lead_in_chunk_id = (
        floor_div(F.col("seq") + offset, chunk_frames) for offset in (0, lead_in_frames)
    )
    with_lead_ins = (prepare(rows) if prepare else rows).withColumn(
        "chunk", F.explode(F.sequence(chunk_id, lead_in_chunk_id))
    )
    first_pass = materialize(
        _group_by_chunk(with_lead_ins, 1).applyInArrow(
            lambda chunk: runner.run(chunk, None), schema
        )
    )
    # If the results include every input column, reruns reuse them, already chunked, instead of recomputing the input.
    includes_input = prepare is None and set(rows.columns) <= set(schema.names)
    source = (
        first_pass.where("handover is null").select(*rows.columns, "chunk")
        if includes_input
        else rows.withColumn("chunk", chunk_id)
    )

    passes = [first_pass.withColumn("pass", F.lit(0))]
    span_size = 1
    to_release = []
    handovers = _get_boundary_states(passes[0])
    while not (stale_chunks := (review or _find_stale_chunks)(handovers)).isEmpty():
        rerun_seeds = (
            stale_chunks.withColumn("age", F.lit(0))
            if review
            else _get_rerun_seeds(stale_chunks)
        )
        seeds = materialize(
            _extend_seeds_to_span_end(rerun_seeds, handovers, span_size)
        )
        rerun_rows = _only_chunks(source, seeds.select(CHUNK_KEY))
        if prepare:
            rerun_rows = prepare(repartition_across_cores(rerun_rows))
        cogrouped = _group_by_chunk(rerun_rows, span_size).cogroup(
            _group_by_chunk(seeds, span_size)
        )
        rerun_results = cogrouped.applyInArrow(
            lambda chunk, seed: runner.run(chunk, seed.to_pylist()[0]), schema
        )
        passes.append(materialize(rerun_results).withColumn("pass", F.lit(len(passes))))
        handovers = materialize(
            handovers.join(seeds, CHUNK_KEY, "left_anti").union(
                _get_boundary_states(passes[-1])
            )
        )
        if (
            len(passes) > 2
            and not _get_boundary_states(passes[-1]).where("handover.age = 0").isEmpty()
        ):
            span_size *= _SPAN_GROWTH
        release(seeds, *to_release)
        to_release = [handovers]
    results = union_all(passes)
    if len(passes) > 1:
        latest_passes = handovers.drop("handover")
        results = results.join(broadcast_if_small(latest_passes), latest_passes.columns)
    return ScanResult(
        results.where("handover is null").drop("handover", "pass"),
        handovers.drop("pass"),
    )


def _group_by_chunk(rows: DataFrame, span_size: int) -> GroupedData:
    """Group rows by chunk, partitioned so that the chunks of a span run sequentially in one task."""
    with_span = rows.withColumn("span", floor_div(F.col("chunk"), span_size))
    return repartition_across_cores(with_span, "camera_id", "span").groupBy(
        "camera_id", "span", "chunk"
    )


def _extend_seeds_to_span_end(
    seeds: DataFrame, handovers: DataFrame, span_size: int
) -> DataFrame:
    """Return seeds for the chunks to rerun and for all later chunks in the same span."""
    if span_size == 1:
        return seeds.join(handovers, CHUNK_KEY, "left_semi")
    span_id = floor_div(F.col("chunk"), span_size).alias("span")
    first_chunks = seeds.groupBy("camera_id", span_id).agg(
        F.min("chunk").alias("first")
    )
    rerun_chunks = (
        handovers.select("*", span_id)
        .join(first_chunks, ["camera_id", "span"])
        .where("chunk >= first")
    )
    seeded = rerun_chunks.join(seeds, CHUNK_KEY, "left")
    return seeded.selectExpr(
        *CHUNK_KEY,
        "if(age is null, handover.taken, state) as state",
        "coalesce(age, 0) as age",
    )


def _only_chunks(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Filter rows to the given chunks. A short key list is also pushed down as a predicate for data skipping."""
    if 0 < len(chunk_keys := chunks.take(_FEW_CHUNKS + 1)) <= _FEW_CHUNKS:
        for name, values in zip(CHUNK_KEY, zip(*chunk_keys)):
            rows = rows.where(F.col(name).isin(sorted(set(values))))
    return rows.join(broadcast_if_small(chunks), CHUNK_KEY)


def _get_boundary_states(results: DataFrame) -> DataFrame:
    return results.where("handover is not null").select(*CHUNK_KEY, "pass", "handover")


def _find_stale_chunks(handovers: DataFrame) -> DataFrame:
    """Return the chunks whose initial state differs from the previous chunk's final ``state``."""
    expected = handovers.selectExpr(
        "camera_id", "chunk + 1 as chunk", "handover.left as state", "handover.age"
    )
    return (
        handovers.join(expected, CHUNK_KEY, "left")
        .where("handover.taken is distinct from state")
        .fillna({"age": 0})
    )


def _get_rerun_seeds(stale_chunks: DataFrame) -> DataFrame:
    """Return the chunks to rerun, each with its initial ``state`` and that state's ``age``.

    A chunk is deferred if its predecessor only passed through an incorrect estimate. A long-lived state,
    such as a baseline during rush hour, is also applied speculatively to later chunks, so the number
    of passes grows only logarithmically with its lifetime.
    """
    deferred = stale_chunks.where("handover.taken <=> handover.left").selectExpr(
        "camera_id", "chunk + 1 as chunk"
    )
    rerun_chunks = stale_chunks.join(deferred, CHUNK_KEY, "left_anti")
    candidates = rerun_chunks.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.col("age") * _REACH_PER_AGE))
    )
    earliest_seed = F.max_by(
        F.struct("state", (F.col("age") + F.col("ahead")).alias("age")), "ahead"
    ).alias("seed")
    by_target_chunk = candidates.groupBy(
        "camera_id", (F.col("chunk") + F.col("ahead")).alias("chunk")
    )
    return by_target_chunk.agg(earliest_seed).select(*CHUNK_KEY, "seed.*")


class _ChunkRunner:
    """Runs chunks within a task, passing state between consecutive chunks of the same span."""

    def __init__(self, scan: StatefulScan, chunk_frames: int, schema: pa.Schema):
        self.scan = scan
        self.chunk_frames = chunk_frames
        self.schema = schema
        self.offers = {}

    def run(self, rows: pa.Table, seed: dict | None) -> pa.Table:
        """Scan one chunk and return its results, followed by its ``handover`` metadata row."""
        camera_id, span_id, chunk_id = (
            rows[name][0].as_py() for name in ("camera_id", "span", "chunk")
        )
        start = chunk_id * self.chunk_frames
        rows = rows.drop_columns([*CHUNK_KEY, "span"]).sort_by(
            [(name, "ascending") for name in self.scan.order]
        )
        lead_in_count = pc.sum(pc.less(rows["seq"], start)).as_py()
        if lead_in_count == rows.num_rows:
            return self.schema.empty_table()
        if seed:
            seed = self.offers.get((camera_id, span_id, chunk_id), seed)
            initial_state = seed["state"]
        else:
            initial_state = (
                self.scan.guess(rows[:lead_in_count], start) if lead_in_count else None
            )
        results, final_state = self.scan.run(
            rows[lead_in_count:], initial_state, start, start + self.chunk_frames
        )
        age = (
            seed["age"] + 1
            if seed and final_state is not None and final_state == initial_state
            else 0
        )
        self.offers = {
            (camera_id, span_id, chunk_id + 1): {"state": final_state, "age": age}
        }

        num_rows = results.num_rows + 1
        handover_type = self.schema.field("handover").type
        handover = pa.concat_arrays(
            [
                pa.nulls(results.num_rows, handover_type),
                pa.array([(initial_state, final_state, age)], handover_type),
            ]
        )
        padded = [
            pa.concat_arrays([*column.chunks, pa.nulls(1, column.type)])
            for column in results.columns
        ]
        return pa.table(
            [
                pa.repeat(camera_id, num_rows),
                pa.repeat(chunk_id, num_rows),
                handover,
                *padded,
            ],
            schema=self.schema,
        )
