"""Tests that the scaling helpers match a single window or loop without sending all rows for a key to one task."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopline.scaling.graphs import connected_components, resolve_chains
from stopline.scaling.joins import broadcast_if_small, join_lookup
from stopline.scaling.ordering import (
    before_here,
    sessionize,
    number_rows,
    with_running_aggregate,
    up_to_here,
)
from stopline.scaling.relay import run_chunked_scan
from stopline.scaling.tasks import preaggregate_batches
from stopline.session import run_concurrently
from tests.support.compare import assert_same_rows, configured, final_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where one hot key has half the rows and some keys are null."""
    key_expr = (
        "case when id % 2 = 0 then 'hot' when id % 7 > 0 then string(id % 7) end as key"
    )
    return spark.range(20_000).selectExpr(
        "id", key_expr, "nullif(hash(id) % 100, 0) as value"
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_number_rows_matches_window_function(skewed, by):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("id"))) + 4
    )
    assert_same_rows(
        number_rows(skewed, "n", by=by, order=[F.desc("id")], start=5, ranges=13),
        expected,
    )


def test_number_rows_distributes_hot_key_evenly(skewed):
    numbered = number_rows(skewed, "n", by=["key"], order=["id"], ranges=10)
    rows_per_file = (
        skewed.sparkSession.read.parquet(*numbered.inputFiles())
        .groupBy(F.input_file_name())
        .count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] < 3_000


@pytest.mark.parametrize(
    ("combine", "inclusive"),
    [(F.sum, True), (F.sum, False), (F.min, True), (F.max, False)],
)
def test_running_aggregate_matches_window_function(skewed, combine, inclusive):
    window = (up_to_here if inclusive else before_here)(
        Window.partitionBy("key").orderBy("id")
    )
    chunk = F.floor(F.col("id") / 300)
    value = F.col("value")
    actual = with_running_aggregate(
        skewed,
        "so_far",
        combine,
        value,
        by=["key"],
        chunk=chunk,
        order=["id"],
        inclusive=inclusive,
    )
    assert_same_rows(actual, skewed.withColumn("so_far", combine("value").over(window)))


def test_sessions_span_chunk_boundaries(spark):
    rng, spans, expected = Random(3), [], []
    for key, gaps in {
        "unbroken": [0, 4, 5],
        "fitful": [0, 1, 5, 6, 70],
        None: [5, 6],
    }.items():
        event_time = session_start = -200
        for gap in [0, *rng.choices(gaps, k=300)]:
            event_time += gap
            session_start = event_time if gap > 5 else session_start
            spans.append((key, event_time, event_time))
            expected.append((key, event_time, event_time, session_start))
    schema = "key string, first_us bigint, last_us bigint"
    actual = sessionize(
        spark.createDataFrame(spans, schema), by=["key"], gap=5, chunk=20
    )
    assert_same_rows(
        actual, spark.createDataFrame(expected, f"{schema}, session_us bigint")
    )


def test_resolves_long_and_merging_chains(spark):
    next_link_expr = (
        "case when id < 999 then id + 1 when id > 1000 then 500 end as next_link"
    )
    resolved = resolve_chains(
        spark.range(2000).selectExpr(
            "id as link", next_link_expr, "nullif(id, 1000) as value"
        )
    )
    assert rows(resolved) == [
        (link, None if link == 1000 else 999) for link in range(2000)
    ]


def test_connected_components_of_path_star_and_ring_graphs(spark):
    path = Random(1).sample(range(300), 300)
    star = range(1000, 1500)
    ring = [2002, 2000, 2001, 2002]
    edges = [
        *pairwise(path),
        *((1250, leaf) for leaf in star),
        *pairwise(ring),
        (3000, 3000),
    ]
    actual = connected_components(spark.createDataFrame(edges, "node int, peer int"))
    assert rows(actual) == sorted(
        {
            (n, min(nodes))
            for nodes in (path, star, ring)
            for n in nodes
            if n != min(nodes)
        }
    )


def test_join_lookup_allows_aqe_skew_join(spark):
    facts = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) as key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            join_lookup(facts, facts.groupBy("key").count(), "key")
        )


def test_table_is_broadcast_only_within_row_limit(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            final_plan(
                spark.range(99).join(broadcast_if_small(spark.range(n), 10), "id")
            )
            for n in (10, 11)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_preaggregate_batches_deduplicates_within_each_batch(spark):
    duplicates = spark.range(3000, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) as key", "id % 4 as a", "-(id % 4) as b"
    )
    actual = [
        (key, sorted(zip(a, b)))
        for key, a, b in rows(preaggregate_batches(duplicates, "key"))
    ]
    assert actual == [(None, [(0, 0), (2, -2)])] * 2 + [(1, [(1, -1), (3, -3)])] * 2


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    "guess", [lambda _: None, lambda _: b"wrong", lambda until: b"wrong %d" % until]
)
def test_chunked_scan_is_exact_in_few_passes_when_all_state_guesses_are_wrong(
    spark, guess
):
    class ForwardFillScan:
        order, gives = ["seq"], StructType.fromDDL("seq bigint, mark binary")

        def guess(self, lead_in, until):
            return guess(until)

        def run(self, chunk, state, start, until):
            marks = [state := mark or state for mark in chunk["mark"].to_pylist()]
            return (
                pa.table({"seq": chunk["seq"], "mark": pa.array(marks, pa.binary())}),
                state,
            )

    marks = {0: b"first", 801: b"second", 1210: b"third"}
    seqs = [*range(1000), *range(1200, 1240)]
    frame_rows = [("a", seq, marks.get(seq)) for seq in seqs]
    frames = spark.createDataFrame(
        frame_rows, "camera_id string, seq bigint, mark binary"
    )
    rows_per_pass = []

    def record_row_count(pending_frames):
        rows_per_pass.append(pending_frames.count())
        return pending_frames

    actual = run_chunked_scan(
        frames,
        ForwardFillScan(),
        chunk_frames=4,
        lead_in_frames=1,
        prepare=record_row_count,
    ).results
    expected = [b"first"] * 801 + [b"second"] * 199 + [None] * 10 + [b"third"] * 30
    assert rows(actual, "seq", "mark") == list(zip(seqs, expected))
    assert len(rows_per_pass) <= 11 and sum(rows_per_pass) <= 3 * len(seqs)


def test_non_converging_state_takes_logarithmic_number_of_passes(spark):
    class RunningCountScan:
        """A scan whose state is the cumulative row count, which cannot be inferred from any lead-in."""

        order, gives = ["seq"], StructType().add("seq", "long").add("mark", "binary")

        def guess(self, lead_in, until):
            return None

        def run(self, chunk, state, start, until):
            counts = [
                str(int(state or 0) + row_number).encode()
                for row_number in range(1, len(chunk) + 1)
            ]
            return pa.table({"seq": chunk["seq"], "mark": counts}), counts[-1]

    frames = spark.range(400).selectExpr(
        "'a' as camera_id", "id as seq", "binary(null) as mark"
    )
    passes = []
    actual = run_chunked_scan(
        frames, RunningCountScan(), 2, 1, prepare=lambda df: passes.append(1) or df
    ).results
    assert (
        rows(actual, "seq", "mark")
        == [(seq, str(seq + 1).encode()) for seq in range(400)]
        and len(passes) <= 8
    )
