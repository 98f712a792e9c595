"""Tests for physical plans: column pruning, predicate pushdown, and no unnecessary Python UDFs."""

import re

import pytest

from stopline.cli.reports import QUERIES
from stopline.plans import registry
from stopline.sources.doc_store import merge_documents, read_documents
from stopline.sources.tables import read_table
from tests.support.compare import configured, final_plan


@pytest.mark.parametrize(
    "name",
    [
        "violation_stats",
        "recent_violation_cards",
        "assess_fines",
        "violation_incidents",
        "repeat_offenders",
    ],
)
def test_reports_prune_snapshot_column_and_avoid_python_udfs(spark, tiny_dir, name):
    plan = final_plan(QUERIES[name](spark, tiny_dir))
    assert "ReadSchema" in plan and not re.search(
        "car_snapshot_base64|Python|Arrow|Pandas", plan
    )


def test_recent_violation_cards_uses_top_k_without_shuffle(spark, tiny_dir):
    plan = final_plan(QUERIES["recent_violation_cards"](spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    open_violations_plan = final_plan(
        registry.open_violations(spark, tiny_dir, camera="cam_01")
    )
    assert (
        "EqualTo(camera,cam_01)" in open_violations_plan
        and "EqualTo(cleared," in open_violations_plan
    )
    red_light_plan = final_plan(QUERIES["red_light_violations"](spark, tiny_dir))
    assert (
        "EqualTo(light,Red)" in red_light_plan
        and "GreaterThanOrEqual(area,500.0)" in red_light_plan
    )


def test_five_searches_scan_violations_once(spark, tiny_dir):
    assert (
        final_plan(QUERIES["search_violations"](spark, tiny_dir)).count(
            "violations.parquet"
        )
        == 1
    )


def test_date_filter_prunes_doc_store_partitions(spark, awkward_dir, tmp_path):
    merge_documents(read_table(spark, awkward_dir, "violation_docs"), str(tmp_path))
    filtered_docs = read_documents(spark, str(tmp_path)).where(
        "event_date = '2025-03-10'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*2025-03-10", final_plan(filtered_docs))


@pytest.mark.parametrize(
    "name",
    [
        "open_violations",
        "fuzzy_plate_match",
        "reconcile_stores",
        "key_conflicts",
        "red_light_violations",
    ],
)
def test_joins_avoid_forced_broadcasts_and_cartesian_products(
    spark, tiny_dir, monkeypatch, name
):
    monkeypatch.setattr("stopline.sources.tables._MAX_BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian", final_plan(QUERIES[name](spark, tiny_dir))
        )


def test_small_camera_table_is_always_broadcast(spark, tiny_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" not in final_plan(
            QUERIES["red_light_violations"](spark, tiny_dir)
        )
