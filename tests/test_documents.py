"""Tests for violation document IDs, the feed limit and document job outputs."""

from pathlib import Path

import pytest

from stopline.jobs import documents as jobs
from stopline.operators import tickets
from stopline.operators.documents import to_violation_docs
from stopline.plans import documents, documents_sql
from stopline.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.tables import table


def test_only_identical_detections_share_an_id(spark):
    variants = [
        {},
        {"camera_id": ""},
        {"camera_id": "a"},
        {"license_plate": "a"},
        {"car_snapshot_base64": ""},
    ]
    detections = table(
        spark,
        "violation_docs",
        [*variants, *variants, {"frame_time": 0.0}, {"frame_time": -0.0}],
    )
    assert (
        rows(to_violation_docs(detections).groupBy("violation_id").count(), "count")
        == [(2,)] * 6
    )


@pytest.mark.parametrize(
    ("limit", "shown"), [(7, 7), (0, 400), (1000, 400), (10**9, 400)]
)
def test_feed_accepts_any_limit(spark, awkward_dir, limit, shown):
    expected_sql = documents_sql.RECENT_VIOLATION_CARDS.replace("<= 50", f"<= {shown}")
    assert_matches_sql(
        documents.recent_violation_cards(spark, awkward_dir, limit),
        expected_sql,
        awkward_dir,
    )


def test_notices_support_id_filter_and_custom_tariff(spark, tmp_path):
    docs = table(
        spark, "violation_docs", [{"violation_id": "a"}, {"violation_id": "b"}]
    )
    assert rows(
        jobs.issue_notices(docs, str(tmp_path), ["b", "b", "unknown"]), "violation_id"
    ) == [("b",)]
    custom_tariff = tickets.Tariff(other=tickets.Penalty(12500, "Other"))
    assert rows(
        tickets.build_penalty_notices(docs.limit(1), custom_tariff), "fine", "fine_text"
    ) == [(12500, "₹12,500")]


def test_exported_snapshot_files_stay_inside_target_directory(spark, tmp_path):
    snapshots = [
        ("1", "a", "QQ=="),
        ("2", "a", "Qg=="),
        ("3", "../b", "Qw=="),
        ("4", None, "RA=="),
        ("5", "a", "@"),
    ]
    docs = [
        dict(zip(("violation_id", "camera_id", "car_snapshot_base64"), snapshot))
        for snapshot in snapshots
    ]
    target = tmp_path / "my export"
    jobs.export_snapshots(
        table(spark, "violation_docs", docs), str(target), loose_files=True
    )
    assert {
        str(file.relative_to(target / "pictures")): file.read_bytes()
        for file in tmp_path.rglob("*.png")
    } == {
        "camera=a/car_0.png": b"A",
        "camera=a/car_1.png": b"B",
        "camera=..%2Fb/car_0.png": b"C",
        "no_camera/car_0.png": b"D",
    }
    assert rows(spark.read.parquet(f"{target}/undecodable_snapshots.parquet")) == [
        ("5", "a")
    ]


def test_fill_plates_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    docs, ocr_candidates = (
        read_table(spark, awkward_dir, name)
        for name in ("violation_docs", "ocr_candidates")
    )
    filled_docs, _ = jobs.fill_plates(docs, ocr_candidates, f"{tmp_path}/once")
    assert_same_rows(
        filled_docs.drop("license_plate", "event_date"), docs.drop("license_plate")
    )
    assert_same_rows(
        jobs.fill_plates(filled_docs, ocr_candidates, f"{tmp_path}/twice")[0],
        filled_docs,
    )
    assert spark.read.parquet(f"{tmp_path}/once/unmatched_crops.parquet").count() == 50


def test_import_handles_missing_fields_and_malformed_lines(spark, tmp_path):
    # The last line is deliberately truncated for this test.
    lines = [
        '{"violation_id": "a", "detected_at": "soon", "snapshot_size": 3, "new": 1}',
        '{"violation_id": "b", "fra',
    ]
    Path(tmp_path, "export.json").write_text("\n".join(lines))
    docs = jobs.import_documents(spark, f"{tmp_path}/export.json", str(tmp_path))
    assert rows(docs, "violation_id", "detected_at", "license_plate", "size_ok") == [
        ("a", None, None, False)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/unfit_rows.parquet")) == [(lines[1],)]


def test_import_maps_document_database_field_names(spark, tmp_path):
    Path(tmp_path, "export.json").write_text(
        '{"_id": {"$oid": "0a1b"}, "timestamp": 1.5}\n{"_id": "2c3d"}'
    )
    docs = jobs.import_documents(spark, f"{tmp_path}/export.json", str(tmp_path))
    assert rows(docs, "violation_id", "frame_time") == [("0a1b", 1.5), ("2c3d", None)]
