"""Tests for incremental registry updates from edits and incidents."""

import re
from datetime import UTC, datetime
from pathlib import Path

from stopline.cli.main import main
from stopline.jobs.registry import register_incidents
from stopline.sources.tables import read_table
from stopline.streaming.registry import (
    LiveRegistry,
    read_audit_log,
    start_registry_edits,
)
from tests.support.compare import sort_nulls_first, tz_aware_rows
from tests.support.tables import (
    CAMERAS,
    FileStreamHarness,
    at,
    load_rows,
    save_tables,
    table,
    split_into_thirds,
)

KEY = "car", "rule_id", "violation_time"


def apply_edits_sequentially(edits, cars, violations):
    car_ids = {car["id"] for car in cars}
    log = [row | {"added_by": None, "cleared_by": None} for row in violations]
    rejected_ids = set()
    for edit in edits:
        kind, key = edit["edit_kind"], [edit[name] for name in KEY]
        if kind == "add_violation":
            id_matches = [
                re.fullmatch(" *([0-9]{1,18}) *", (edit["form"] or {}).get(n) or "")
                for n in ("car_text", "rule_text")
            ]
            key[:2] = [match and int(match[1]) for match in id_matches]
        existing_rows = [
            row for row in log if None not in key and [row[name] for name in KEY] == key
        ]
        if kind == "add_car" and edit["car"] is not None and edit["car"] not in car_ids:
            car_ids.add(edit["car"])
        elif kind == "add_violation" and None not in key and not existing_rows:
            entry = {
                "camera": edit["camera"],
                "cleared": False,
                "added_by": edit["edit_id"],
                "cleared_by": None,
            }
            log.append(dict(zip(KEY, key)) | entry)
        elif kind == "clear_violation":
            for row in existing_rows:
                row |= (
                    {}
                    if row["cleared"]
                    else {"cleared": True, "cleared_by": edit["edit_id"]}
                )
        else:
            rejected_ids.add(edit["edit_id"])
    return [row | {"has_car": row["car"] in car_ids} for row in log], rejected_ids


def test_streamed_edits_apply_in_order_across_a_crash(spark, awkward_dir, tmp_path):
    edits, cars, violations = (
        load_rows(awkward_dir, name)
        for name in ("registry_edits", "cars", "violations")
    )
    edits.sort(
        key=lambda edit: (
            edit["submitted_at"] or datetime.min.replace(tzinfo=UTC),
            edit["edit_id"],
        )
    )
    stream, (first, second, third) = FileStreamHarness(
        spark, tmp_path, "registry_edits"
    ), split_into_thirds(edits)
    tables = read_table(spark, awkward_dir, "cars"), read_table(
        spark, awkward_dir, "violations"
    )
    start_registry_edits(
        stream.deliver(first[::-1], second), *tables, stream.target, stream.checkpoint
    ).awaitTermination()
    stream.crash_before_last_commit()
    start_registry_edits(
        stream.deliver(third), *tables, stream.target, stream.checkpoint
    ).awaitTermination()

    expected_log, rejected_ids = apply_edits_sequentially(edits, cars, violations)
    columns = "camera", *KEY, "cleared", "added_by", "cleared_by", "has_car"
    assert tz_aware_rows(
        read_audit_log(spark, stream.target), *columns
    ) == sort_nulls_first(tuple(map(row.get, columns)) for row in expected_log)
    assert tz_aware_rows(
        LiveRegistry(spark, stream.target).rejected_edits(), "edit_id"
    ) == [(edit_id,) for edit_id in sorted(rejected_ids)]
    assert any(row["added_by"] for row in expected_log) and any(
        row["cleared_by"] for row in expected_log
    )


def test_clear_violation_affects_only_existing_rows(spark, tmp_path):
    def make_edit(edit_id, kind, car):
        fields = {
            "car": car,
            "rule_id": 1,
            "form": {"car_text": str(car), "rule_text": "1"},
            "violation_time": at(0),
        }
        return {
            "edit_id": edit_id,
            "submitted_at": at(0),
            "edit_kind": f"{kind}_violation",
            **fields,
        }

    registry = LiveRegistry.create(
        str(tmp_path), table(spark, "cars", []), table(spark, "violations", [])
    )
    steps = [
        ("clear", 7),
        ("add", 7),
        ("clear", 8),
        ("add", 8),
        ("clear", 8),
        ("clear", 8),
    ]
    registry.apply(
        table(
            spark,
            "registry_edits",
            [make_edit(edit_id, *step) for edit_id, step in enumerate(steps)],
        )
    )
    assert tz_aware_rows(
        registry.violations(), "car", "cleared", "added_by", "cleared_by"
    ) == [(7, False, 1, None), (8, True, 3, 4)]


def test_single_edit_rewrites_only_its_date_partition(spark, tmp_path):
    log = [
        {"camera": "still", "car": 1, "rule_id": 1, "violation_time": at(day * 86_400)}
        for day in range(3)
    ]
    tables = {
        "cars": [{"id": 1}],
        "violations": [*log, {"car": 1}],
        "cameras": CAMERAS,
        "road_rules": [{"id": 1}],
    }
    source_dir = save_tables(tmp_path / "source", **tables)
    live_dir = f"{tmp_path}/live"
    key = f'"car": 1, "rule_id": 1, "violation_time": "{at(86_400).isoformat()}"'
    fields = f'{{"edit_id": 5, "edit_kind": "clear_violation", {key}}}'
    main(
        ["edit", "--registry", source_dir, "--target", live_dir, "--fields", fields],
        spark,
    )

    day = at(86_400).date()
    registry = LiveRegistry(spark, live_dir)
    assert [
        path.name for path in Path(live_dir, "version=1/violations").glob("log_date=*")
    ] == [f"log_date={day}"]
    assert (
        spark.read.parquet(f"{live_dir}/version=1/cars").isEmpty()
        and registry.violations().count() == 4
    )
    assert len(registry.violations(day, day).inputFiles()) == 1
    epoch_ms = str(int(at(86_400).timestamp() * 1000))
    main(
        [
            "search",
            "--registry",
            source_dir,
            live_dir,
            "--between",
            epoch_ms,
            epoch_ms,
            "--output",
            f"{tmp_path}/found",
        ],
        spark,
    )
    assert tz_aware_rows(spark.read.parquet(f"{tmp_path}/found"), "cleared") == [
        (True,)
    ]


def test_each_incident_is_registered_once_or_flagged_for_review(spark, tmp_path):
    red_light = "Red Light Crossing"
    wrong_direction = "Wrong Direction"
    cases = {
        "a": ("nowhere", red_light, 0, "AAA1", "unknown_camera"),
        "b": ("still", "Speeding", 10, "AAA1", "unknown_type"),
        "c": ("still", red_light, 20, "", "no_plate"),
        "d": ("still", red_light, 30, "ZZZ9", "unregistered"),
        "e": ("still", red_light, 40, "TWIN", "ambiguous"),
        "f": ("still", red_light, 98, "aaa-1", "already_logged"),
        "g": ("still", red_light, 102.001, "AAA1", "entered"),
        "h": ("idle", red_light, 102.001, "AAA1", "repeated"),
        "i": ("oneway", wrong_direction, 100, "AAA1", "entered"),
        "j": ("lively", red_light, 102, "AAA1", "already_logged"),
    }
    fields = (
        "violation_id",
        "camera_id",
        "violation_type",
        "frame_time",
        "license_plate",
    )
    doc_rows = [
        (name, camera, kind, at(time).timestamp(), plate)
        for name, (camera, kind, time, plate, _) in cases.items()
    ]
    doc_rows.append(("k", "oneway", wrong_direction, at(100.5).timestamp(), None))
    docs = table(spark, "violation_docs", [dict(zip(fields, doc)) for doc in doc_rows])
    cars = table(
        spark,
        "cars",
        [
            {"id": n, "license_number": plate}
            for n, plate in enumerate(["TWIN", "AAA1", "TWIN"])
        ],
    )
    violations = table(
        spark,
        "violations",
        [{"car": 1, "rule_id": 1, "violation_time": at(100), "cleared": True}],
    )
    inputs = docs, table(spark, "cameras", CAMERAS), cars

    for _ in range(2):
        outcomes = register_incidents(*inputs, violations, f"{tmp_path}/v1")
    assert tz_aware_rows(outcomes, "incident_id", "outcome") == [
        (name, case[-1]) for name, case in cases.items()
    ]
    updated_violations = read_table(spark, f"{tmp_path}/v1", "violations")
    assert tz_aware_rows(updated_violations.filter("not cleared")) == [
        ("oneway", 1, 3, at(100), False),
        ("still", 1, 1, at(102.001), False),
    ]
    assert spark.read.parquet(f"{tmp_path}/v1/incidents_to_review.parquet").count() == 8
    register_incidents(*inputs, updated_violations, f"{tmp_path}/v2")
    assert (
        read_table(spark, f"{tmp_path}/v2", "violations").count()
        == updated_violations.count()
        == 3
    )
