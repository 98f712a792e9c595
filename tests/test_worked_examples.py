"""Tests against hand-calculated results, covering boundary conditions and tie-breaking."""

from datetime import timedelta

from stopline.plans import documents, plates, registry, shapes
from tests.support.compare import tz_aware_rows
from tests.support.tables import CAMERAS, at, make_blob, save_tables


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_incident_ends_when_gap_exceeds_one_second(spark, tmp_path):
    start = at(0).timestamp()
    docs = rows_to_dicts(
        "violation_id camera_id violation_type frame_time license_plate",
        ("b", "still", "Red", start, "B2"),
        ("a", "still", "Red", start, ""),
        ("c", "still", "Red", start + 1.0004, "A1"),
        ("d", "still", "Red", start + 2.0006, None),
        ("e", "still", None, start, "Z9"),
        ("f", "still", None, start + 1, "Z9"),
        ("g", "still", None, start + 2, "A1"),
        ("h", None, "Red", start, "A1"),
        ("i", "still", "Red", -1.0, "A1"),
        ("j", "still", "Red", 4e9 + 1, "A1"),
    )
    assert tz_aware_rows(
        documents.violation_incidents(spark, save_tables(tmp_path, violation_docs=docs))
    ) == [
        ("a", "still", "Red", at(0), at(1), 3, "A1"),
        ("d", "still", "Red", at(2.001), at(2.001), 1, None),
        ("e", "still", None, at(0), at(2), 3, "Z9"),
    ]


def test_reconciliation_matches_within_two_seconds_across_midnight(spark, tmp_path):
    midnight = at(86_400).replace(hour=0, minute=0, second=0)
    doc_events = [("a", -1), ("a", -1), ("a", 100), ("A", 1), (None, 1)]
    log_events = [("a", 1), ("a", 102.001), ("a", 102.001), (None, -1)]
    docs = rows_to_dicts(
        "camera_id frame_time",
        *((camera, midnight.timestamp() + offset) for camera, offset in doc_events),
    )
    violations = rows_to_dicts(
        "camera violation_time",
        ("a", None),
        *((camera, midnight + timedelta(0, offset)) for camera, offset in log_events),
    )
    day = midnight.date()
    assert tz_aware_rows(
        documents.reconcile_stores(
            spark, save_tables(tmp_path, violation_docs=docs, violations=violations)
        )
    ) == [
        ("A", day, 1, 0, 1, 0),
        ("a", day - timedelta(1), 2, 0, 0, 0),
        ("a", day, 1, 3, 1, 2),
    ]


def test_outstanding_fines_equal_to_two_decimals_share_rank(spark, tmp_path):
    tables = {
        "cameras": CAMERAS,
        "road_rules": rows_to_dicts(
            "id fine", (1, 100.0), (2, 200.00390625), (3, None)
        ),
        "cars": rows_to_dicts(
            "id car_owner", (1, "Ada"), (2, "Ben"), (3, None), (4, ""), (5, "ada")
        ),
        "violations": rows_to_dicts(
            "camera car rule_id violation_time cleared",
            *[("still", 1, 1, at(5), False)] * 2,
            ("still", 2, 2, None, False),
            ("still", 3, 3, at(9), False),
            ("still", 4, 1, None, False),
            *[("still", 5, 1, at(0), cleared) for cleared in (True, None)],
            *[
                (camera, car, rule, at(0), False)
                for camera, car, rule in [
                    ("Still", 1, 1),
                    ("still", 9, 1),
                    ("still", 1, 9),
                ]
            ],
        ),
    }
    assert tz_aware_rows(
        registry.outstanding_fines(spark, save_tables(tmp_path, **tables))
    ) == [
        ("", 2, 2, 100.0, at(9), 3),
        ("Ada", 1, 2, 200.0, at(5), 1),
        ("Ben", 1, 1, 200.00390625, None, 1),
    ]


def test_red_phase_includes_start_and_excludes_end(spark, tmp_path):
    actions = [
        (10, "red"),
        (12, "red"),
        (15, "green"),
        (15, "toggle"),
        (17, "GREEN"),
        (20, "toggle"),
        (30, "toggle"),
    ]
    changes = [
        (change_id, "still", at(time), action)
        for change_id, (time, action) in enumerate(actions)
    ]
    detections = [
        (9, "Red", 147),
        (10, None, 147),
        (15, "Red", 147),
        (16, "Red", 150),
        (19, "red", 146),
        (20, "Red", 147),
    ]
    blobs = [
        make_blob("still", time, 300, y, ts=at(time), light=light)
        for time, light, y in detections
    ]
    tables = {
        "cameras": CAMERAS,
        "signal_changes": rows_to_dicts(
            "change_id camera_id changed_at signal_action",
            *changes,
            changes[-1],
            (9, "ramp", at(0), "red"),
        ),
        "blobs": [
            *blobs,
            blobs[1],
            make_blob("still", 99, 300, 147),
            make_blob("ramp", 1, 300, 147, ts=at(1)),
        ],
    }
    assert tz_aware_rows(
        shapes.red_phase_violations(spark, save_tables(tmp_path, **tables))
    ) == [
        ("ramp", at(0), None, 0, 0, None),
        ("still", at(10), at(20), 3, 2, 0),
        ("still", at(30), None, 0, 0, None),
    ]


def test_fuzzy_match_requires_edit_distance_of_one(spark, tmp_path):
    docs = [
        {"license_plate": plate}
        for plate in ("ab-12", "AB12", "BA123", "AB123", "XAB124", "AB", "AB1")
    ]
    cars = rows_to_dicts(
        "id license_number", (7, "AB123"), (3, "ab 123"), (5, "AB124"), (8, "AB")
    )
    assert tz_aware_rows(
        plates.fuzzy_plate_match(
            spark, save_tables(tmp_path, violation_docs=docs, cars=cars)
        )
    ) == [
        ("AB12", "AB123", 2, 2, 3, 2),
        ("AB12", "AB124", 2, 1, 5, 2),
        ("XAB124", "AB124", 1, 1, 5, 1),
    ]


def test_plate_clustering_is_transitive_and_breaks_ties_lexicographically(
    spark, tmp_path
):
    chain = ["AAAA1111", *["AAAA1112", "aaaa 1122"] * 2, "AAAA11223"]
    docs = [
        {"license_plate": plate}
        for plate in (*chain, "AAAA111", None, "Straße12", "TSRASSE12")
    ]
    assert tz_aware_rows(
        plates.plate_identity_clusters(
            spark, save_tables(tmp_path, violation_docs=docs)
        )
    ) == [
        ("AAAA1111", 1, "AAAA1112", 4, 6),
        ("AAAA1112", 2, "AAAA1112", 4, 6),
        ("AAAA1122", 2, "AAAA1112", 4, 6),
        ("AAAA11223", 1, "AAAA1112", 4, 6),
        ("STRASSE12", 1, "STRASSE12", 1, 1),
        ("TSRASSE12", 1, "TSRASSE12", 1, 1),
    ]
