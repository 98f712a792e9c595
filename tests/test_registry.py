"""Tests for registry search and the side outputs of registry jobs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stopline.jobs import registry as jobs
from stopline.operators import cascade, registry
from stopline.operators.registry import Search
from stopline.plans import registry_sql
from stopline.sources.tables import Registry, read_registry, read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.tables import CAMERAS, at, table


@pytest.fixture
def small(spark):
    licences = {1: "AB%1", 2: "ABC1", 3: "O'R_1", 4: None}
    violation_defaults = {"camera": "still", "rule_id": 1, "cleared": False}
    tables = {
        "cameras": CAMERAS,
        "road_rules": [{"id": 1, "rule_name": "Red Light", "fine": 1000.0}],
        "cars": [
            {"id": car, "license_number": licence, "color": "Red"}
            for car, licence in licences.items()
        ],
        "violations": [
            {**violation_defaults, "car": car, "violation_time": at(car)}
            for car in licences
        ],
    }
    return Registry(
        **{name: table(spark, name, records) for name, records in tables.items()}
    )


def make_car_edits(spark, *key_changes):
    """Build one edit per ``(car, new_car)`` pair, in order. A ``new_car`` of None deletes the car."""
    edits = [
        {
            "edit_id": -n,
            "submitted_at": at(n * 1000),
            "edit_kind": "delete_car" if new_id is None else "rekey_car",
        }
        | {"car": old_id, "new_car": new_id}
        for n, (old_id, new_id) in enumerate(key_changes)
    ]
    return table(spark, "registry_edits", edits)


@pytest.mark.parametrize(
    ("search", "cars"),
    [
        (Search(), [1, 2, 3, 4]),
        (Search(license_part="B%"), [1]),
        (Search(license_part="'R_"), [3]),
        (Search(color="Red' or '1' = '1"), []),
        (Search(camera="still", color="Red", license_part="AB"), [1, 2]),
        (
            Search(
                between_millis=(
                    int(at(2).timestamp() * 1000),
                    int(at(3).timestamp() * 1000),
                )
            ),
            [2, 3],
        ),
    ],
)
def test_search_values_are_treated_as_literals(small, search, cars):
    actual = registry.search_violations(registry.get_violation_details(small), search)
    assert [car for (car,) in rows(actual, "carid")] == cars


def test_camera_directory_filters_by_group(spark):
    cameras = table(
        spark,
        "cameras",
        [{"id": "a", "cam_group": "North"}, {"id": "b", "cam_group": "north"}],
    )
    groups = table(
        spark,
        "camera_groups",
        [{"group_name": name} for name in ("North", "North", "South")],
    )
    listings = [
        rows(registry.build_camera_directory(cameras, groups, name), "camera_id")
        for name in ("North", "South", "?")
    ]
    assert listings == [[("a",)], [(None,)], []]


@pytest.mark.parametrize(
    ("moves", "cars"),
    [
        ([(1, 7), (7, 8)], [2, 3, 4, 8]),
        ([(7, 8), (1, 7)], [2, 3, 4, 7]),
        ([(1, 2), (2, 3), (3, 1)], [1, 1, 1, 4]),
        ([(1, 2), (2, None), (3, 2)], [2, 4]),
        ([(car, car + 1) for car in range(4, 300)], [1, 2, 3, 300]),
    ],
)
def test_key_changes_apply_sequentially(spark, small, moves, cars):
    key_mapping = cascade.resolve_key_changes(make_car_edits(spark, *moves))
    assert [
        car
        for (car,) in rows(
            cascade.cascade_changes(small.violations, key_mapping), "car"
        )
    ] == cars
    assert [
        car
        for (car,) in rows(cascade.rekey_parents(small.cars, key_mapping, "car"), "id")
    ] == sorted(set(cars))


def test_apply_edits_reports_rejects_and_resumes_after_failure(
    spark, awkward_dir, tmp_path
):
    source = read_registry(spark, awkward_dir)
    edits = read_table(spark, awkward_dir, "registry_edits")
    failing_source = source._replace(
        cars=source.cars.withColumn("color", F.raise_error("stopped").cast("string"))
    )
    with pytest.raises(PySparkException):
        jobs.apply_edits(failing_source, edits, f"{tmp_path}/resumed")
    assert not Path(tmp_path, "resumed", "violations.parquet").exists()

    resumed, uninterrupted = (
        jobs.apply_edits(source, edits, f"{tmp_path}/{run}")
        for run in ("resumed", "unbroken")
    )
    for actual, expected in zip(resumed, uninterrupted):
        assert_same_rows(actual, expected)
    rejected = spark.read.parquet(f"{tmp_path}/resumed/rejected_edits.parquet")
    assert_matches_sql(rejected, registry_sql.KEY_CONFLICTS, awkward_dir)


@pytest.mark.parametrize("name", Registry._fields)
def test_add_rows_is_idempotent(spark, awkward_dir, tmp_path, name):
    edits = read_table(spark, awkward_dir, "registry_edits")
    first_result = jobs.add_rows(
        read_table(spark, awkward_dir, name), name, edits, f"{tmp_path}/once"
    )
    assert_same_rows(
        jobs.add_rows(first_result, name, edits, f"{tmp_path}/twice"), first_result
    )


def test_clear_violations_reports_matched_row_count(spark, small, tmp_path):
    clear_edit = {"edit_kind": "clear_violation", "car": 2, "rule_id": 1}
    edits = table(
        spark,
        "registry_edits",
        [{**clear_edit, "violation_time": at(second)} for second in (2, 2, 3)],
    )
    updated_violations, matched_count = jobs.clear_violations(
        small.violations, edits, str(tmp_path)
    )
    assert (rows(updated_violations.filter("cleared"), "car"), matched_count) == (
        [(2,)],
        1,
    )


def test_car_ids_start_at_two_after_purge(spark, small, tmp_path):
    jobs.purge(small, f"{tmp_path}/purged")
    cameras, _, cars, violations = read_registry(spark, f"{tmp_path}/purged")
    camera_by_doc = {"a": "still", "b": "oneway", "c": "stranger"}
    docs = table(
        spark,
        "violation_docs",
        [
            {"violation_id": doc, "camera_id": camera}
            for doc, camera in camera_by_doc.items()
        ],
    )
    recorded = jobs.record_documents(
        docs, cameras, cars, violations, f"{tmp_path}/next"
    )
    assert rows(recorded, "violation_id", "car", "rule_id") == [
        ("a", 3, 1),
        ("b", 2, 3),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/next/unknown_cameras.parquet"), "violation_id"
    ) == [("c",)]


def test_later_ticket_overwrites_earlier_ticket(small, tmp_path):
    jobs.export_tickets(small, str(tmp_path))
    updated_rules = small.road_rules.withColumn("fine", F.lit(1e7))
    updated_registry = small._replace(
        road_rules=updated_rules, violations=small.violations.filter("car = 2")
    )
    tickets = dict(
        rows(
            jobs.export_tickets(updated_registry, str(tmp_path)),
            "file_name",
            "ticket_text",
        )
    )
    assert len(tickets) == 4 and " 1000.0 " in tickets["tickets/1.txt"]
    assert tickets["tickets/2.txt"] == (
        "########################################\n"
        "#  License Number                      #\n"
        "#                               ABC1   #\n"
        "#  Rule Broken :                       #\n"
        "#                          Red Light   #\n"
        "#  Fine :                              #\n"
        "#                         10000000.0   #\n"
        "########################################\n"
    )
