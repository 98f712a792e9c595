"""Bulk edits to the registry. Every operator returns the updated version of a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.functions import rules
from stopline.functions.text import file_name, snapshot_name, typed_id, typed_number
from stopline.operators.registry import get_max_car_id
from stopline.scaling.joins import join_lookup, union_all
from stopline.scaling.ordering import number_rows
from stopline.schemas import VIOLATION_KEY

_INSERT_KIND_BY_TABLE = {
    "cameras": "add_camera",
    "road_rules": "add_rule",
    "cars": "add_car",
    "violations": "add_violation",
}
_CAR_IMAGE_COLUMNS = ("license_image", "car_image")
_CAR_STRING_COLUMNS = ("color", "license_number", "car_owner", *_CAR_IMAGE_COLUMNS)


def validate_inserts(edits: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the insert edits for ``tables``, with a ``reason`` for those that violate a key constraint.

    The reason is ``missing_key``, ``exists`` or ``repeated``, whichever applies first. If several edits
    insert the same new key, the earliest is accepted and the others reference it in ``winner_edit_id``.
    """
    return union_all(
        _validate_table_inserts(edits, name, table) for name, table in tables.items()
    )


def key_conflicts(screened: DataFrame) -> DataFrame:
    """Return the edits rejected by ``validate_inserts``."""
    return screened.filter("reason is not null").select(
        "edit_id", "edit_kind", "reason", "winner_edit_id"
    )


def add_cars(cars: DataFrame, screened: DataFrame) -> DataFrame:
    """Append the accepted cars. Null strings become empty, and image paths are reduced to file names."""
    new_cars = _filter_accepted_inserts(screened, "cars").selectExpr(
        "car as id", *(f"form.{name}" for name in _CAR_STRING_COLUMNS)
    )
    return _append_new_cars(
        cars,
        new_cars.withColumns(
            {name: file_name(F.col(name)) for name in _CAR_IMAGE_COLUMNS}
        ),
    )


def add_cameras(cameras: DataFrame, screened: DataFrame) -> DataFrame:
    """Append the accepted cameras. They have no detector until one is configured."""
    new_cameras = _filter_accepted_inserts(screened, "cameras").select(
        F.col("camera").alias("id"),
        "form.cam_location",
        typed_number(F.col("form.x_text")).alias("coordinate_x"),
        typed_number(F.col("form.y_text")).alias("coordinate_y"),
        file_name(F.col("form.feed")).alias("feed"),
        "form.cam_group",
    )
    return union_all([cameras, new_cameras])


def add_rules(road_rules: DataFrame, screened: DataFrame) -> DataFrame:
    """Append the accepted rules, assigning sequential ids after the current maximum in submission order."""
    fine = typed_number(F.col("form.fine_text")).alias("fine")
    accepted = _filter_accepted_inserts(screened, "road_rules").select(
        "submitted_at", "edit_id", "form.rule_name", fine
    )
    max_id = road_rules.agg(F.max("id")).first()[0] or 0
    new_rules = number_rows(
        accepted, "id", order=["submitted_at", "edit_id"], start=max_id + 1
    )
    return union_all([road_rules, new_rules.select("id", "rule_name", "fine")])


def add_violations(violations: DataFrame, screened: DataFrame) -> DataFrame:
    """Append the accepted violations as uncleared. Camera, car and rule foreign keys are not enforced."""
    new_violations = _filter_accepted_inserts(screened, "violations").withColumns(
        _edit_key_columns("violations")
    )
    return union_all(
        [
            violations,
            new_violations.select(
                "camera", *VIOLATION_KEY, F.lit(False).alias("cleared")
            ),
        ]
    )


INSERT_HANDLERS = {
    "cameras": add_cameras,
    "road_rules": add_rules,
    "cars": add_cars,
    "violations": add_violations,
}


def clear_violations(violations: DataFrame, edits: DataFrame) -> DataFrame:
    """Mark violations that match a ``clear_violation`` edit as cleared, and flag them in ``matched``."""
    keys_to_clear = (
        edits.filter("edit_kind = 'clear_violation'")
        .select(VIOLATION_KEY)
        .dropna()
        .distinct()
    )
    joined = join_lookup(
        violations, keys_to_clear.withColumn("matched", F.lit(True)), VIOLATION_KEY
    )
    flagged = joined.withColumns(
        {
            "cleared": F.coalesce("matched", "cleared"),
            "matched": F.col("matched").isNotNull(),
        }
    )
    return flagged.select(*violations.columns, "matched")


def apply_violation_edits(
    violations: DataFrame, screened: DataFrame, edits: DataFrame
) -> DataFrame:
    """Apply edits in order to a log with ``added_by`` and ``cleared_by`` columns; ``changed`` flags affected rows.

    A clear edit only applies to rows that exist when it is submitted, not to rows inserted by a later edit.
    """
    edit_order = F.struct("submitted_at", "edit_id")
    accepted = _filter_accepted_inserts(screened, "violations").withColumns(
        _edit_key_columns("violations")
    )
    inserts = accepted.select(
        "camera",
        *VIOLATION_KEY,
        F.lit(False).alias("cleared"),
        edit_order.alias("added"),
    )
    clear_edits = (
        edits.filter("edit_kind = 'clear_violation'")
        .select(*VIOLATION_KEY, edit_order.alias("turn"))
        .dropna()
    )
    applicable_clears = clear_edits.join(inserts, VIOLATION_KEY, "left").filter(
        "added is null or turn > added"
    )
    first_clears = applicable_clears.groupBy(VIOLATION_KEY).agg(
        F.min("turn")["edit_id"].alias("clearer")
    )

    should_clear = F.col("clearer").isNotNull() & ~F.col("cleared").eqNullSafe(True)
    updates = {
        "cleared": F.when(should_clear, True).otherwise(F.col("cleared")),
        "cleared_by": F.when(should_clear, F.col("clearer")).otherwise(
            F.col("cleared_by")
        ),
        "added_by": F.coalesce("added.edit_id", "added_by"),
        "changed": should_clear | F.col("added").isNotNull(),
    }
    joined = join_lookup(union_all([violations, inserts]), first_clears, VIOLATION_KEY)
    return joined.withColumns(updates).select(*violations.columns, "changed")


def clear_all_violations(violations: DataFrame) -> DataFrame:
    """Mark every violation as cleared, across all cameras."""
    return violations.withColumn("cleared", F.lit(True))


def purge_table(table: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema."""
    return table.limit(0)


def allocate_car_ids(
    detections: DataFrame, cars: DataFrame, order: list[str]
) -> DataFrame:
    """Assign each detection a new ``car`` id, an image file name and the rule id of its ``detector``.

    Ids continue from the current maximum without gaps, sorted by ``order``. Cars are never matched by plate.
    """
    numbered = number_rows(
        detections, "car", order=order, start=get_max_car_id(cars).first().max_id + 1
    )
    return numbered.withColumns(
        {
            "car_image": snapshot_name(F.col("car")),
            "rule_id": rules.rule_id(F.col("detector")),
        }
    )


def to_violation_rows(detections: DataFrame) -> DataFrame:
    """Add the remaining violation log columns to detections that already have a car id."""
    return detections.withColumns(
        {"camera": F.col("camera_id"), "cleared": F.lit(False)}
    )


def record_detections(
    cars: DataFrame, violations: DataFrame, detections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return cars and violations, each with one row appended per detection. Detections must already have a car id."""
    new_violations = to_violation_rows(detections).select(
        "camera", *VIOLATION_KEY, "cleared"
    )
    return _append_new_cars(
        cars, detections.selectExpr("car as id", "car_image")
    ), union_all([violations, new_violations])


def refresh_car_counters(cars: DataFrame, violations: DataFrame) -> DataFrame:
    """Recompute each car's violation count and the camera of its earliest violation from the log."""
    sighting = F.when(
        F.expr("camera is not null and violation_time is not null"),
        F.struct("violation_time", "camera"),
    )
    stats = violations.groupBy(F.col("car").alias("id")).agg(
        F.count("*").alias("n"), F.min(sighting).alias("earliest")
    )
    counters = {
        "num_rules_broken": F.coalesce("n", F.lit(0)).cast("int"),
        "first_sighted": F.coalesce("earliest.camera", "first_sighted"),
    }
    return cars.join(stats, "id", "left").withColumns(counters).select(cars.columns)


def _edit_key_columns(table_name: str) -> dict[str, Column]:
    """Map each of a table's key columns to the expression that extracts it from an edit."""
    if table_name == "violations":
        parsed_ids = {
            "car": typed_id(F.col("form.car_text")),
            "rule_id": typed_id(F.col("form.rule_text")),
        }
        return {**parsed_ids, "violation_time": F.col("violation_time")}
    if table_name == "road_rules":
        return {"rule_name": F.col("form.rule_name")}
    return {"id": F.col("car" if table_name == "cars" else "camera")}


def _validate_table_inserts(
    edits: DataFrame, table_name: str, table: DataFrame
) -> DataFrame:
    key_exprs = _edit_key_columns(table_name)
    key_columns = [f"key_{column}" for column in key_exprs]
    inserts = edits.filter(
        F.col("edit_kind") == _INSERT_KIND_BY_TABLE[table_name]
    ).withColumns(dict(zip(key_columns, key_exprs.values())))
    earliest_edit_id = F.min_by("edit_id", F.struct("submitted_at", "edit_id")).alias(
        "earliest"
    )
    insert_keys = (
        inserts.dropna(subset=key_columns).groupBy(key_columns).agg(earliest_edit_id)
    )
    # If ``insert_keys`` is small, Spark pushes the semi-join below ``distinct``, so the table is never shuffled.
    existing_keys = table.select(*key_exprs).toDF(*key_columns).distinct()
    conflicts = existing_keys.join(insert_keys, key_columns, "left_semi").withColumn(
        "taken", F.lit(True)
    )
    reason = (
        F.when(F.col("earliest").isNull(), "missing_key")
        .when(F.col("taken"), "exists")
        .when(F.col("earliest") != F.col("edit_id"), "repeated")
    )
    validated = join_lookup(
        inserts, insert_keys.join(conflicts, key_columns, "left"), key_columns
    ).withColumn("reason", reason)
    return validated.selectExpr(
        *edits.columns,
        "reason",
        "if(reason = 'repeated', earliest, null) as winner_edit_id",
    )


def _filter_accepted_inserts(screened: DataFrame, table_name: str) -> DataFrame:
    return screened.filter(
        (F.col("edit_kind") == _INSERT_KIND_BY_TABLE[table_name])
        & F.col("reason").isNull()
    )


def _append_new_cars(cars: DataFrame, new_cars: DataFrame) -> DataFrame:
    string_columns = {
        name: F.coalesce(name, F.lit("")) if name in new_cars.columns else F.lit("")
        for name in _CAR_STRING_COLUMNS
    }
    return union_all(
        [cars, new_cars.withColumns({**string_columns, "num_rules_broken": F.lit(0)})]
    )
