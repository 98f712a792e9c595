"""Registry queries: violation details, searches, camera directories and outstanding fines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.functions.text import join_path, null_if_empty
from stopline.functions.times import format_ctime
from stopline.scaling.joins import join_lookup, union_all
from stopline.scaling.ordering import number_rows
from stopline.sources.tables import Registry

# Image and video directories, relative to the media root. The registry stores only file names.
CAR_IMAGES = "car_images"
LICENSE_IMAGES = "license_images"
VIDEOS = "videos"

# Entity name (as used in edits) -> (parent table, foreign key column in the violations table).
FOREIGN_KEYS = {
    "camera": ("cameras", "camera"),
    "car": ("cars", "car"),
    "rule": ("road_rules", "rule_id"),
}


@dataclass(frozen=True)
class Search:
    """Filters on violation details. Unset fields are ignored; values are always matched literally."""

    camera: str | None = None
    color: str | None = None
    license_part: str | None = None
    between_millis: tuple[int, int] | None = None

    def condition(self) -> Column:
        predicates = [F.lit(True)]
        if self.camera is not None:
            predicates.append(F.col("camera") == self.camera)
        if self.color is not None:
            predicates.append(F.col("carcolor") == self.color)
        if self.license_part is not None:
            predicates.append(F.col("licensenumber").contains(self.license_part))
        if self.between_millis is not None:
            start, end = (
                F.timestamp_millis(F.lit(millis)) for millis in self.between_millis
            )
            predicates.append(F.col("violation_time").between(start, end))
        return reduce(and_, predicates)


def resolve_media_paths(cars: DataFrame) -> DataFrame:
    """Convert the cars' image file names to paths. A missing image gives null."""
    folders = {"car_image": CAR_IMAGES, "license_image": LICENSE_IMAGES}
    return cars.withColumns(
        {
            name: join_path(folder, null_if_empty(F.col(name)))
            for name, folder in folders.items()
        }
    )


def get_violation_details(registry: Registry) -> DataFrame:
    """Join each violation to its camera, car and rule. The inner joins drop orphan violations."""
    joined = (
        registry.violations.join(
            registry.cameras.selectExpr("id as camera", "cam_location"), "camera"
        )
        .join(registry.road_rules.withColumnRenamed("id", "rule_id"), "rule_id")
        .join(resolve_media_paths(registry.cars).withColumnRenamed("id", "car"), "car")
    )
    return joined.selectExpr(
        "camera",
        "cam_location",
        "car as carid",
        "color as carcolor",
        "first_sighted as firstsighted",
        "car_image as carimage",
        "license_number as licensenumber",
        "license_image as licenseimage",
        "num_rules_broken as numrulesbroken",
        "car_owner as carowner",
        "rule_name as rulename",
        "fine as rulefine",
        "violation_time",
        "rule_id as ruleid",
        "cleared",
    )


def search_violations(details: DataFrame, criteria: Search = Search()) -> DataFrame:
    """Return the violation details that match the criteria, including cleared violations."""
    return details.filter(criteria.condition())


def run_searches(details: DataFrame, searches: Mapping[str, Search]) -> DataFrame:
    """Run several named searches in one pass, returning one row per ``search_name`` and match."""
    return _explode_matches(
        details,
        "search_name",
        {name: criteria.condition() for name, criteria in searches.items()},
    )


def open_violations(details: DataFrame, camera: str | None = None) -> DataFrame:
    """Return uncleared violations with their timestamps formatted as ``time_text``."""
    uncleared = (
        search_violations(details, Search(camera))
        .filter(~F.col("cleared"))
        .drop("cleared")
    )
    return uncleared.withColumn("time_text", format_ctime(F.col("violation_time")))


def get_archived_violations(details: DataFrame, camera: str | None = None) -> DataFrame:
    """Return cleared violations. A row with a null ``cleared`` flag is neither open nor archived."""
    return search_violations(details, Search(camera)).filter("cleared").drop("cleared")


def get_payable_violations(registry: Registry) -> DataFrame:
    """Return uncleared violations at registered cameras, with their rule's fine. The car key is not validated."""
    uncleared = registry.violations.filter(~F.col("cleared"))
    with_valid_camera = uncleared.join(
        registry.cameras.selectExpr("id as camera"), "camera", "left_semi"
    )
    return with_valid_camera.join(
        registry.road_rules.selectExpr("id as rule_id", "fine"), "rule_id"
    )


def compute_outstanding_fines(registry: Registry) -> DataFrame:
    """Sum outstanding fines per owner and rank them, largest first. Totals equal to two decimals share a rank."""
    per_car = (
        get_payable_violations(registry)
        .groupBy("car")
        .agg(
            F.count("*").alias("n_open"),
            F.sum(F.coalesce("fine", F.lit(0.0))).alias("total_fine"),
            F.min("violation_time").alias("oldest_time"),
        )
    )
    per_owner = (
        per_car.join(
            registry.cars.selectExpr(
                "id as car", "coalesce(car_owner, '') as car_owner"
            ),
            "car",
        )
        .groupBy("car_owner")
        .agg(
            F.count("*").alias("n_cars"),
            F.sum("n_open").alias("n_open"),
            F.sum("total_fine").alias("total_fine"),
            F.min("oldest_time").alias("oldest_time"),
        )
    )
    debts = per_owner.withColumn("debt", F.round("total_fine", 2))
    numbered = number_rows(debts, "place", order=[F.desc("debt"), "car_owner"])
    ranks = numbered.groupBy("debt").agg(F.min("place").alias("debt_rank"))
    return join_lookup(numbered, ranks, "debt", "inner").select(
        *per_owner.columns, "debt_rank"
    )


def with_parent_flags(registry: Registry) -> DataFrame:
    """Add ``has_camera``, ``has_car`` and ``has_rule`` to the violations. A null foreign key gives false."""
    flagged = registry.violations
    for parent, (table, fk_column) in FOREIGN_KEYS.items():
        parent_ids = getattr(registry, table).select(
            F.col("id").alias(fk_column), F.lit(True).alias(f"has_{parent}")
        )
        flagged = flagged.join(parent_ids, fk_column, "left")
    flags = [
        F.col(f"has_{parent}").isNotNull().alias(f"has_{parent}")
        for parent in FOREIGN_KEYS
    ]
    return flagged.select(*registry.violations.columns, *flags)


def find_orphan_violations(registry: Registry) -> DataFrame:
    """Return violations that reference a nonexistent camera, car or rule. Null foreign keys are ignored."""
    missing_flags = [
        (F.col(fk_column).isNotNull() & ~F.col(f"has_{parent}")).alias(
            f"missing_{parent}"
        )
        for parent, (_, fk_column) in FOREIGN_KEYS.items()
    ]
    flagged = with_parent_flags(registry).select(
        *registry.violations.columns, *missing_flags
    )
    return flagged.filter("missing_camera or missing_car or missing_rule")


def get_camera_details(cameras: DataFrame, violations: DataFrame) -> DataFrame:
    """Return each camera's location, feed path and violation count, including cleared violations."""
    counts = violations.groupBy(F.col("camera").alias("id")).count()
    return cameras.join(counts, "id", "left").select(
        F.col("id").alias("camera_id"),
        "cam_location",
        join_path(VIDEOS, F.col("feed")).alias("feed_path"),
        F.coalesce("count", F.lit(0)).alias("n_violations"),
    )


def list_cameras(cameras: DataFrame, group: str | None = None) -> DataFrame:
    """List cameras with their location and feed, optionally filtered by group."""
    filtered = cameras if group is None else cameras.filter(F.col("cam_group") == group)
    return filtered.selectExpr(
        "cam_group as group_name", "id as camera_id", "cam_location", "feed"
    )


def list_camera_groups(camera_groups: DataFrame) -> DataFrame:
    """Return the distinct non-null group names."""
    return camera_groups.select("group_name").dropna().distinct()


def build_camera_directory(
    cameras: DataFrame, camera_groups: DataFrame, group: str | None = None
) -> DataFrame:
    """List cameras by group, plus one row per empty group. ``listed`` is false for cameras in no known group."""
    groups = list_camera_groups(camera_groups).withColumn("listed", F.lit(True))
    if group is not None:
        groups = groups.filter(F.col("group_name") == group)
    members = list_cameras(cameras, group)
    flagged = members.join(groups, "group_name", "left").withColumn(
        "listed", F.col("listed").isNotNull()
    )
    return union_all([flagged, groups.join(members, "group_name", "left_anti")])


def autocomplete_licenses(
    cars: DataFrame, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Return the cars whose license number starts with each prefix. An empty prefix matches every car."""
    conditions = {
        prefix: F.col("license_number").startswith(prefix) if prefix else F.lit(True)
        for prefix in prefixes
    }
    return _explode_matches(
        cars.selectExpr("id as car", "license_number"), "typed", conditions
    )


def count_cars_by_color(cars: DataFrame) -> DataFrame:
    """Count cars by exact color value. Null and the empty string each form their own group."""
    return cars.groupBy("color").agg(F.count("*").alias("n_cars"))


def get_max_car_id(cars: DataFrame) -> DataFrame:
    """Return the highest car id, or 1 for an empty registry so that its first car gets id 2."""
    return cars.agg(F.coalesce(F.max("id"), F.lit(1)).alias("max_id"))


def _explode_matches(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    matched_labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.select(F.explode(matched_labels).alias(label_col), "*").filter(
        F.col(label_col).isNotNull()
    )
