"""Build fixed-width text tickets from the registry and penalty notices from stored documents."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.functions.text import (
    format_kilobytes,
    null_if_empty,
    default_if_empty,
    plain_decimal,
    right_align,
)
from stopline.functions.times import event_millis, format_seconds
from stopline.operators.dashboard import is_red_light, short_id, with_camera_group
from stopline.operators.registry import get_payable_violations
from stopline.scaling.joins import union_all
from stopline.sources.tables import Registry

# Text ticket layout.
_BORDER = "#" * 40 + "\n"
_LABELS = ("License Number", "Rule Broken :", "Fine :")
_LABEL_WIDTH, _VALUE_WIDTH = 36, 35


class Penalty(NamedTuple):
    """The fine and notice description for one violation type."""

    fine: int
    description: str


class Tariff(NamedTuple):
    """Fines in rupees for red-light violations and for all other types."""

    red_light: Penalty = Penalty(1000, "Mandatory stop violation")
    other: Penalty = Penalty(2000, "Wrong-way driving violation")


def ticket_text(license_number: Column, rule_name: Column, fine_text: Column) -> Column:
    """Format an eight-line ticket. Long values extend their line and are never truncated."""
    values = (
        F.coalesce(license_number, F.lit("")),
        rule_name,
        F.coalesce(fine_text, F.lit("None")),
    )
    entries = [
        F.concat(
            F.lit(f"#  {label:<{_LABEL_WIDTH}}#\n#"),
            right_align(value, _VALUE_WIDTH),
            F.lit("   #\n"),
        )
        for label, value in zip(_LABELS, values)
    ]
    return F.concat(F.lit(_BORDER), *entries, F.lit(_BORDER))


def build_text_tickets(
    violations: DataFrame, cars: DataFrame, road_rules: DataFrame
) -> DataFrame:
    """Add ``file_name`` and ``ticket_text`` to each violation whose ``car`` and ``rule_id`` exist."""
    fine_text = plain_decimal(F.col("fine")).alias("fine_text")
    fines = road_rules.select(F.col("id").alias("rule_id"), "rule_name", fine_text)
    joined = violations.join(
        cars.selectExpr("id as car", "license_number"), "car"
    ).join(fines, "rule_id")
    return joined.select(
        *violations.columns,
        F.expr("concat('tickets/', car, '.txt') as file_name"),
        ticket_text(
            F.col("license_number"), F.col("rule_name"), F.col("fine_text")
        ).alias("ticket_text"),
    )


def build_latest_tickets(registry: Registry) -> DataFrame:
    """Build one ticket per car for its latest open violation, breaking ties by highest rule id."""
    latest_rule_id = F.max(F.struct("violation_time", "rule_id"))["rule_id"].alias(
        "rule_id"
    )
    latest_violations = (
        get_payable_violations(registry).groupBy("car").agg(latest_rule_id)
    )
    return build_text_tickets(
        latest_violations, registry.cars, registry.road_rules
    ).drop("rule_id")


def build_penalty_notices(docs: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Build the printable notice fields for each document."""

    def build_penalty_struct(penalty: Penalty) -> Column:
        fields = {
            "fine": penalty.fine,
            "fine_text": f"₹{penalty.fine:,}",
            "description": penalty.description,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    with_penalty = docs.withColumn(
        "terms",
        F.when(is_red_light(), build_penalty_struct(tariff.red_light)).otherwise(
            build_penalty_struct(tariff.other)
        ),
    )
    return with_penalty.select(
        "violation_id",
        short_id(),
        "violation_type",
        "camera_id",
        default_if_empty(F.col("license_plate"), "Could not be detected").alias(
            "plate_text"
        ),
        "detected_at",
        format_seconds(event_millis(F.col("frame_time"))).alias("time_text"),
        format_kilobytes(F.col("snapshot_size"), F.bround).alias("size_text"),
        F.concat(
            F.lit("data:image/png;base64,"), null_if_empty(F.col("car_snapshot_base64"))
        ).alias("image_uri"),
        "terms.*",
    )


def assess_fines(
    docs: DataFrame, cameras: DataFrame, tariff: Tariff = Tariff()
) -> DataFrame:
    """Aggregate document counts and fines at three grains: ``camera``, ``group`` and ``all``."""
    counts = docs.groupBy("camera_id").agg(
        F.count_if(is_red_light()).alias("red"), F.count("*").alias("total")
    )
    per_camera = with_camera_group(counts, cameras)
    agg_exprs = F.expr("coalesce(sum(red), 0) as n_red_light"), F.expr(
        "coalesce(sum(total - red), 0) as n_other"
    )
    grains = {"camera": ["cam_group", "camera_id"], "group": ["cam_group"], "all": []}
    totals = union_all(
        per_camera.groupBy(keys)
        .agg(*agg_exprs)
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in grains.items()
    )
    return totals.withColumn(
        "total_fine",
        F.col("n_red_light") * tariff.red_light.fine
        + F.col("n_other") * tariff.other.fine,
    )
