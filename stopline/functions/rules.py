"""Predicates for vehicle classification and violation detection.

Each rule is shared by DataFrame transformations and stateful streaming code. Blob fields and camera
settings are accessed through ``get``: pass ``F.col`` to build a Column expression, or a dict's ``get``
to evaluate the rule in Python.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopline.settings import DIRECTION, RED, RED_LIGHT, RULE_ID, VIOLATION_TYPE

FieldGetter = Callable[[str], Any]


def box_centre(get: FieldGetter = F.col) -> tuple[Any, Any]:
    """Return the unrounded centre of the bounding box (not the blob's centroid)."""
    return get("x") + get("w") / 2, get("y") + get("h") / 2


def is_too_small(get: FieldGetter = F.col) -> Column | bool:
    """Check whether the blob's area is below the vehicle range for its camera's detector."""
    below_red_light_min = (get("detector") == RED_LIGHT) & (
        get("area") < get("red_light_min_area")
    )
    return below_red_light_min | (get("detector") == DIRECTION) & (
        get("area") <= get("direction_min_area")
    )


def is_too_large(get: FieldGetter = F.col) -> Column | bool:
    """Check whether the blob's area is above the vehicle range. Only direction cameras have an upper bound."""
    return (get("detector") == DIRECTION) & (get("area") >= get("direction_max_area"))


def is_vehicle(detector: str, get: FieldGetter = F.col) -> Column | bool:
    """Check whether the blob's area is within the vehicle range for the given detector."""
    if detector == RED_LIGHT:
        return get("area") >= get("red_light_min_area")
    return _strictly_between(
        get("area"), get("direction_min_area"), get("direction_max_area")
    )


def in_watched_lanes(get: FieldGetter = F.col) -> Column | bool:
    """Check whether the box centre is strictly between the left and right ends of the stop line."""
    return _strictly_between(box_centre(get)[0], get("stop_left"), get("stop_right"))


def in_stop_band(get: FieldGetter = F.col) -> Column | bool:
    """Check whether the box centre is inside the stop band (bounds exclusive)."""
    return in_watched_lanes(get) & _strictly_between(
        box_centre(get)[1], get("stop_top"), get("stop_bottom")
    )


def in_approach_zone(get: FieldGetter = F.col) -> Column | bool:
    """Check whether the box centre is within the stop line's approach margin, where it blocks baseline updates."""
    top = get("stop_top") - get("approach_margin")
    bottom = get("stop_bottom") + get("approach_margin")
    return in_watched_lanes(get) & _strictly_between(box_centre(get)[1], top, bottom)


def runs_red_light(get: FieldGetter = F.col) -> Column | bool:
    """Check whether a vehicle is centred in the stop band while the light is exactly ``Red``."""
    return is_vehicle(RED_LIGHT, get) & (get("light") == RED) & in_stop_band(get)


def crossed_up(get: FieldGetter = F.col) -> Column | bool:
    """Check whether the track crossed the upper tripwire between its previous y positions, from ``p2`` to ``p1``."""
    return (get("p1") < get("up_line")) & (get("p2") >= get("up_line"))


def crossed_down(get: FieldGetter = F.col) -> Column | bool:
    """Check whether the track crossed the lower tripwire in the wrong direction, from ``p2`` to ``p1``."""
    return (get("p1") > get("down_line")) & (get("p2") <= get("down_line"))


def violation_type(detector: Column) -> Column:
    """Map a detector to the violation type used in documents."""
    return F.when(detector == DIRECTION, VIOLATION_TYPE[DIRECTION]).otherwise(
        VIOLATION_TYPE[RED_LIGHT]
    )


def rule_id(detector: Column) -> Column:
    """Map a detector to the ID of the registry rule it enforces."""
    return (
        F.when(detector == DIRECTION, RULE_ID[DIRECTION])
        .otherwise(RULE_ID[RED_LIGHT])
        .cast("bigint")
    )


def _strictly_between(value: Any, low: Any, high: Any) -> Column | bool:
    return (value > low) & (value < high)
