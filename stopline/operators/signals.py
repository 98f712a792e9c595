"""Derive each camera's red phases from the operators' signal log and join frames and violations to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopline.functions.times import HOUR, time_bucket
from stopline.operators.shapes import frame_chunk, filter_stop_band_blobs
from stopline.scaling.ordering import join_asof, with_running_aggregate, up_to_here
from stopline.schemas import FRAME_KEY
from stopline.settings import GREEN, RED
from stopline.sources.storage import materialize


def compute_red_phases(changes: DataFrame) -> DataFrame:
    """Return ``(camera_id, red_from, red_until)`` per contiguous red phase. The end is exclusive, or null if open.

    Every signal starts green. ``red`` and ``green`` set the state, ``toggle`` inverts it, and other actions are
    ignored. When several changes share a timestamp, only the state after the last one is used.
    """
    # A running min in reverse time order finds each row's next green. Red rows with the same next green form one phase.
    states = _compute_signal_states(changes)
    green_at = F.when(~F.col("red"), F.col("changed_at"))
    with_phase_end = with_running_aggregate(
        states,
        "red_until",
        F.min,
        green_at,
        by=["camera_id"],
        chunk=-F.col("hour"),
        order=[F.desc("changed_at")],
    )
    phases = (
        with_phase_end.filter("red")
        .groupBy("camera_id", "red_until")
        .agg(F.min("changed_at").alias("red_from"))
    )
    return materialize(phases.select("camera_id", "red_from", "red_until"))


def with_red_phase(df: DataFrame, phases: DataFrame) -> DataFrame:
    """Add ``red_from``: the start of each row's red phase, or null. Requires ``camera_id``, ``seq`` and ``ts``."""
    joined = join_asof(
        df, phases, by="camera_id", at="ts", since="red_from", lane=frame_chunk()
    )
    return joined.selectExpr(
        *df.columns, "if(ts >= red_until, null, red_from) as red_from"
    )


def get_signal_state_asof(df: DataFrame, phases: DataFrame) -> DataFrame:
    """Return each frame's earliest ``ts`` and the ``signal_light`` as of that time. A null ``ts`` gives green."""
    frames = with_red_phase(df.groupBy(FRAME_KEY).agg(F.min("ts").alias("ts")), phases)
    light = F.when(F.col("red_from").isNull(), GREEN).otherwise(RED)
    return frames.select(*FRAME_KEY, "ts", light.alias("signal_light"))


def count_red_phase_violations(
    phases: DataFrame, blobs: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Count stop-band hits per red phase, and how many are disputed because their frame was not labelled ``Red``."""
    hits = with_red_phase(
        filter_stop_band_blobs(blobs.drop("cx", "cy"), cameras).select(
            *FRAME_KEY, "ts", "light"
        ),
        phases,
    )
    phase_stats = hits.groupBy("camera_id", "red_from").agg(
        F.count("*").alias("hits"),
        F.count_if(F.col("light") == RED).alias("agreed"),
        F.min("ts").alias("first_hit"),
    )
    return phases.join(phase_stats, ["camera_id", "red_from"], "left").selectExpr(
        *phases.columns,
        "coalesce(hits, 0) as n_hits",
        "coalesce(hits - agreed, 0) as n_disputed",
        "unix_micros(first_hit) - unix_micros(red_from) as first_hit_us",
    )


def _compute_signal_states(changes: DataFrame) -> DataFrame:
    """Return one row per camera and change timestamp, with its ``hour`` and whether the resulting state is ``red``."""
    action = F.col("signal_action")
    effect_cols = (action != "toggle").alias("resets"), (action != "green").cast(
        "int"
    ).alias("flips")
    valid_changes = changes.filter(action.isin("red", "green", "toggle"))
    actions = valid_changes.select(
        "camera_id", "changed_at", "change_id", *effect_cols
    ).distinct()

    hour_key = ["camera_id", "hour"]
    hour_window = Window.partitionBy(hour_key).orderBy("changed_at", "change_id")
    per_timestamp = (
        _accumulate_actions(
            actions.withColumn("hour", time_bucket("changed_at", HOUR)), hour_window
        )
        .withColumn("next_at", F.lead("changed_at").over(hour_window))
        .filter("next_at is distinct from changed_at")
    )

    # An hour's net effect is equivalent to one action, so accumulating across hours gives each hour's initial state.
    camera_window = Window.partitionBy("camera_id").orderBy("hour")
    per_hour = _accumulate_actions(
        per_timestamp.filter("next_at is null"), camera_window
    )
    initial_states = per_hour.select(
        *hour_key, F.lag("flips", default=0).over(camera_window).alias("opening")
    )
    return per_timestamp.join(initial_states, hour_key).selectExpr(
        *hour_key, "changed_at", "flips != if(resets, 0, opening) as red"
    )


def _accumulate_actions(actions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each action with the cumulative effect of all actions up to and including it.

    An action is encoded as an optional reset to green (``resets``) followed by an optional toggle (``flips``).
    """
    cumulative = actions.withColumn(
        "all_flips", F.sum("flips").over(up_to_here(window))
    )
    flips_at_reset = F.last(
        F.expr("if(resets, all_flips - flips, null)"), ignorenulls=True
    ).over(up_to_here(window))
    effect_cols = {
        "resets": F.expr("undone is not null"),
        "flips": F.expr("(all_flips - coalesce(undone, 0)) % 2"),
    }
    return (
        cumulative.withColumn("undone", flips_at_reset)
        .withColumns(effect_cols)
        .select(actions.columns)
    )
