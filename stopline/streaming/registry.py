"""An incrementally updated registry, in which an edit rewrites only the date partitions it affects.

Each batch of edits atomically publishes one version directory containing the changed log partitions, the added
cars, the rejected edits, and a manifest that maps each date partition to the version that currently holds it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopline.functions.times import utc_date
from stopline.operators import edits
from stopline.scaling.joins import union_all
from stopline.schemas import TABLE_SCHEMAS
from stopline.session import run_concurrently
from stopline.sources.sinks import partition_dir_name, get_latest_version, version_path
from stopline.sources.storage import Location, StageScope, draft_of, materialize
from stopline.sources.summaries import SummarisedFolder, read_with_summaries
from stopline.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)

LIVE_KINDS = ("add_car", "add_violation", "clear_violation")

_DAY, _NOTE = "log_date", "_registry.json"
_VIOLATION_LOG_SCHEMA = (
    f"{TABLE_SCHEMAS['violations']}, added_by bigint, cleared_by bigint"
)
_REJECTED_EDITS_SCHEMA = (
    "edit_id bigint, edit_kind string, reason string, winner_edit_id bigint"
)


class LiveRegistry:
    """The cars and violation log in a directory, as of the time it is opened. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._version = get_latest_version(spark, path)
        manifest_file = self._at(self._version) / _NOTE
        self.exists = manifest_file.exists()
        self._note = (
            json.loads(manifest_file.read())
            if self.exists
            else {"days": {}, "batches": {}}
        )

    @classmethod
    def create(cls, path: str, cars: DataFrame, violations: DataFrame) -> LiveRegistry:
        """Open the registry at ``path``, initializing it with copies of the two tables if it does not exist."""
        registry = cls(cars.sparkSession, path)
        if not registry.exists:
            initial_log = violations.withColumns(
                dict.fromkeys(["added_by", "cleared_by"], F.lit(None).cast("bigint"))
            )
            registry._publish(
                cars, initial_log, registry._read(_REJECTED_EDITS_SCHEMA, []), {}
            )
        return registry

    def cars(self) -> DataFrame:
        initial_cars = self._read_cars([self._at(0).path])
        return initial_cars.union(
            read_with_summaries([self._added_cars()], self._read_cars)
        )

    def violations(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the violation log, optionally limited to an inclusive date range.

        Each row includes its ``log_date`` and the IDs of the edits that added and cleared it.
        """
        if start_date is None and end_date is None:
            return self._days(self._note["days"])
        low = partition_dir_name(_DAY, start_date or date.min)
        high = partition_dir_name(_DAY, end_date or date.max)
        return self._days(day for day in self._note["days"] if low <= day <= high)

    def rejected_edits(self) -> DataFrame:
        """Read the inserts with key conflicts and the unsupported (``other_kind``) edits, each with its ``reason``."""
        return self._read(
            _REJECTED_EDITS_SCHEMA, [f"{self._folder.path}/version=*/rejected_edits"]
        )

    def apply(self, submitted: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Apply one or more edits in submission order.

        Streams pass ``batch`` as ``(stream_id, batch_id)``, so that a batch replayed after a restart is skipped.
        """
        if batch and self._note["batches"].get(batch[0], -1) >= batch[1]:
            return
        with StageScope():
            submitted = materialize(submitted.dropDuplicates(["edit_id"]))
            log_edits = submitted.filter(
                F.col("edit_kind").isin(*LIVE_KINDS[1:])
            ).dropna(subset="violation_time")
            existing = self._days(_day_partitions(log_edits)).drop(_DAY)
            validated = materialize(
                edits.validate_inserts(
                    submitted, {"cars": self.cars(), "violations": existing}
                )
            )
            edited = materialize(
                edits.apply_violation_edits(existing, validated, submitted)
            )
            changed_days = _day_partitions(edited.filter("changed"))
            rewritten = edited.filter(
                utc_date("violation_time").isin(list(changed_days.values()))
            ).drop("changed")

            unsupported = submitted.filter(
                ~F.coalesce(F.col("edit_kind").isin(*LIVE_KINDS), F.lit(False))
            )
            unsupported_rejects = unsupported.select(
                "edit_id", "edit_kind", F.lit("other_kind").alias("reason")
            )
            rejected = union_all(
                [edits.key_conflicts(validated), unsupported_rejects]
            ).hint("rebalance")
            new_cars = edits.add_cars(self._read_cars([]), validated).hint("rebalance")
            self._publish(new_cars, rewritten, rejected, dict([batch] if batch else []))
        self._added_cars().catch_up(self._read_cars, lambda cars: cars.orderBy("id"))
        log.info(
            "Version %d of %s rewrote %d days",
            self._version,
            self._folder.path,
            len(changed_days),
        )

    def _publish(
        self,
        cars: DataFrame,
        days: DataFrame,
        rejected: DataFrame,
        batches: dict[str, int],
    ) -> None:
        version = self._version + 1
        partitioned = days.withColumn(_DAY, utc_date("violation_time")).hint(
            "rebalance", _DAY
        )
        with draft_of(self._at(version)) as staging:
            run_concurrently(
                self._spark,
                lambda: cars.write.parquet(f"{staging.path}/cars"),
                lambda: partitioned.write.parquet(
                    f"{staging.path}/violations", partitionBy=_DAY
                ),
                lambda: rejected.write.parquet(f"{staging.path}/rejected_edits"),
            )
            written_days = dict.fromkeys(
                (staging / "violations").names(f"{_DAY}="), version
            )
            manifest = {
                "days": self._note["days"] | written_days,
                "batches": self._note["batches"] | batches,
            }
            (staging / _NOTE).write(json.dumps(manifest).encode())
        self._version, self._note, self.exists = version, manifest, True

    def _days(self, names: Iterable[str]) -> DataFrame:
        versions = self._note["days"]
        paths = [
            f"{version_path(self._folder.path, versions[day])}/violations/{day}"
            for day in names
            if day in versions
        ]
        return self._read(_VIOLATION_LOG_SCHEMA, paths).withColumn(
            _DAY, utc_date("violation_time")
        )

    def _added_cars(self) -> SummarisedFolder:
        return SummarisedFolder(
            self._folder,
            "added_cars",
            (f"version={index + 1}" for index in range(self._version)),
        )

    def _read_cars(self, version_paths: list[str]) -> DataFrame:
        return self._read(
            TABLE_SCHEMAS["cars"], [f"{path}/cars" for path in version_paths]
        )

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*paths)

    def _at(self, version: int) -> Location:
        return Location(self._spark, version_path(self._folder.path, version))


def start_registry_edits(
    submitted: DataFrame,
    cars: DataFrame,
    violations: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a stream of edits to a ``LiveRegistry`` in ``target``, which starts as a copy of the two tables."""
    registry = LiveRegistry.create(target, cars, violations)
    spark = submitted.sparkSession

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads((Location(spark, checkpoint) / "metadata").read())["id"]
        registry.apply(batch, (stream_id, batch_id))

    return start_foreach_batch(submitted, apply_batch, checkpoint, every)


def read_audit_log(spark: SparkSession, target: str) -> DataFrame:
    """Read a live registry's violation log with each row's edit IDs and a ``has_car`` flag for registered cars."""
    registry = LiveRegistry(spark, target)
    entries = registry.violations()
    cars = registry.cars().selectExpr("id as car", "true as has_car")
    return (
        entries.join(cars, "car", "left")
        .fillna({"has_car": False})
        .select(*entries.columns, "has_car")
    )


def _day_partitions(df: DataFrame) -> dict[str, date]:
    """Return the distinct UTC dates of ``violation_time``, keyed by partition directory name."""
    return {
        partition_dir_name(_DAY, day): day
        for (day,) in df.select(utc_date("violation_time")).distinct().collect()
    }
