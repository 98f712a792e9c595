"""Hadoop file system helpers and shared scratch storage for intermediate tables."""

from __future__ import annotations

import io
import posixpath
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from importlib import resources
from importlib.resources.abc import Traversable
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from stopline.session import is_local_mode

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_stage_folders: WeakKeyDictionary[DataFrame, _StageFolder] = WeakKeyDictionary()
_active_scope: ContextVar[StageScope | None] = ContextVar("stage_scope", default=None)


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        return self._system.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        # Fetch all paths as one string, since a Py4J call per path is slow for large directories.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._handle)
        )
        names = map(
            posixpath.basename,
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0"),
        )
        return sorted(name for name in names if name and name.startswith(prefix))

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def read(self) -> bytes:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        stream = self._system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._handle, epoch_millis, -1)


@contextmanager
def draft_of(target: Location) -> Iterator[Location]:
    """Yield a hidden staging directory next to ``target``, and rename it to ``target`` if the block succeeds."""
    staging_dir = Location(
        target.spark,
        posixpath.join(
            posixpath.dirname(target.path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
        ),
    )
    yield staging_dir
    staging_dir.move_to(target)


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, where every executor can read and write."""
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or _get_fallback_folder(
        spark.sparkContext
    )
    return f"{shared_dir.rstrip('/')}/stopline-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


class _StageFolder(Location):
    """A scratch directory for one intermediate table. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, scratch_path(spark, "stage"))

    def remove(self) -> None:
        self._system.delete(self._handle, True)


class StageScope:
    """A context manager that, on exit, deletes the tables materialized inside it."""

    def __enter__(self) -> StageScope:
        self._folders: list[_StageFolder] = []
        self._outer = _active_scope.get()
        self._token = _active_scope.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_scope.reset(self._token)
        for folder in self._folders:
            folder.remove()

    @classmethod
    def around(
        cls, job: Callable[_Arguments, _Result]
    ) -> Callable[_Arguments, _Result]:
        """Decorate a job so that each call runs in its own scope. The job must return only published data."""

        @wraps(job)
        def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
            with cls():
                return job(*args, **kwargs)

        return wrapper

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a materialized table from this scope's cleanup. Ownership passes to the enclosing scope, if any."""
        folder = _stage_folders[table]
        self._folders.remove(folder)
        if self._outer:
            self._outer._folders.append(folder)
        return table


def materialize(table: DataFrame, **options: object) -> DataFrame:
    """Write a table to shared scratch storage with the given Parquet ``options`` and read it back.

    This truncates its lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a downstream join broadcasts the table only if it is small.
    """
    folder = _StageFolder(table.sparkSession)
    if scope := _active_scope.get():
        scope._folders.append(folder)
    table.write.options(**options).parquet(folder.path)
    materialized_df = table.sparkSession.read.schema(table.schema).parquet(folder.path)
    _stage_folders[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call this only once nothing will read them again."""
    for table in tables:
        _stage_folders.pop(table).remove()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the block. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files("stopline"), "stopline")
        target = Location(spark, scratch_path(spark, "stopline") + ".zip")
        target.write(buffer.getvalue())
        context.addPyFile(target.uri())
        _shipped_app_ids.add(context.applicationId)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@cache
def _get_fallback_folder(context: SparkContext) -> str:
    """Return the scratch root for a session that configures none. A temporary directory works only in local mode."""
    if checkpoint_dir := context.getCheckpointDir():
        return checkpoint_dir
    if not is_local_mode(context):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="stopline-")
