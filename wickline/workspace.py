"""Utilities for output and scratch folders on the file system shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Output subfolders: the latest report or model, and archived versions, which readers ignore.
CURRENT_VERSION_DIR = "edition=current"
SUPERSEDED = "_superseded"

_scratch_tables: ContextVar[list[Folder]] = ContextVar("scratch_tables")


@dataclass(frozen=True)
class Folder:
    """A folder on any file system that Spark can access. ``folder / "name"`` returns a child."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._location.getParent().toString() or ".")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def draft(self) -> Folder:
        """Return a unique staging path that is hidden from readers of this folder."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def set_aside(self) -> None:
        """Archive this folder, if it exists, under the sibling ``SUPERSEDED`` folder."""
        if self.exists():
            name = f"{self._location.getName()}-{uuid.uuid4().hex}"
            self.move_to((self.parent / SUPERSEDED).create() / name)

    @contextmanager
    def new_edition(self) -> Iterator[Folder]:
        """Yield a staging folder, promoted to ``CURRENT_VERSION_DIR`` on success if written."""
        staging_dir = self.draft()
        yield staging_dir
        if staging_dir.exists():
            (self / CURRENT_VERSION_DIR).set_aside()
            staging_dir.move_to(self / CURRENT_VERSION_DIR)

    def publish(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as the current version and return a DataFrame that reads from it."""
        with self.new_edition() as staging_dir:
            rows.write.partitionBy(*partition_by).parquet(staging_dir.path)
        return self.spark.read.schema(rows.schema).parquet(
            (self / CURRENT_VERSION_DIR).path
        )

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders the caller created in this run."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._location)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` here as a new Parquet table and return a DataFrame that reads from it."""
        rows.write.parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def write_once(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Write ``rows`` here unless the folder exists, and return whether they were written.

        Files are written to a hidden staging folder that is then renamed, so the write is
        atomic and safe to retry after any failure.
        """
        if self.exists():
            return False
        staging_dir = self.parent.draft()
        rows.write.partitionBy(*partition_by).parquet(staging_dir.path)
        staging_dir.move_to(self)
        return True

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
    return Folder(spark, sc.getCheckpointDir())


def allocate_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a newly allocated one."""
    return allocate_folder(spark, prefix) if path is None else Folder(spark, path)


def allocate_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    return _register_scratch_folder(allocate_folder(spark, "scratch").create())


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store them in a scratch table that survives executor loss.

    The table is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    scratch_dir = allocate_folder(rows.sparkSession, "scratch")
    stored_df = scratch_dir.store(rows)
    _register_scratch_folder(scratch_dir)
    return stored_df


def _register_scratch_folder(folder: Folder) -> Folder:
    scope = _scratch_tables.get(None)
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside a ``with`` block when the block exits."""
    scratch_dirs: list[Folder] = []
    token = _scratch_tables.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
