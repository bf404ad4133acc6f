"""Parquet output tables whose writes can be safely retried after a job failure.

Files are never overwritten, so a failure at any point leaves existing data intact. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import secrets
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from wickline.functions.clock import (
    local_time_literal,
    floor_local_time,
    local_time_to_hours,
)
from wickline.operators.skew import input_bytes
from wickline.operators.storage import stored_schema, to_storage
from wickline.schemas import DAY, KEY, SYMBOL, TIME, VALUES
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.workspace import Folder, materialize, scratch_scope

# About 500 MB of signal rows.
ROWS_PER_FILE = 5_000_000
# An upsert rebalances by partition only if its output files would otherwise be smaller than this.
MIN_FILE_BYTES = 512 * 2**10
_TASK_BYTES = 64 * 2**20

Period = date | int


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning of a table into ``<name>=<period>`` directories by the ``value`` expression."""

    name: str
    data_type: str
    value: Column
    parse: Callable[[str], Period]

    def folder(self, period: Period) -> str:
        return f"{self.name}={period}"

    def in_folder(self, folder: Folder) -> list[Period]:
        return [
            self.parse(name.split("=")[1]) for name in folder.names(f"{self.name}=")
        ]

    def in_rows(self, df: DataFrame) -> list[Period]:
        return [row[0] for row in df.select(self.value).distinct().collect()]

    def among(self, periods: Collection[Period]) -> Column:
        return self.value.cast("string").isin([str(period) for period in periods])

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Skewed partitions are split."""
        return df.withColumn(self.name, self.value).hint("rebalance", self.name)


def by_day(time: Column | str = TIME) -> PartitionSpec:
    return PartitionSpec(DAY, "date", to_date(time), date.fromisoformat)


def partition_by_hour(time: Column) -> PartitionSpec:
    """Return a spec that partitions by ``local_time_to_hours`` of a local timestamp."""
    return PartitionSpec("hour", "bigint", local_time_to_hours(time), int)


class BatchLog:
    """An append-only table with one ``batch=<label>`` directory per write.

    Each label is written at most once, which makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._written: set[int | str] = set()

    def has(self, label: int | str) -> bool:
        return self.batch(label).exists()

    def labels(self) -> list[str]:
        return [name.removeprefix("batch=") for name in self.folder.names("batch=")]

    def steps(self) -> list[int]:
        """Return the batch labels as sorted integers. All labels must be numeric."""
        return sorted(map(int, self.labels()))

    def write(
        self, label: int | str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if self.batch(label).write_once(df, partition_by):
            self._written.add(label)

    def read(self, *labels: int | str) -> DataFrame:
        """Read the given batches, or all currently committed batches if none are given."""
        if not labels and not self.folder.exists():
            return create_empty_df(self.spark, self.schema)
        paths = [self.batch(label).path for label in labels] or [self.folder.path]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def discard(self, label: int | str, subdir: str | None = None) -> None:
        """Delete a batch, or only its ``subdir``, if this instance wrote it.

        Batches from earlier runs are never deleted.
        """
        if label not in self._written:
            return
        if subdir is None:
            self._written.remove(label)
            self.batch(label).remove()
        else:
            (self.batch(label) / subdir).remove()

    def batch(self, label: int | str) -> Folder:
        return self.folder / f"batch={label}"


class TimePartitionedTable:
    """A table of per-symbol time series, partitioned by period. Each file is sorted by time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, periods: PartitionSpec
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path).create()
        self.schema = schema
        self.periods = periods

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the table, including its partition column.

        If ``periods`` is given, only those partition directories are listed and read.
        """
        schema = f"{self.schema}, {self.periods.name} {self.periods.data_type}"
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        if periods is None:
            return reader.parquet(self.folder.path)
        folders = (self.folder / self.periods.folder(period) for period in periods)
        paths = [folder.path for folder in folders if folder.exists()]
        return reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)

    def append(self, df: DataFrame) -> None:
        writer = self._arranged(df).write.mode("append").partitionBy(self.periods.name)
        # With the default attempt ID, this write would also commit files left by a crashed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(self.folder.path)

    @scratch_scope()
    def append_missing(self, df: DataFrame) -> None:
        """Append only the rows whose (symbol, time) key is not already in the table."""
        if self.folder.names():
            df = materialize(df)
            df = find_new_rows(
                self.read(self.periods.in_rows(df)), df, self._identity()
            )
        self.append(df)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return self.periods.grouped(df).sortWithinPartitions(self.periods.name, TIME)

    def _identity(self) -> Column:
        return struct(*KEY)


class DailyTable(TimePartitionedTable):
    """A table partitioned into ``day=<date>`` directories by the date of ``local_time``.

    Rewritten partitions are first committed together to the hidden staging directory
    ``_incoming``, then swapped with the old ones, which are retained under ``_superseded``. If the
    swap is interrupted, ``read`` uses the staged partitions and the next write completes it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema, by_day())
        self._incoming = self.folder / "_incoming"

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        existing_df = super().read(periods)
        staged_days = self.periods.in_folder(self._incoming)
        if not staged_days:
            return existing_df
        staging_table = TimePartitionedTable(
            self.spark, self._incoming.path, self.schema, self.periods
        )
        return existing_df.where(~self.periods.among(staged_days)).union(
            staging_table.read(periods)
        )

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with ``start <= local_time < end``, pruning partitions outside that range."""
        first = local_time_literal(start)
        last = local_time_literal(end - timedelta(microseconds=1))
        pruned_df = self.read().where(col(DAY).between(to_date(first), to_date(last)))
        return pruned_df.where(col(TIME).between(first, last)).drop(DAY)

    def read_positions(self) -> DataFrame:
        """Read rows with their 1-based ``position`` per day, ordered by file name and row index."""
        self._settle()
        existing_df = self.read().where(col(DAY).isNotNull())
        df = existing_df.select("*", "_metadata.file_name", "_metadata.row_index")
        # Only multi-file partitions need per-file row offsets, so skip counting the others.
        file_counts = Counter(path.split("/")[-2] for path in existing_df.inputFiles())
        days = [
            name.removeprefix(f"{DAY}=")
            for name, count in file_counts.items()
            if count > 1
        ]
        multi_file_df = df.where(col(DAY).cast("string").isin(days))
        offset = F.sum("count").over(
            Window.partitionBy(DAY).orderBy("file_name")
        ) - col("count")
        offsets_df = (
            multi_file_df.groupBy(DAY, "file_name").count().withColumn("before", offset)
        )
        position = (coalesce("before", lit(0)) + col("row_index") + 1).alias("position")
        return df.join(offsets_df, [DAY, "file_name"], "left").select(
            *existing_df.columns, position
        )

    def append(self, df: DataFrame) -> None:
        self._settle()
        super().append(df)

    def append_missing(self, df: DataFrame) -> None:
        self._settle()
        super().append_missing(df)

    @scratch_scope()
    def replace(self, df: DataFrame) -> None:
        """Upsert ``df`` by symbol and time, rewriting only the partitions that changed."""
        self._settle()
        if not self.periods.in_folder(self.folder):
            self.append(df)
            return
        df = materialize(df)
        existing_df = self.read(self.periods.in_rows(df)).select(*df.columns)
        changed_days = self.periods.in_rows(df.exceptAll(existing_df))
        if changed_days:
            df = df.where(self.periods.among(changed_days))
            unmatched_df = find_new_rows(
                df, self.read(changed_days).drop(DAY), struct(*KEY)
            )
            self._incoming.write_once(
                self._arranged(unmatched_df.unionByName(df)), [DAY]
            )
            self._settle()

    @scratch_scope()
    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[date]:
        """Compact the partitions written to since their last compaction and return their dates.

        A compacted partition is sorted by time, both within files and across files in name order.
        It is split into multiple files, written in parallel, only if it exceeds ``rows_per_file``.
        """
        self._settle()
        days = self.periods.in_folder(self.folder)
        days = [day for day in days if not self._seal(self.folder, day).exists()]
        if not days:
            return []
        df = self.read(days).withColumn("_minute", floor_local_time(col(TIME), 1))
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        ranges_df = materialize(
            _plan_file_ranges(
                df.groupBy(DAY, "_minute").count(), rows_per_file, num_tasks
            )
        )
        temp_folder = self.folder.draft()
        (
            df.join(broadcast(ranges_df), DAY)
            .where("_minute BETWEEN _first AND _last")
            .drop("_minute", "_first", "_last")
            .repartitionById(num_tasks, "_task")
            .drop("_task")
            .sortWithinPartitions(DAY, TIME)
            .write.option("maxRecordsPerFile", rows_per_file)
            .parquet(temp_folder.path, partitionBy=DAY)
        )
        for day in self.periods.in_folder(temp_folder):
            self._seal(temp_folder, day).create()
        temp_folder.move_to(self._incoming)
        self._settle()
        return days

    def _seal(self, table: Folder, day: date) -> Folder:
        """Return the compaction marker for a partition.

        The marker name includes the file count, so any append invalidates it.
        """
        folder = table / self.periods.folder(day)
        return folder / f"_compacted-{len(folder.names('part-'))}"

    def _settle(self) -> None:
        for name in self._incoming.names(f"{DAY}="):
            (self.folder / name).set_aside()
            (self._incoming / name).move_to(self.folder / name)
        self._incoming.set_aside()


class SignalTable(DailyTable):
    """The 18-column table of signal rows."""

    def __init__(
        self, spark: SparkSession, path: str, strategy: Strategy = DEFAULT_STRATEGY
    ):
        super().__init__(spark, path, stored_schema(strategy))
        self.strategy = strategy

    def store(self, signals: DataFrame, assume_new: bool = False) -> None:
        """Append signal rows not already in the table. ``assume_new`` skips the existence check."""
        df = to_storage(signals, self.strategy)
        if assume_new:
            self.append(df)
        else:
            self.append_missing(df)

    def rebuild(self, signals: DataFrame) -> None:
        """Upsert signal rows by symbol and time."""
        self.replace(to_storage(signals, self.strategy))

    def _identity(self) -> Column:
        # Symbols spelled "nan" are all stored as null, so only candle values can distinguish them.
        return struct(*KEY, when(col(SYMBOL).isNull(), struct(*VALUES)).alias("candle"))


class UpsertTable:
    """A copy-on-write table with one row per ``key``, optionally partitioned by ``periods``.

    Each upsert writes the affected partitions to a new ``version=<n>`` directory, and reads resolve
    each partition to the latest version that contains it. Multi-partition updates are therefore
    atomic and do not affect concurrent readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        periods: PartitionSpec | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.periods = periods
        self._newest: int | None = None
        self._paths: dict[Period | None, str] = {}

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions in ``periods``."""
        snapshot = self._current()
        paths = [
            snapshot[p]
            for p in (snapshot if periods is None else periods)
            if p in snapshot
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.columns)

    def create(
        self, df: DataFrame, partitions: Collection[Period] | None = None
    ) -> None:
        """Initialize the table from ``df`` using ``replace``, unless a version already exists."""
        if not self._versions():
            self.replace(df, partitions)

    def upsert(
        self,
        updates_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        partitions: Collection[Period] | None = None,
    ) -> list[Period]:
        """Upsert ``updates_df`` by key and return the rewritten partitions.

        If given, ``merge(existing_df, updates_df)`` computes the new contents of those partitions
        instead. When the updates are read from a table, pass all the ``partitions`` they affect to
        avoid materializing a temporary copy.
        """
        merge = merge or self._replace_keys
        if self.periods is None or not self._current():
            return self.replace(merge(self.read(), updates_df))
        with scratch_scope():
            if partitions is None:
                updates_df = materialize(updates_df)
                partitions = self.periods.in_rows(updates_df)
            return (
                self.replace(merge(self.read(partitions), updates_df), partitions)
                if partitions
                else []
            )

    def replace(
        self, df: DataFrame, partitions: Collection[Period] | None = None
    ) -> list[Period]:
        """Overwrite the partitions present in ``df`` and return their values.

        Passing those values as ``partitions`` lets large writes to few partitions skip the shuffle.
        """
        self._current()
        target = self._version(0 if self._newest is None else self._newest + 1)
        df = df.select(*self.columns)
        if self.periods is None:
            written = target.write_once(df)
        elif (
            partitions and self._bytes_per_task(df) >= len(partitions) * MIN_FILE_BYTES
        ):
            df = df.withColumn(self.periods.name, self.periods.value)
            written = target.write_once(df, [self.periods.name])
        else:
            written = target.write_once(self.periods.grouped(df), [self.periods.name])
        if not written:
            raise RuntimeError(f"another writer made {target.path}")
        return self.periods.in_folder(target) if self.periods else []

    def superseded(self) -> list[str]:
        """Return directories no longer in the current snapshot, for retention cleanup."""
        active_paths = set(self._current().values())
        unused_paths = []
        for version in self._versions()[:-1]:
            paths = self._parts(version).values()
            stale_paths = [path for path in paths if path not in active_paths]
            unused_paths += (
                [self._version(version).path]
                if len(stale_paths) == len(paths)
                else stale_paths
            )
        return unused_paths

    def _bytes_per_task(self, df: DataFrame) -> int:
        return min(
            input_bytes(df) // self.spark.sparkContext.defaultParallelism, _TASK_BYTES
        )

    def _replace_keys(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, self.key, "left_anti").unionByName(
            updates_df
        )

    def _current(self) -> dict[Period | None, str]:
        """Return the latest path for each partition.

        Versions are immutable, so only new ones need to be listed.
        """
        if self._newest is None or not self._version(self._newest).exists():
            for version in self._versions():
                self._take_in(version)
        while self._newest is not None and self._version(self._newest + 1).exists():
            self._take_in(self._newest + 1)
        return self._paths

    def _take_in(self, version: int) -> None:
        self._paths |= self._parts(version)
        self._newest = version

    def _parts(self, version: int) -> dict[Period | None, str]:
        folder = self._version(version)
        if self.periods is None:
            return {None: folder.path}
        return {
            p: (folder / self.periods.folder(p)).path
            for p in self.periods.in_folder(folder)
        }

    def _versions(self) -> list[int]:
        return [
            int(name.removeprefix("version=")) for name in self.folder.names("version=")
        ]

    def _version(self, version: int) -> Folder:
        return self.folder / f"version={version:010d}"


def find_new_rows(known: DataFrame, df: DataFrame, join_key: Column) -> DataFrame:
    """Anti-join ``df`` against ``known`` on ``join_key``, a struct in which nulls compare equal."""
    known_keys_df = known.select(join_key.alias("_known")).hint("merge")
    return df.join(known_keys_df, join_key == col("_known"), "left_anti")


def _plan_file_ranges(
    minutes: DataFrame, rows_per_file: int, num_tasks: int
) -> DataFrame:
    """Split each day into time ranges (``_first`` to ``_last``) of roughly one file each.

    ``minutes`` holds per-minute row counts. Each range is assigned a ``_task`` in proportion to its
    row offset. This gives range partitioning without the full scan that Spark's range partitioner
    needs for sampling.
    """

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    file_index = floor(
        count_preceding(Window.partitionBy(DAY).orderBy("_minute")) / rows_per_file
    )
    agg_exprs = (
        "min(_minute) AS _first",
        "max(_minute) AS _last",
        "sum(count) AS count",
    )
    ranges_df = (
        minutes.withColumn("_piece", file_index)
        .groupBy(DAY, "_piece")
        .agg(*map(expr, agg_exprs))
    )
    task_id = (
        count_preceding(Window.orderBy("_first"))
        * num_tasks
        / F.sum("count").over(Window.partitionBy())
    )
    return ranges_df.select(DAY, "_first", "_last", task_id.cast("int").alias("_task"))
