"""Parquet tables with atomic writes.

Plain `append` and `overwrite` can leave a partial batch behind, and cannot replace a table that is being read.
Instead, each batch is written to a new folder, which is added to a versioned manifest in `_versions` only once
the write completes. Data files are immutable. Each table supports one writer at a time.
"""

import json
import time
from collections import Counter, deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barlake.functions.dates import timestamp
from barlake.schemas import BAR_KEY
from barlake.session import changed_settings
from barlake.sources.folder import DATA_SUBDIR, Folder, get_data_folder
from barlake.sources.frames import create_empty_dataframe

# Lets a task write to this many partitions concurrently, instead of first sorting its rows by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


@dataclass(frozen=True)
class TablePart:
    """Manifest entry for one data folder. Incremental reads use `last_date` to skip it without opening it.

    An external (`adopted`) folder may gain files, so `last_date` is valid only while its `extent` is unchanged.
    """

    folder: str
    last_date: str | None = None
    partition: str | None = None
    buckets: int | None = None
    adopted: bool = False
    extent: str | None = None

    def reaches_past(self, mark: datetime | None) -> bool:
        return self.last_date is not None and (
            mark is None or datetime.fromisoformat(self.last_date) > mark
        )


@dataclass(frozen=True)
class StagedWrite:
    """A written but uncommitted batch. `seen` holds the metrics observed during the write."""

    version: int
    part: TablePart
    seen: Mapping[str, int]

    @property
    def row_count(self) -> int:
        return self.seen["row_count"]


class VersionedFolders:
    """A fixed-schema table stored as a versioned list of folders. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema.toNullable()
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._latest_seen = 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist."""
        self._latest_seen = self._latest_seen or len(self._folder.names("_versions"))
        while self._folder.exists(_version_file_path(self._latest_seen + 1)):
            self._latest_seen += 1
        return self._latest_seen

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version():
            self._commit(0, [])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self._parts())

    def locations(self) -> list[str]:
        """Return the paths of the current data folders, oldest first."""
        return [self._location(part) for part in self._parts()]

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced or incomplete writes. They are safe to delete once no job is running."""
        used = {get_data_folder(part.folder) for part in self._parts()}
        return [
            f"{self.path}/{DATA_SUBDIR}/{name}"
            for name in self._folder.names(DATA_SUBDIR)
            if f"{DATA_SUBDIR}/{name}" not in used
        ]

    def _location(self, part: TablePart) -> str:
        return part.folder if part.adopted else f"{self.path}/{part.folder}"

    def _read(self, parts: list[TablePart]) -> DataFrame:
        if not parts:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._location, parts))

    def _parts(self) -> list[TablePart]:
        version = self.version()
        manifest = (
            json.loads(self._folder.read_text(_version_file_path(version)))
            if version
            else []
        )
        return [TablePart(**entry) for entry in manifest]

    def _partitions_in(self, folder: str) -> list[TablePart]:
        partition_dirs = [
            name for name in self._folder.names(folder) if name.startswith("part=")
        ]
        return [
            TablePart(f"{folder}/{name}", partition=name.removeprefix("part="))
            for name in partition_dirs
        ]

    def _commit(self, base_version: int, parts: list[TablePart]) -> None:
        """Write the next manifest. Raises FileExistsError if the table has changed since `base_version`."""
        self._folder.create_text(
            _version_file_path(base_version + 1),
            json.dumps([asdict(part) for part in parts]),
        )


class Table(VersionedFolders):
    """A table that supports batch appends and full overwrites. Each batch is staged, validated, then committed.

    If `buckets` is set, a new table is bucketed by ticker. `on_change` is called after every data change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        buckets: int | None = None,
        on_change: Callable[[], None] | None = None,
    ):
        super().__init__(spark, path, schema)
        self._first_buckets = buckets
        self._on_change = on_change
        self._last_dates: dict[tuple[str, str], str | None] = {}

    def buckets(self) -> int | None:
        """Return the number of ticker buckets, or None if unbucketed. The first batch fixes this value."""
        return next((part.buckets for part in self._parts()), self._first_buckets)

    def mark(self) -> datetime | None:
        """Return the high-water mark: the latest `date` in the table, or None if it is empty."""
        return max(
            (
                datetime.fromisoformat(part.last_date)
                for part in self._parts()
                if part.last_date
            ),
            default=None,
        )

    def has_rows_after(self, mark: datetime | None) -> bool:
        return any(part.reaches_past(mark) for part in self._parts())

    def read_after(self, mark: datetime | None) -> DataFrame:
        """Read rows dated strictly after `mark`, or all rows if it is None."""
        df = self._read([part for part in self._parts() if part.reaches_past(mark)])
        return df.filter(col("date") > timestamp(mark)) if mark else df

    def read_from(self, start_date: datetime | None) -> DataFrame:
        """Read rows dated on or after `start_date`, or all rows if it is None."""
        return self.read_after(start_date and start_date - timedelta.resolution)

    def adopt(self, path: str, last_date: datetime | None = None) -> None:
        """Register external Parquet data as the table's contents, without copying or modifying it.

        `last_date` is computed if not provided. Files added later are included and advance the high-water mark.
        """
        version = self.version()
        folder = Folder(self.spark, path)
        stats = (
            {"last_date": last_date.isoformat(), "extent": folder.extent()}
            if last_date
            else {}
        )
        self._commit(
            version, [self._up_to_date(TablePart(folder.path, adopted=True, **stats))]
        )

    def make_flat(self) -> None:
        """Replace single-file or nested external data with a flat copy, as the catalog supports neither layout."""
        for part in self._parts():
            if part.adopted and not Folder(self.spark, part.folder).is_flat():
                staged = self.stage(self._read([part]))
                self._commit(
                    staged.version,
                    [
                        staged.part if p.folder == part.folder else p
                        for p in self._parts()
                    ],
                )

    def stage(self, rows: DataFrame, **metrics: Column) -> StagedWrite:
        """Write `rows` without committing. `metrics` need no extra scan and may use columns outside the schema."""
        version = self.version()
        folder = self._folder.new_data_folder()
        metrics["row_count"] = F.count("*")
        if "date" in self.schema.names:
            metrics["last_date"] = F.max("date")
        observation = Observation()
        observed_df = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
        buckets = self.buckets()
        _write(observed_df.to(self.schema), f"{self.path}/{folder}", buckets)
        stats = observation.get
        last_date = stats.pop("last_date", None)
        return StagedWrite(
            version,
            TablePart(folder, last_date and last_date.isoformat(), buckets=buckets),
            stats,
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self._read([staged.part])

    def append(self, staged: StagedWrite) -> DataFrame:
        """Append the staged batch and return the committed rows. An empty batch is discarded without a commit."""
        if not staged.row_count:
            self.discard(staged)
            return self._read([])
        self._commit(staged.version, [*self._parts(), staged.part])
        return self._read([staged.part])

    def replace(self, staged: StagedWrite) -> DataFrame:
        """Overwrite the table with the staged batch and return the committed rows."""
        self._commit(staged.version, [staged.part])
        return self._read([staged.part])

    def discard(self, staged: StagedWrite) -> None:
        """Delete the uncommitted files written by `stage`."""
        self._folder.remove_if_own(staged.part.folder)

    def regroup(
        self,
        locations: Collection[str],
        rows: DataFrame,
        validate: Callable[[DataFrame], Mapping[str, datetime]],
    ) -> None:
        """Replace the folders at `locations` with `rows`, partitioned by the `part` column.

        `validate` receives the written rows. It returns each partition's latest date, or raises to abort the commit.
        """
        version = self.version()
        folder = self._folder.new_data_folder()
        buckets = self.buckets()
        try:
            _write(rows, f"{self.path}/{folder}", buckets, "part")
            written = self._partitions_in(folder)
            last_dates = validate(self._read(written))
        except Exception:
            self._folder.remove_if_own(folder)
            raise
        new_parts = [
            replace(
                part, last_date=last_dates[part.partition].isoformat(), buckets=buckets
            )
            for part in written
        ]
        self._commit(
            version,
            [part for part in self._parts() if self._location(part) not in locations]
            + new_parts,
        )

    def locations_by_partition(self) -> dict[str | None, list[str]]:
        """Group current folder paths by the partition `regroup` assigned. Folders added by loads are keyed by None."""
        locations = {}
        for part in self._parts():
            locations.setdefault(part.partition, []).append(self._location(part))
        return locations

    def _parts(self) -> list[TablePart]:
        return [
            self._up_to_date(part) if part.adopted else part
            for part in super()._parts()
        ]

    def _up_to_date(self, adopted: TablePart) -> TablePart:
        extent = Folder(self.spark, adopted.folder).extent()
        if extent == adopted.extent or "date" not in self.schema.names:
            return adopted
        if (adopted.folder, extent) not in self._last_dates:
            last_date = self._read([adopted]).agg(F.max("date")).first()[0]
            self._last_dates[adopted.folder, extent] = (
                last_date and last_date.isoformat()
            )
        return replace(
            adopted, last_date=self._last_dates[adopted.folder, extent], extent=extent
        )

    def _commit(self, base_version: int, parts: list[TablePart]) -> None:
        super()._commit(base_version, parts)
        if self._on_change and parts:
            self._on_change()


class PartitionedTable(VersionedFolders):
    """A table that rewrites only the partitions that change.

    `partition` must have low, bounded cardinality, such as days, months or hash buckets. A long-running writer
    deletes folders that it both wrote and replaced, after waiting `grace_seconds` for readers to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        grace_seconds: float = 6 * 3600,
    ):
        super().__init__(spark, path, schema)
        self._partition = partition.cast("string")
        self._grace_seconds = grace_seconds
        self._expiring: deque[tuple[float, TablePart]] = deque()

    def partitions(self) -> set[str]:
        """Return the partitions that contain data."""
        return {part.partition for part in self._parts()}

    def crowded_partitions(self, max_folders: int = 32) -> set[str]:
        """Return the partitions that have more than `max_folders` folders and need compaction."""
        folder_counts = Counter(part.partition for part in self._parts())
        return {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in `rows`."""
        return {row[0] for row in rows.select(self._partition).distinct().collect()}

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self._read(
            [part for part in self._parts() if part.partition in partitions]
        )

    def replace_partitions(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        if_any: Column | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically drop `partitions` and append `rows`. If `if_any` is set, commit only if a new row matches it.

        Rebalancing writes one file per small partition and splits large ones across tasks. Evenly distributed input
        that spans few partitions can skip that shuffle; each task then writes one file per partition.
        """
        version = self.version()
        folder = self._folder.new_data_folder()
        partitioned_df = rows.to(self.schema).withColumn("part", self._partition)
        output_df = (
            partitioned_df.hint("rebalance", "part") if rebalance else partitioned_df
        )
        with changed_settings(
            rows.sparkSession, {} if rebalance else _CONCURRENT_WRITERS_CONF
        ):
            output_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        new_parts = self._partitions_in(folder)
        is_noop = version and not new_parts and not partitions
        if is_noop or (
            if_any is not None and self._read(new_parts).filter(if_any).isEmpty()
        ):
            self._folder.remove_if_own(folder)
            return
        self._exchange(version, partitions, new_parts)

    def write_partition(self, partition: str, rows: DataFrame) -> str:
        """Overwrite `partition` without a shuffle and return its new path. All `rows` must belong to it."""
        version = self.version()
        part = TablePart(self._folder.new_data_folder(), partition=partition)
        rows.to(self.schema).write.parquet(self._location(part))
        self._exchange(version, {partition}, [part])
        return self._location(part)

    def drop_partitions(self, partitions: Collection[str]) -> None:
        self._exchange(self.version(), partitions, [])

    def _exchange(
        self, version: int, partitions: Collection[str], new_parts: list[TablePart]
    ) -> None:
        current_parts = self._parts()
        self._commit(
            version,
            [part for part in current_parts if part.partition not in partitions]
            + new_parts,
        )
        self._retire([part for part in current_parts if part.partition in partitions])

    def _retire(self, replaced_parts: list[TablePart]) -> None:
        now = time.monotonic()
        self._expiring.extend(
            (now + self._grace_seconds, part) for part in replaced_parts
        )
        while self._expiring and self._expiring[0][0] <= now:
            self._folder.remove_if_own(self._expiring.popleft()[1].folder)


def _write(rows: DataFrame, path: str, buckets: int | None, *partition: str) -> None:
    writer = rows.write.partitionBy(*partition)
    if not buckets:
        writer.parquet(path)
        return
    # Bucketed writes must go through the catalog. The table is external, so dropping it keeps the files.
    temp_table = f"barlake_batch_{uuid4().hex}"
    writer.bucketBy(buckets, "ticker").sortBy(*BAR_KEY).saveAsTable(
        temp_table, "parquet", path=path
    )
    rows.sparkSession.sql(f"DROP TABLE {temp_table}")


def _version_file_path(version: int) -> str:
    return f"_versions/{version:010d}.json"
