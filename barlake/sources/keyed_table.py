"""Merge-on-read tables with one current row per key, where write cost scales with the size of the change."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructType

from barlake.operators.versions import get_latest_records
from barlake.schemas import LONG, struct_of
from barlake.sources.table import PartitionedTable

MAX_FOLDERS = 32


class KeyedTable(PartitionedTable):
    """A table that appends changed rows with a version number and resolves the latest row per `key` on read.

    The latest row is the highest by `order`, with ties broken by version. A partition is compacted only after
    `MAX_FOLDERS` appends. `partition` must be derived from the key. Nulls in the key are treated as regular values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        key: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            struct_of(schema, _version=LONG, _deleted=BooleanType()),
            partition,
        )
        self._columns = schema.names
        self._key = key
        self._order = [*order, "_version"]

    def read(self) -> DataFrame:
        return self.read_partitions(self.partitions())

    def read_partitions(
        self,
        partitions: Collection[str],
        among: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current rows of `partitions`, optionally semi-joined to the key columns in `among`.

        Passing `columns` prunes the other columns before the deduplication shuffle; a later select does not.
        """
        return self._current(partitions, among, columns).select(
            *(columns or self._columns)
        )

    def written_to(self, partitions: Collection[str]) -> DataFrame:
        """Read all rows in `partitions`, including superseded and deleted ones, without a shuffle."""
        return super().read_partitions(partitions).select(*self._columns)

    def written_after(self, version: int) -> DataFrame:
        """Read all rows written after `version`, including superseded and deleted ones."""
        return super().read().filter(col("_version") > version).select(*self._columns)

    def upsert(
        self, df: DataFrame, deleted: Column | None = None, rebalance: bool = True
    ) -> None:
        """Atomically upsert `df`, which must have unique keys. Rows matching `deleted` are written as tombstones."""
        if partitions_to_compact := self.crowded_partitions(MAX_FOLDERS):
            self.replace_partitions(
                partitions_to_compact, self._current(partitions_to_compact)
            )
        metadata_columns = {
            "_version": lit(self.version() + 1),
            "_deleted": lit(False) if deleted is None else deleted,
        }
        self.replace_partitions(
            (), df.withColumns(metadata_columns), rebalance=rebalance
        )

    def _current(
        self,
        partitions: Collection[str],
        among: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        unused_columns = set(self._columns) - {
            *(columns or self._columns),
            *self._key,
            *self._order,
        }

        def scan_partitions(selected_partitions: set[str]) -> DataFrame:
            df = PartitionedTable.read_partitions(self, selected_partitions).drop(
                *unused_columns
            )
            return df if among is None else df.join(among, among.columns, "left_semi")

        uncompacted_partitions = self.crowded_partitions(max_folders=1) & set(
            partitions
        )
        df = scan_partitions(set(partitions) - uncompacted_partitions)
        if uncompacted_partitions:
            df = df.unionByName(
                get_latest_records(
                    scan_partitions(uncompacted_partitions), self._key, self._order
                )
            )
        return df.filter("NOT _deleted")
