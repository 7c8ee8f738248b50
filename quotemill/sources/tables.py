"""Parquet tables with fixed schemas, and the warehouse directory that contains them."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.cluster import materialize, new_work_dir
from quotemill.sources.storage import (
    StoragePath,
    balanced_writer,
    listing,
    format_partition_folder,
    configure_overwrite,
)

logger = logging.getLogger(__name__)

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

# Read up to this many partitions by explicit path; beyond that, listing the whole table is faster.
_MAX_EXPLICIT_PARTITIONS = 48


@dataclass(frozen=True)
class Table:
    """A Parquet table, partitioned by `partition_by` and sorted by `sort_by` within files.

    Rows that do not satisfy the SQL predicate `shown` are tombstones and are filtered out on read.
    Overwriting a partition with a tombstone empties it.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    shown: str = "true"

    def _at(self, relative_path: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{relative_path}")

    def _scan(self, *paths: str) -> DataFrame:
        with listing(self.spark):
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            df = schemas.conform_to_schema(reader.parquet(*paths), self.schema)
        # Empty and null partition values share a directory. Codes are never null, so restore "".
        return df.filter(self.shown).fillna("", list(self.partition_by))

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read all rows. A missing table raises an error, or reads as empty with `missing_ok`."""
        if missing_ok and not StoragePath(self.spark, self.path).exists():
            return schemas.create_empty_df(self.spark, self.schema)
        return self._scan(self.path)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the top-level partitions whose values appear in `df`.

        A small number of partitions is read without listing the rest, so the read stays fast as
        the table grows.
        """
        if not self.partition_by or not StoragePath(self.spark, self.path).exists():
            return self.read(missing_ok=True)
        partition_col = self.partition_by[0]
        values = (
            df.select(partition_col)
            .distinct()
            .select(F.col(partition_col).cast("string"))
        )
        value_rows = values.take(_MAX_EXPLICIT_PARTITIONS + 1)
        if len(value_rows) > _MAX_EXPLICIT_PARTITIONS:
            name = F.coalesce(F.col(partition_col).cast("string"), F.lit(""))
            target_partitions = values.agg(F.collect_set(name)).scalar()
            return self.read().filter(F.array_contains(target_partitions, name))
        dir_names = {
            format_partition_folder(partition_col, value) for (value,) in value_rows
        }
        paths = [f"{self.path}/{name}" for name in dir_names if self._at(name).exists()]
        return (
            self._scan(*paths)
            if paths
            else schemas.create_empty_df(self.spark, self.schema)
        )

    def _writer(self, df: DataFrame) -> AbstractContextManager[DataFrameWriter]:
        return balanced_writer(
            schemas.conform_to_schema(df, self.schema), self.partition_by, self.sort_by
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        with self._writer(df) as writer:
            configure_overwrite(writer, whole=True).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` and leave all others untouched."""
        with self._writer(df) as writer:
            configure_overwrite(writer).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        with self._writer(df) as writer:
            writer.mode("append").parquet(self.path)

    def _unpublished(self, change_name: str) -> DataFrame | None:
        """Return a merge's rows if it is fully staged but not yet committed, otherwise None."""
        if self._at(f"_staged/{change_name}/_WHOLE").exists() and not self._is_merged(
            change_name
        ):
            return self.spark.read.schema(self.schema).parquet(
                f"{self.path}/_staged/{change_name}"
            )
        return None

    def read_merged(
        self, missing_ok: bool = False, partitions_of: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but an interrupted merge is either fully visible or not visible at all.

        With `partitions_of`, other partitions are pruned and appear only if that merge staged them.
        """
        should_prune = partitions_of is not None
        df = (
            self.read_partitions_of(partitions_of)
            if should_prune
            else self.read(missing_ok)
        )
        for change_name in self._at("_staged").children():
            if (staged := self._unpublished(change_name)) is not None:
                partition_key = F.struct(*self.partition_by)
                staged_keys = staged.select(partition_key.alias("replaced")).distinct()
                df = df.join(
                    staged_keys, partition_key == staged_keys[0], "left_anti"
                ).union(staged)
        return df

    def _publish(self, change_name: str) -> None:
        """Commit a fully staged merge to the table, unless it is already committed."""
        if (staged := self._unpublished(change_name)) is not None:
            self.replace_partitions(staged)
            self._at(f"_merged/{change_name}").touch()

    def _is_merged(self, change_name: str) -> bool:
        return self._at(f"_merged/{change_name}").exists()

    def merge(
        self, change_id: str | int, changes: DataFrame, merge_fn: MergeFn
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing, changes)`, exactly once.

        The merged rows are staged before any partition is overwritten, so the next merge can
        complete an interrupted one. Replaying a committed `change_id` is a no-op. Concurrent
        writers are not supported.
        """
        # Materialize even on replay: a stream commits its state only if the batch is computed.
        changes = materialize(changes)
        for pending_change in self._at("_staged").children():
            self._publish(pending_change)
        change_name = f"change-{quote(str(change_id), safe='')}"
        if self._is_merged(change_name):
            return

        merged = schemas.conform_to_schema(
            merge_fn(self.read_partitions_of(changes), changes), self.schema
        )
        merged.write.mode("overwrite").parquet(f"{self.path}/_staged/{change_name}")
        self._at(f"_staged/{change_name}/_WHOLE").touch()
        self._publish(change_name)
        self._at(f"_staged/{change_name}").remove()

    def upsert(self, change_id: str | int, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `df` via `merge`, matching existing rows on `key` with null-safe equality."""

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            join_condition = [
                existing[column].eqNullSafe(updates[column]) for column in key
            ]
            return existing.join(updates, join_condition, "left_anti").unionByName(
                updates
            )

        self.merge(change_id, df, apply_upsert)


@dataclass(frozen=True)
class Warehouse:
    """The root output directory for jobs, with one subdirectory per table.

    Works on any Hadoop-compatible file system.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse under the cluster's shared directory."""
        return cls(spark, new_work_dir(spark, "warehouse"))

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.folder(name), schema, partition_by, sort_by)

    @property
    def landing(self) -> str:
        """The landing zone path for raw tick CSVs, partitioned by pair and month."""
        return self.folder("landing")

    @property
    def daily(self) -> Table:
        """Daily statistics per monthly file, with the number of the load that wrote them."""
        schema = (
            f"pair STRING, ym STRING, date DATE, {schemas.QUOTE_STATS}, load_no INT"
        )
        table = self.table(
            "daily", schema, partition_by=("pair", "ym"), sort_by=("date",)
        )
        return replace(table, shown="load_no IS NOT NULL")

    @property
    def rates(self) -> Table:
        """Interest rates, with one row per record in the latest rate file."""
        return self.table("rates", schemas.RATES)

    def report(self, name: str, skipped_records: DataFrame) -> None:
        """Write the latest run's skipped records under `reports/`, and warn if there are any."""
        path = self.folder(f"reports/{name}")
        skipped_records.write.mode("overwrite").parquet(path)
        if (
            count := self.spark.read.schema(skipped_records.schema)
            .parquet(path)
            .count()
        ):
            logger.warning("%d %s; see %s", count, name.replace("_", " "), path)

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(f"reports/{name}"))
