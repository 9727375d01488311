"""Partitioned Parquet tables that support idempotent loads."""

import json
import logging
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    lit,
    pmod,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from matchlake.operators.joins import anti_join_groups, semi_join_groups
from matchlake.runtime import ScratchTable, run_concurrently
from matchlake.session import defaults
from matchlake.sources import storage

log = logging.getLogger(__name__)

WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Clustered rows compress about 15x in a shuffle, and each task should sort its partition in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class WriteReport:
    """Summary of a table write. The row count is collected during the write."""

    table: str
    row_count: int
    columns: tuple[str, ...]

    def logged(self) -> "WriteReport":
        """Log the report and return it."""
        log.info(
            "%s: %d rows, %d columns", self.table, self.row_count, len(self.columns)
        )
        return self


def gathered(
    rows: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    by_season: bool = False,
) -> DataFrame:
    """Co-locate the rows of each output file. Rebalancing splits large partitions and coalesces small ones.

    ``cluster_by`` identifies data that repeats across weeks, such as player details. Those rows are
    shuffled together for better compression, then split into week partitions by the write task.
    With ``by_season``, rows are already partitioned by season (see ``SeasonPartitioner``) and only sorted.
    """
    if by_season:
        return rows.sortWithinPartitions(*partition_by, *cluster_by)
    if not cluster_by:
        return rows.hint("rebalance", *partition_by) if partition_by else rows
    range_cols = [
        *(name for name in partition_by if name != "week"),
        *cluster_by,
        "week",
    ]
    # The hash acts as a salt, allowing a range boundary within a single player's week.
    repartitioned_df = rows.repartitionByRange(*range_cols, F.hash(*rows.columns))
    return repartitioned_df.sortWithinPartitions(*partition_by, *cluster_by)


class ParquetTable:
    """A directory of Parquet files with a declared schema, partitioned by non-null integer columns.

    Partitions are coarse-grained, such as season and week, so their count does not grow with data
    volume. Groups of rows are replaced by rewriting only the affected partitions.
    Concurrent writers are not supported.

    ``shard_by`` adds a final partition level that hashes a column into ``num_shards`` directories to
    reduce write amplification. The count defaults to half the cluster's cores and is fixed by the first
    write. A single shard needs no extra partition level. See ``gathered`` for ``cluster_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        shard_by: str | None = None,
        num_shards: int | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._shards = self._shard_count(num_shards) if shard_by else 1
        self.shard_by = shard_by if self._shards > 1 or not partition_by else None
        self.partition_by = (
            [*partition_by, "shard"] if self.shard_by else list(partition_by)
        )
        self._placed_by = {*partition_by, self.shard_by} - {None}
        self._pending_note = f"{path}/_pending"
        self._gather = partial(
            gathered, partition_by=self.partition_by, cluster_by=cluster_by
        )

    def for_copies(self) -> "ParquetTable":
        """Return a table handle that skips the shuffle, for rows from an identically partitioned table."""
        table = copy(self)
        table._gather = lambda rows: rows
        return table

    def for_seasons(self) -> "ParquetTable":
        """Return a table handle for rows already partitioned by season. It shuffles only if sharded."""
        table = copy(self)
        table._gather = partial(self._gather, by_season=not self.shard_by)
        return table

    def read(self) -> DataFrame:
        """Read all rows. Filters on partition columns enable partition pruning."""
        return self._scan().select(*self.schema.names)

    def current_rows(self) -> DataFrame:
        """Complete any interrupted update and read the table (empty if new). For use by the writer."""
        self._finish_stopped_update()
        return self._no_rows() if self._is_new() else self.read()

    def read_groups(self, group_keys_df: DataFrame) -> DataFrame:
        """Read the rows that match a row of ``group_keys_df`` on all of its columns."""
        candidates_df = self._scan(self._partitions_holding(group_keys_df))
        return semi_join_groups(candidates_df, group_keys_df).select(*self.schema.names)

    def read_partition(self, **partition_values: int) -> DataFrame:
        """Read one partition without listing files in other partitions."""
        partition_spec = {
            name: int(value) for name, value in partition_values.items()
        } | {"shard": "*"}
        pattern = "/".join(
            f"{name}={partition_spec[name]}" for name in self.partition_by
        )
        return self._scan(storage.glob(self.spark, self.path, pattern)).select(
            *self.schema.names
        )

    def replace(self, rows: DataFrame) -> WriteReport:
        """Overwrite the entire table with ``rows``."""
        return self._write(self._conform(rows), "overwrite", "static")[0]

    def append(self, rows: DataFrame) -> WriteReport:
        """Append ``rows`` without checking for duplicates."""
        self._finish_stopped_update()
        return self._write(self._conform(rows), "append", "static")[0]

    def append_unseen(
        self, rows: DataFrame, key_cols: Sequence[str], time_col: str
    ) -> WriteReport:
        """Append one row per key not yet in the table. Rows sharing a key must be exact duplicates.

        Existing keys are read only from files in the affected partitions that overlap the incoming
        rows' ``time_col`` range.
        """
        self._finish_stopped_update()
        existing_df = self._scan(self._partitions_holding(rows))
        if existing_df.inputFiles():
            time_range = rows.agg(
                F.min(time_col).cast("string"), F.max(time_col).cast("string")
            ).first()
            start, end = (
                lit(bound).cast(self.schema[time_col].dataType) for bound in time_range
            )
            rows = anti_join_groups(
                rows,
                existing_df.where(col(time_col).between(start, end)).select(*key_cols),
            )
        return self.append(rows.distinct())

    def replace_groups(self, rows: DataFrame, group_keys_df: DataFrame) -> WriteReport:
        """Overwrite the groups in ``group_keys_df`` with ``rows``, preserving all other rows.

        ``group_keys_df`` holds key columns that determine the partition, such as the week key. Groups
        with no incoming rows are cleared. All ``rows`` must belong to the given groups.
        """
        self._finish_stopped_update()
        if self._is_new():
            return self.replace(rows)
        partitions = self._partitions_holding(group_keys_df)
        unchanged_df = anti_join_groups(self._scan(partitions), group_keys_df)
        if unchanged_df.isEmpty():
            return self._overwrite_partitions(self._conform(rows), partitions)
        return self._rewrite_partitions(rows, unchanged_df, partitions)

    def merge(
        self,
        updates_df: DataFrame,
        key_cols: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> WriteReport:
        """Upsert ``updates_df``, applying ``merge_fn`` to the existing and incoming rows for its keys."""
        updates_df = updates_df.select(*self.schema.names).to(self.schema)
        self._finish_stopped_update()
        if self._is_new():
            return self.replace(merge_fn(updates_df))
        group_keys_df = updates_df.select(*key_cols).distinct()
        partitions = self._partitions_holding(updates_df)
        if not self._placed_by <= set(key_cols):
            partitions |= self._partitions_holding(
                semi_join_groups(self.read(), group_keys_df)
            )
        candidates_df = self._scan(partitions)
        matched_df = semi_join_groups(candidates_df, group_keys_df).select(
            *self.schema.names
        )
        unchanged_df = anti_join_groups(candidates_df, group_keys_df)
        return self._rewrite_partitions(
            merge_fn(matched_df.unionByName(updates_df)), unchanged_df, partitions
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> WriteReport:
        """Rewrite the table with ``transform`` applied, compacting its files."""
        existing_df = self.current_rows()
        partitions = self._partitions_holding(existing_df)
        return self._rewrite_partitions(
            transform(existing_df), self._scan(set()), partitions
        )

    def _rewrite_partitions(
        self, rows: DataFrame, unchanged_df: DataFrame, partitions: set[str]
    ) -> WriteReport:
        """Overwrite partitions with data that is partly read from those same partitions.

        Spark replaces partition directories one at a time, so an interrupted job could lose the only copy
        of some rows. The data is staged next to the table first, so the next update can complete the write.
        """
        new_df = self._conform(rows).withColumn("_new", lit(True))
        with defaults(rows.sparkSession, WRITE_SETTINGS):
            staging = ScratchTable(
                new_df.unionByName(unchanged_df.withColumn("_new", lit(False))),
                beside=self.path,
            )
        storage.write_text_file(
            self.spark, self._pending_note, json.dumps([staging.path, *partitions])
        )
        report = self._overwrite_partitions(staging.rows, partitions)
        storage.write_text_file(self.spark, self._pending_note, "")
        staging.discard()
        return report

    def _finish_stopped_update(self) -> None:
        if manifest := storage.read_text_file(self.spark, self._pending_note):
            log.warning("%s: finishing an update that was stopped", self.path)
            staging_path, *partitions = json.loads(manifest)
            self._overwrite_partitions(
                self.spark.read.parquet(staging_path), set(partitions)
            )
            storage.write_text_file(self.spark, self._pending_note, "")

    def _overwrite_partitions(
        self, rows: DataFrame, partitions: set[str]
    ) -> WriteReport:
        """Run a dynamic overwrite. It skips partitions with no new rows, so those get an empty file."""
        report, written_partitions = self._write(rows, "overwrite", "dynamic")
        stale_paths = [
            f"{self.path}/{partition}" for partition in partitions - written_partitions
        ]
        run_concurrently(
            self.spark, (partial(self._write_empty, path) for path in stale_paths)
        )
        return report

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str
    ) -> tuple[WriteReport, set[str]]:
        """Write ``rows`` and return the report and the partitions replaced by a dynamic overwrite."""
        metrics = [
            count_if("_new" if "_new" in rows.columns else lit(True)).alias("rows")
        ]
        rows = self._gather(rows)
        if overwrite_mode == "dynamic":
            metrics.append(
                concat_ws(" ", collect_set(self._partition())).alias("partitions")
            )
        if self.shard_by and self._is_new():
            storage.write_text_file(
                self.spark, f"{self.path}.shards", str(self._shards)
            )
        observation = Observation()
        writer = rows.observe(observation, *metrics).drop("_new").write.mode(mode)
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *self.partition_by
        )
        with defaults(rows.sparkSession, WRITE_SETTINGS):
            writer.parquet(self.path)
        observed_metrics = observation.get
        report = WriteReport(
            self.path, observed_metrics["rows"], tuple(self.schema.names)
        )
        return report.logged(), set(observed_metrics.get("partitions", "").split())

    def _is_new(self) -> bool:
        return storage.is_empty(self.spark, self.path)

    def _write_empty(self, partition_path: str) -> None:
        self._no_rows().drop(*self.partition_by).write.mode("overwrite").parquet(
            partition_path
        )

    def _partition(self) -> Column:
        """Return an expression for a row's partition path, such as ``season=2024/week=5``."""
        if not self.partition_by:
            raise ValueError(
                f"{self.path} has no partitions and can only be replaced whole"
            )
        return concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in self.partition_by)
        )

    def _partitions_holding(self, rows: DataFrame) -> set[str]:
        """Return the existing partition paths that ``rows`` map to. The set is small at any row count."""
        path_expr = self._partition()
        existing_paths = storage.glob(
            self.spark, self.path, "/".join(f"{name}=*" for name in self.partition_by)
        )
        partitions_df = self._with_shard(rows).select(*self.partition_by).distinct()
        return existing_paths and existing_paths & {
            path for (path,) in partitions_df.select(path_expr).collect()
        }

    def _scan(self, partitions: set[str] | None = None) -> DataFrame:
        if partitions == set():
            return self._with_shard(self._no_rows())
        shard_fields = [StructField("shard", IntegerType())] if self.shard_by else []
        reader = self.spark.read.schema(
            StructType([*self.schema, *shard_fields])
        ).option("basePath", self.path)
        paths = (
            [f"{self.path}/{partition}" for partition in sorted(partitions)]
            if partitions
            else [self.path]
        )
        return reader.parquet(*paths)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return self._with_shard(rows.select(*self.schema.names).to(self.schema))

    def _with_shard(self, rows: DataFrame) -> DataFrame:
        if not self.shard_by:
            return rows
        return rows.withColumn("shard", pmod(F.hash(self.shard_by), lit(self._shards)))

    def _shard_count(self, requested_count: int | None) -> int:
        if stored_count := storage.read_text_file(self.spark, f"{self.path}.shards"):
            return int(stored_count)
        return (
            (requested_count or max(self.spark.sparkContext.defaultParallelism // 2, 1))
            if self._is_new()
            else 1
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)
