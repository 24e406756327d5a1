"""Tables stored as plain partitioned Parquet. There is no separate metadata layer, so any tool can read them.

All changes use Spark appends and partition overwrites. Concurrent writers are not supported, and readers must retry
if a partition is being overwritten.
"""

import secrets
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from airshed.plans.frames import (
    with_columns,
    empty_dataframe,
    project,
    union_by_name,
    aggregate_by,
)
from airshed.plans.sequences import SLICES_PER_TASK, get_max_slice_rows
from airshed.schemas import Schema, to_ddl
from airshed.sources.files import COMPRESSION, StorageFolder

TARGET_FILE_BYTES = 128 << 20

# Limits the number of files each task creates in a bulk write.
MAX_BULK_PARTITIONS = 64

# Readers ignore paths with a leading underscore.
_STAGING_DIR = "_staged"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A Bloom filter lets lookups skip row groups that lack a city even when it falls within their min/max range.
_WRITE_OPTIONS = {
    "compression": COMPRESSION,
    "partitionOverwriteMode": "dynamic",
    "parquet.bloom.filter.enabled#city_key": "true",
    "parquet.bloom.filter.expected.ndv#city_key": "10000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def is_bulk_write(spark: SparkSession, row_count: int, partition_count: int) -> bool:
    """Return whether a write would produce several files per partition anyway, making a rebalance shuffle pointless."""
    max_slice_rows = get_max_slice_rows(spark)
    return partition_count <= MAX_BULK_PARTITIONS and row_count > max(
        max_slice_rows, partition_count * max_slice_rows // SLICES_PER_TASK
    )


class Table:
    """A Parquet table whose rows are uniquely identified by `keys` and sorted within each file.

    `partition_by` maps partition columns to SQL expressions. "Partition" below means a value of the top-level column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        partition_by: Mapping[str, str],
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = StorageFolder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._partition_by = partition_by
        self._top = next(iter(partition_by))
        self._partition = _format_partition_value(partition_by[self._top])
        self._order = [*partition_by, *sort_by]

    @property
    def is_being_written(self) -> bool:
        return self._folder.exists(_STAGING_DIR) or self._folder.exists("_temporary")

    def read(
        self, partitions: Collection[str] | None = None, where: str = "true"
    ) -> DataFrame:
        """Read the given partitions, or all if None. `where` may filter on any partition column to prune further."""
        if not (partition_dirs := self._folders(partitions)):
            return empty_dataframe(self._spark, self._schema)
        schema_ddl = to_ddl(dict.fromkeys(self._partition_by, "string") | self._schema)
        reader = self._spark.read.schema(schema_ddl).option(
            "basePath", self._folder.path
        )
        return project(
            reader.parquet(*(self._folder / name for name in partition_dirs)).where(
                where
            ),
            *self._schema,
        )

    def partitions(self) -> list[str]:
        return self._folder.partitions(self._top)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return df.selectExpr(self.partition_set()).first()[0]

    def partition_set(self, condition: str = "true") -> str:
        """Build a SQL aggregate that computes `partitions_of` for matching rows as part of an existing scan."""
        return f"collect_set(IF({condition}, {self._partition}, NULL))"

    def folder_count(self) -> str:
        """Build a SQL aggregate that counts the distinct leaf partition directories the rows map to."""
        return f"size(collect_set(struct({', '.join(self._partition_by.values())})))"

    def belonging_in(self, partitions: Collection[str], df: DataFrame) -> DataFrame:
        return df.where(expr(self._partition).isin(*partitions))

    def scattered_partitions(self) -> list[str]:
        """Return partitions with small files from multiple writes, identified by the write UUID in each file name."""
        if not (partition_dirs := self._folders(None)):
            return []
        files = self._spark.read.load(
            [self._folder / name for name in partition_dirs],
            "binaryFile",
            recursiveFileLookup=True,
        )
        write_counts = aggregate_by(
            files.where(f"length < {TARGET_FILE_BYTES // 4}"),
            [f"regexp_extract(path, '.*/{self._top}=([^/]*)/', 1) AS value"],
            writes="count(DISTINCT regexp_extract(path, '.*/part-[0-9]+-(.{36})', 1))",
        )
        return [row.value for row in write_counts.where("writes > 1").collect()]

    def append(self, df: DataFrame, bulk: bool = False) -> None:
        """Append rows, rebalancing to avoid small files. `bulk` skips the shuffle; see `is_bulk_write`."""
        df = self._laid_out(df)
        self._write(df if bulk else df.hint("rebalance", *self._partition_by), "append")

    def append_new(self, df: DataFrame, bulk: bool = False) -> None:
        """Append rows whose keys are not already in the table, scanning only the incoming partitions and key range."""
        if self.partitions():
            key = self._keys[0]
            partitions, min_key, max_key = df.selectExpr(
                self.partition_set(), f"min({key})", f"max({key})"
            ).first()
            existing_keys = (
                self.read(partitions)
                .where(col(key).between(min_key, max_key))
                .select(*self._keys)
            )
            if not existing_keys.isEmpty():
                df = df.join(existing_keys, self._keys, "anti")
                bulk = False
        self.append(df, bulk)

    def replace(self, df: DataFrame) -> None:
        self.rewrite(None, lambda existing_df: df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key, rewriting only the affected partitions."""
        self.rewrite(
            self.partitions_of(df),
            lambda existing_df: union_by_name(
                existing_df.join(df, self._keys, "anti"), df
            ),
        )

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        in_ranges: bool = False,
        allow_bulk: bool = False,
    ) -> None:
        """Overwrite the given partitions, or all if None, with the result of applying `transform` to their rows.

        `transform` must not move rows between partitions. Spark deletes a partition just before moving in its
        replacement, so the new rows are staged first to let `restore` recover from a failure. `in_ranges`
        range-partitions the output into a few non-overlapping files. With `allow_bulk`, output that satisfies
        `is_bulk_write` is written from staging without a shuffle.
        """
        self.restore()
        df = transform(self.read(partitions))
        if self._folders(partitions) or self._folder.exists(_STAGING_DIR):
            self._overwrite(partitions, df, in_ranges, allow_bulk)
        elif partitions is None or partitions:
            self.append(df)

    def consolidate(self) -> None:
        """Compact the small files in `scattered_partitions`.

        Large partitions are rewritten individually, so the scan coalesces their files and no shuffle is needed.
        """
        self.restore()
        fragmented_partitions = self.scattered_partitions()
        row_counts = aggregate_by(
            self.read(fragmented_partitions),
            [f"{self._partition} AS value"],
            total="count(*)",
        ).collect()
        large_partitions = [
            partition
            for partition, row_count in row_counts
            if is_bulk_write(self._spark, row_count, 1)
        ]
        for partition in large_partitions:
            self.rewrite([partition], lambda df: df, allow_bulk=True)
        self.rewrite({*fragmented_partitions} - {*large_partitions}, lambda df: df)

    def restore(self) -> None:
        """Recover from staging any rows lost in a failed rewrite, so the failed job can be retried."""
        if self._folder.exists(_STAGING_DIR):
            self.append_new(
                self._spark.read.schema(to_ddl(self._schema)).parquet(
                    self._folder / _STAGING_DIR
                )
            )

    def _overwrite(
        self,
        partitions: Collection[str] | None,
        df: DataFrame,
        in_ranges: bool,
        allow_bulk: bool,
    ) -> None:
        observation = Observation()
        path_segments = ", ".join(
            f"'{name}=' || {_format_partition_value(name)}"
            for name in self._partition_by
        )
        metric_exprs = (
            f"collect_set(concat_ws('/', {path_segments})) AS filled",
            "count(*) AS total",
        )
        observed_df = self._laid_out(df).observe(observation, *map(expr, metric_exprs))
        with self._folder.staging(observed_df, _STAGING_DIR) as staged_df:
            self._overwrite_with_nothing(
                set(self._leaf_folders(partitions)) - set(observation.get["filled"])
            )
            if in_ranges:
                output_df = staged_df.repartitionByRange(
                    self._folder.size(_STAGING_DIR) // TARGET_FILE_BYTES + 1,
                    *self._order,
                )
            elif allow_bulk and is_bulk_write(
                self._spark, observation.get["total"], len(observation.get["filled"])
            ):
                output_df = staged_df
            else:
                output_df = staged_df.hint("rebalance", *self._partition_by)
            self._write(output_df, "overwrite")

    def _folders(self, partitions: Collection[str] | None) -> list[str]:
        return [
            f"{self._top}={value}"
            for value in self.partitions()
            if partitions is None or value in partitions
        ]

    def _leaf_folders(self, partitions: Collection[str] | None) -> list[str]:
        partition_dirs = self._folders(partitions)
        for column in list(self._partition_by)[1:]:
            partition_dirs = [
                f"{name}/{column}={value}"
                for name in partition_dirs
                for value in self._folder.partitions(column, name)
            ]
        return partition_dirs

    def _overwrite_with_nothing(self, partition_dirs: Collection[str]) -> None:
        """Truncate each directory explicitly, since dynamic overwrite skips partitions with no output rows."""
        data_schema = {
            name: data_type
            for name, data_type in self._schema.items()
            if name not in self._partition_by
        }
        for name in partition_dirs:
            empty_dataframe(self._spark, data_schema).write.parquet(
                self._folder / name, mode="overwrite"
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        typed_df = project(
            df,
            **{
                name: f"CAST({name} AS {data_type})"
                for name, data_type in self._schema.items()
            },
        )
        return with_columns(typed_df, **self._partition_by)

    def _write(self, df: DataFrame, mode: str) -> None:
        # Use a random attempt ID; a shared one would also commit completed task output left by a killed write.
        options = {
            **_WRITE_OPTIONS,
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        writer = df.sortWithinPartitions(*self._order).write.options(**options)
        writer.parquet(self._folder.path, mode, list(self._partition_by))


def _format_partition_value(value: str) -> str:
    return f"coalesce(string({value}), '{_NULL_PARTITION}')"
