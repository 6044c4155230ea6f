"""Parquet tables with retryable, crash-safe writes."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType, TimestampType

from farehouse import schemas
from farehouse.operators.lineage import observe
from farehouse.session import get_shared_folder
from farehouse.sources import files, tuning
from farehouse.sources.journal import Journal
from farehouse.sources.publishing import Publisher

# Identifies a table's data file as (partition name, file name).
DataFile = tuple[str, str]

# Spark's encoding of nulls and special characters in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

_FILE_NAME_COLUMN = "_file_name"

# Schema of Spark's binaryFile source, which only opens a file when `content` is selected.
_BINARY_FILE_SCHEMA = schemas.schema(
    path=schemas.STRING,
    modificationTime=TimestampType(),
    length=schemas.BIGINT,
    content=BinaryType(),
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `path` with an explicit schema. Columns missing from the files are null."""
    with tuning.tune_file_listing(spark):
        df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist. Other errors propagate."""
    if files.exists(spark, path):
        return read_parquet(spark, path, schema)
    return create_empty_df(spark, schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = 64 * 1024**3,
) -> DataFrame:
    """Stream existing and new files from `path` in micro-batches of at most `max_batch_bytes`.

    The limit splits a backlog into several batches, so a restart replays only the last one.
    """
    # The file source requires a folder or a glob; braces turn a single file name into a glob.
    parent, _, basename = path.rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{parent}/{{{basename}}}"
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` under the shared folder. The result is only valid inside the block."""
    with files.staging_folder(spark, get_shared_folder(spark)) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield read_parquet(spark, f"{folder}/rows", rows.schema)


@dataclass(frozen=True)
class _WriteSpec:
    """Write options: partitions and files to remove. `replaces` also overwrites those written."""

    clustered: bool
    replaces: bool = False
    partitions: Collection[str] = ()
    data_files: Collection[DataFile] = ()
    label: str | None = None


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table stored at `folder`/`name`, partitioned by the last columns of its schema.

    A partition name is its values joined with slashes, such as `2019/01` or `2019-01-31`. Partition
    lists are collected to the driver; they are no larger than the listing Spark already holds.
    Concurrent writers are not supported.

    New rows are shuffled by partition unless the table is `prearranged`: when the input comes from
    monthly files, each task holds only a few months and can write them without a shuffle.

    Every write is staged and then published, so it is atomic and can read from the table itself.
    The journal records the changed partitions and, if the table has an `id_column`, the maximum
    id written so far.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    prearranged: bool = False
    id_column: str | None = None

    @property
    def path(self) -> str:
        """The table's root path."""
        return f"{self.folder}/{self.name}"

    @property
    def writes(self) -> Journal:
        """The journal of all writes."""
        return self._publisher.journal

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return files.exists(self.spark, self.path) or self.writes.length() > 0

    def journal(self, job: str) -> Journal:
        """Return the journal that tracks the progress of `job` on this table."""
        return Journal(self.spark, f"{self.folder}/_journal/{self.name}/{job}")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the stored rows, if any. If `partitions` is given, no other partition is listed."""
        if partitions is None or not self.partition_by:
            return read_or_empty(self.spark, self.path, self.schema)
        return self.read_with_file_names(partitions).drop(_FILE_NAME_COLUMN)

    def read_with_file_names(self, partitions: Collection[str]) -> DataFrame:
        """Read `partitions` with the extra file name column that `files_of` requires."""
        return self._read_entries(self._folders(self.path, partitions))

    def read_for_update(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Recover any interrupted write, then read the table."""
        self.recover()
        return self.read(partitions)

    def read_files(self, data_files: Collection[DataFile]) -> DataFrame:
        """Read only the given data files."""
        return self._read_entries([self._entry(*file) for file in data_files]).drop(
            _FILE_NAME_COLUMN
        )

    def files(self) -> DataFrame:
        """List each file's `path`, `length` and partition columns. Empty for an empty table."""
        partition_schema = StructType([self.schema[name] for name in self.partition_by])
        listing_schema = schemas.schema(_BINARY_FILE_SCHEMA, partition_schema)
        if self.read().isEmpty():
            return create_empty_df(self.spark, listing_schema).drop("content")
        with tuning.tune_file_listing(self.spark):
            return self.spark.read.load(self.path, "binaryFile", listing_schema).drop(
                "content"
            )

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        values = [F.col(column).cast("string") for column in self.partition_by]
        return F.concat_ws(
            "/", *(F.coalesce(value, F.lit(NULL_PARTITION)) for value in values)
        )

    def partitions(self, among: Collection[str] | None = None) -> set[str]:
        """List existing partitions from their folder names, without opening any files."""
        return set(map(_parse_partition_path, self._folders(self.path, among)))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that `rows` belong to."""
        names_df = (
            rows.select(*self.partition_by).distinct().select(self.partition_name())
        )
        return {name for (name,) in names_df.collect()}

    def files_of(self, rows: DataFrame) -> list[DataFile]:
        """Return the data files containing `rows`, which must come from `read_with_file_names`."""
        files_df = rows.select(self.partition_name(), _FILE_NAME_COLUMN).distinct()
        return [(partition, unquote(name)) for partition, name in files_df.collect()]

    def folder_of(self, partition: str) -> str:
        """Return the full path of a partition's folder."""
        return f"{self.path}/{self._entry(partition)}"

    def within(self, partitions: Collection[str]) -> Column:
        """Return a predicate for `partitions` that supports partition pruning."""
        return self.partition_name().isin(sorted(partitions))

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` by partition for well-sized files, splitting only large partitions."""
        return rows.hint("rebalance", *self.partition_by)

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append `rows`. Set `clustered` if they are already clustered by partition."""
        self._write(rows, _WriteSpec(clustered))

    def replace(
        self, rows: DataFrame, partitions: Collection[str] = (), clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in `rows`, or the whole table if it is unpartitioned.

        Partitions listed in `partitions` are cleared even if `rows` has no data for them.
        """
        self._write(rows, _WriteSpec(clustered, replaces=True, partitions=partitions))

    def exchange(
        self,
        rows: DataFrame,
        partitions: Collection[str] = (),
        data_files: Collection[DataFile] = (),
        clustered: bool = False,
        label: str | None = None,
    ) -> None:
        """Atomically remove only the given `partitions` and `data_files` and append `rows`.

        `label` is recorded in the journal so a restarted job can check if the write committed.
        """
        self._write(rows, _WriteSpec(clustered, False, partitions, data_files, label))

    def recover(self) -> None:
        """Complete an interrupted write, if there is one."""
        self._publisher.recover()

    def largest_id(self) -> int:
        """Return the maximum id ever stored, or 0. Scans the table only if the journal is empty."""
        if entry := self.writes.last():
            return entry.details["largest_id"]
        return max(self.read().agg(F.max(self.id_column)).first()[0] or 0, 0)

    @property
    def _publisher(self) -> Publisher:
        return Publisher(self.spark, self.folder, self.name)

    def _write(self, rows: DataFrame, spec: _WriteSpec) -> None:
        rows = self._conform(rows)
        rows = rows if spec.clustered or self.prearranged else self.cluster(rows)
        metadata = {"label": spec.label, "partitions": None}
        if self.id_column:
            rows, observation = observe(rows, largest=F.max(self.id_column))
        with self._publisher.staging() as staging_path:
            self._stage(rows, staging_path)
            if self.id_column:
                metadata["largest_id"] = max(
                    self.largest_id(), observation.get["largest"] or 0
                )
            stale_paths = []
            if files.exists(self.spark, self.path):
                stale_paths, metadata["partitions"] = self._effects(spec, staging_path)
            self._publisher.publish(staging_path, stale_paths, **metadata)

    def _stage(self, rows: DataFrame, path: str) -> None:
        with self._tuning(rows):
            rows.write.partitionBy(*self.partition_by).parquet(
                path, compression="snappy"
            )

    def _effects(
        self, spec: _WriteSpec, staging_path: str
    ) -> tuple[list[str], list[str]]:
        """Return the relative paths that a write supersedes and the partitions it changes."""
        stale_paths = [self._entry(*file) for file in spec.data_files]
        if not self.partition_by:
            return (
                files.list_names(self.spark, self.path)
                if spec.replaces
                else stale_paths
            ), []
        written = set(map(_parse_partition_path, self._folders(staging_path)))
        replaced = {*spec.partitions, *(written if spec.replaces else ())}
        stale_folders = self._folders(self.path, replaced)
        changed = {
            *written,
            *map(_parse_partition_path, stale_folders),
            *(name for name, _ in spec.data_files),
        }
        return stale_paths + stale_folders, sorted(changed)

    def _entry(self, partition: str, *file_name: str) -> str:
        """Return the path of a partition folder or data file, relative to the table root."""
        values = (
            _PARTITION_ESCAPE_PATTERN.sub(_escape_char, value)
            for value in partition.split("/")
        )
        return "/".join([*map("=".join, zip(self.partition_by, values)), *file_name])

    def _folders(self, root: str, among: Collection[str] | None = None) -> list[str]:
        """List the partition folders under `root`, optionally restricted to `among`."""
        requested = [
            tuple(self._entry(partition).split("/")) for partition in among or ()
        ]
        matches = [()] if requested or among is None else []
        for depth, column in enumerate(self.partition_by, 1):
            prefixes = {folder[:depth] for folder in requested}
            matches = [
                (*parent, name)
                for parent in matches
                for name in files.list_names(self.spark, "/".join([root, *parent]))
                if name.startswith(f"{column}=")
                if among is None or (*parent, name) in prefixes
            ]
        return ["/".join(folder) for folder in matches]

    def _read_entries(self, relative_paths: Collection[str]) -> DataFrame:
        if not relative_paths:
            return create_empty_df(self.spark, self.schema).withColumn(
                _FILE_NAME_COLUMN, F.lit("")
            )
        paths = [files.escape_glob(f"{self.path}/{path}") for path in relative_paths]
        with tuning.tune_file_listing(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return df.select(
            *self.schema.names, F.col("_metadata.file_name").alias(_FILE_NAME_COLUMN)
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns and validate types; a mismatch would make it unreadable."""
        rows = rows.select(*self.schema.names)
        actual = rows.schema.simpleString()
        expected = self.schema.simpleString()
        if actual != expected:
            raise TypeError(f"{self.name} holds {expected}, not {actual}")
        return rows

    def _tuning(self, rows: DataFrame) -> AbstractContextManager:
        """Apply write settings to the session of `rows`, as micro-batches use their own session."""
        return (
            tuning.for_writing(rows.sparkSession)
            if self.partition_by
            else nullcontext()
        )


def _escape_char(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"


def _parse_partition_path(folder: str) -> str:
    return "/".join(unquote(segment.partition("=")[2]) for segment in folder.split("/"))
