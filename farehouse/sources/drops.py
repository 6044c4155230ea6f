"""Read monthly Parquet files from a download job's drop folders.

A delivery is a Parquet file or a folder of part files. Deliveries may differ in column names, order
and types. Listing, inspecting, copying and reading all run on executors, so the number of Spark
jobs does not depend on the number of files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StructType

from farehouse import schemas
from farehouse.functions.casts import parse
from farehouse.operators.groups import get_task_row_limit
from farehouse.operators.lineage import checkpoint, checkpoint_with_metrics
from farehouse.schemas import BIGINT, INT, METER_RECORD, STRING, TIMESTAMP, schema
from farehouse.sources import files, foreign
from farehouse.sources.publishing import Publisher

HTTP_OK = 200

_LISTING_SCHEMA = schema(url=STRING, fetched_at=TIMESTAMP, parts=ArrayType(STRING))
_ROW_GROUPS_TYPE = ArrayType(
    schema(part=STRING, index=INT, rows_before=BIGINT, rows=BIGINT)
)
_INSPECTION_SCHEMA = schema(
    fields=schemas.FILE_FIELDS, fault=STRING, groups=_ROW_GROUPS_TYPE
)
_SOURCE_NAMES_SCHEMA = schema(**dict.fromkeys(METER_RECORD.names, STRING))
_RAW_RECORD_SCHEMA = schema(
    METER_RECORD,
    texts=MapType(STRING, STRING),
    spellings=_SOURCE_NAMES_SCHEMA,
    row_no=BIGINT,
)


def list_deliveries(spark: SparkSession, *folders: str) -> DataFrame:
    """List each delivery's `file_id`, `url`, `fetched_at` and `parts` without opening any files."""
    folder_uris = F.lit([files.qualify_path(spark, folder) for folder in folders])
    listing_df = _map_rows(
        spark.range(1).select(
            F.explode(folder_uris.cast("array<string>")).alias("folder")
        ),
        lambda row: foreign.list_deliveries(row["folder"]),
        _LISTING_SCHEMA,
    )
    # The ID is stable until the file is downloaded again.
    return checkpoint(
        listing_df.select(F.xxhash64("url", "fetched_at").alias("file_id"), "*")
    )


def inspect_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Build a download record per delivery, with its `fields` and row `groups` or a `fault`."""
    inspected_df = _map_rows(
        _repartition_work_items(deliveries_df, "file_id"),
        lambda row: [row | foreign.inspect_delivery(row["parts"])],
        schema(deliveries_df.schema, _INSPECTION_SCHEMA),
    )
    return checkpoint(inspected_df.withColumn("http_status", F.lit(HTTP_OK)))


def read_records(inspected_df: DataFrame, *keys: str) -> DataFrame:
    """Read all readable deliveries as `FILE_RECORD` rows, adding each file's `keys` columns."""
    record_schema = to_arrow_schema(METER_RECORD)

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, split in enumerate(batch["piece"].to_pylist()):
                for columns in foreign.read_row_group(record=record_schema, **split):
                    key_columns = {
                        key: pa.repeat(batch[key][i], len(columns["row_no"]))
                        for key in keys
                    }
                    yield pa.record_batch(columns | key_columns)

    splits_df = _distribute_row_groups(inspected_df, *keys)
    parsed_columns, parsed_source_names = {}, []
    for field in METER_RECORD:
        source_name = F.col("spellings")[field.name]
        parsed_value = parse(F.try_element_at("texts", source_name), field.dataType)
        parsed_columns[field.name] = F.when(
            source_name.isNull(), F.col(field.name)
        ).otherwise(parsed_value)
        parsed_source_names.append(F.when(F.col(field.name).isNotNull(), source_name))
    # Keep unmapped and unparseable values as strings so that no data is lost.
    extras = F.map_filter("texts", lambda name, _: ~F.array_contains("used", name))
    return (
        splits_df.mapInArrow(
            read_splits, schema(_RAW_RECORD_SCHEMA, inspected_df.select(*keys).schema)
        )
        .withColumns(parsed_columns)
        .withColumn("used", F.array_compact(F.array(*parsed_source_names)))
        .withColumn("extras", extras)
        .select(*schemas.FILE_RECORD.names, *keys)
    )


def archive_originals(publisher: Publisher, downloads_df: DataFrame) -> None:
    """Copy deliveries byte for byte to `status=/year=/month=/<name>`, replacing older copies."""
    spark = downloads_df.sparkSession
    archive_path = F.format_string(
        "status=%s/year=%s/month=%s/%s", "status", "year", "month", "file_name"
    )
    with publisher.staging() as staging_path:

        def copy_part(row: dict) -> list[dict]:
            target = (
                f"{staging_path}/{row['place']}{row['part'].removeprefix(row['url'])}"
            )
            foreign.copy(row["part"], target, f"{staging_path}-{uuid.uuid4().hex}")
            return []

        parts_df = downloads_df.select(
            "url", archive_path.alias("place"), F.explode("parts").alias("part")
        )
        copy_df = _map_rows(
            _repartition_work_items(parts_df, "part"), copy_part, parts_df.schema
        )
        copy_df.write.format("noop").save(mode="append")
        paths = [staging_path]
        for _ in ("status", "year", "month", "name"):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_names(spark, path)
            ]
        publisher.publish(
            staging_path, [path.removeprefix(f"{staging_path}/") for path in paths]
        )


def read_month_folders(
    spark: SparkSession, root: str, months: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Read a `<root>/YYYY/MM/` archive as bronze rows, optionally limited to `months`."""
    if months is None:
        months = [
            (year, month)
            for year in filter(str.isdigit, files.list_names(spark, root))
            for month in filter(str.isdigit, files.list_names(spark, f"{root}/{year}"))
        ]
    archive_df = inspect_deliveries(
        list_deliveries(spark, *(f"{root}/{year}/{month}" for year, month in months))
    )
    if (
        unreadable := archive_df.where(F.col("fault").isNotNull())
        .select("url", "fault")
        .first()
    ):
        raise ValueError(f"cannot read {unreadable.url}: {unreadable.fault}")
    year, month = (
        F.split_part("url", F.lit("/"), F.lit(position)) for position in (-3, -2)
    )
    archive_df = archive_df.withColumns({"partition_0": year, "partition_1": month})
    return read_records(archive_df, *schemas.BRONZE_PARTITION.names).select(
        *schemas.BRONZE_TRIPS.names
    )


def _distribute_row_groups(inspected_df: DataFrame, *keys: str) -> DataFrame:
    """Split row groups and assign the splits to tasks of about `get_task_row_limit` rows.

    Each output row holds one split (`piece`) and its file's `keys`.

    A partitioned write sorts all rows in each task, so task count must grow with the data while
    task size stays bounded. Splits are hashed into one bucket (`lane`) per core, and a bucket starts
    a new task whenever its running row count crosses a multiple of the limit. No split exceeds the
    limit, so every task stays below twice the limit.
    """
    spark = inspected_df.sparkSession
    row_limit = get_task_row_limit(spark)
    num_buckets = spark.sparkContext.defaultParallelism
    row_count = F.col("group.rows")
    stop = F.least(F.col("start") + row_limit, row_count).alias("stop")
    split_size = F.col("piece.stop") - F.col("piece.start")
    row_offset = (
        F.sum(split_size).over(Window.partitionBy("lane").orderBy("piece")) - split_size
    )
    splits_df = (
        inspected_df.select(*keys, F.explode("groups").alias("group"))
        .where(row_count > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), row_count - 1, F.lit(row_limit)))
        )
        .withColumn("piece", F.struct("group", "start", stop))
        .withColumn("lane", F.pmod(F.hash("piece"), num_buckets))
        .select(
            *keys,
            "piece",
            (F.floor(row_offset / row_limit) * num_buckets + F.col("lane")).alias(
                "task"
            ),
        )
    )
    splits_df, metrics = checkpoint_with_metrics(splits_df, tasks=F.max("task") + 1)
    return splits_df.repartitionById(
        metrics["tasks"] or 1, F.col("task").cast("int")
    ).drop("task")


def _repartition_work_items(df: DataFrame, key: str) -> DataFrame:
    """Repartition small but expensive rows that Spark would otherwise process in a single task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def _map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], output_schema: StructType
) -> DataFrame:
    """Flat-map `func` over rows that each describe a file or a folder."""
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = [
                output_row for row in batch.to_pylist() for output_row in func(row)
            ]
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)
