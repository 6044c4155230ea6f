"""Classify downloaded files and parse their records."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from farehouse.functions.casts import convert, parse
from farehouse.functions.clock import MONTH_PATTERN, YEAR_PATTERN
from farehouse.functions.names import canonical_name, canonical_name_of, quoted
from farehouse.operators.joins import Lookup
from farehouse.schemas import METER_RECORD, TYPED_TRIP

LANDED = "landed"
REPLACED = "replaced"
UNREADABLE = "unreadable"
MIN_HTTP_ERROR_STATUS = 400

_MONTHLY_FILE_PATTERN = rf"_({YEAR_PATTERN})-({MONTH_PATTERN})\.parquet\z"


def classify_downloads(files: DataFrame) -> DataFrame:
    """Add each download's `file_name`, `year`, `month` and `status`.

    Statuses in order of precedence: `bad_name`, `download_failed`, `unreadable` (`fault` is set),
    `replaced` (a later valid download has the same name) and `landed`.
    """
    file_name = F.substring_index("url", "/", -1)
    has_valid_name = file_name.rlike(_MONTHLY_FILE_PATTERN)
    is_downloaded = F.coalesce(
        F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.lit(False)
    )
    is_readable = F.col("fault").isNull() if "fault" in files.columns else F.lit(True)
    recency = F.struct("fetched_at", "file_id")
    latest_files = (
        files.where(has_valid_name & is_downloaded & is_readable)
        .groupBy(file_name)
        .agg(F.max(recency)["file_id"].alias("file_id"))
        .select("file_id", F.lit(True).alias("is_latest"))
    )
    status = (
        F.when(~has_valid_name, "bad_name")
        .when(~is_downloaded, "download_failed")
        .when(~is_readable, UNREADABLE)
        .when(F.col("is_latest"), LANDED)
        .otherwise(REPLACED)
    )
    return files.join(latest_files, "file_id", "left").select(
        *files.columns,
        file_name.alias("file_name"),
        status.alias("status"),
        F.when(
            has_valid_name, F.regexp_extract(file_name, _MONTHLY_FILE_PATTERN, 1)
        ).alias("year"),
        F.when(
            has_valid_name, F.regexp_extract(file_name, _MONTHLY_FILE_PATTERN, 2)
        ).alias("month"),
    )


def canonical_fields(fields: Column) -> Column:
    """Return the canonical names of a file's fields, preserving their order."""
    return F.transform(fields, lambda field: canonical_name_of(field["name"]))


def with_ordered_cells(
    files: DataFrame, records: DataFrame, target_schema: StructType = TYPED_TRIP
) -> DataFrame:
    """Align each record's `cells` with `target_schema`, dropping records of unknown files.

    Positions are computed once per file, so a record costs one array access per column.
    """
    positions = F.array(
        *(F.array_position("names", canonical_name(n)) for n in target_schema.names)
    )
    layouts = files.select(
        "file_id", canonical_fields(F.col("fields")).alias("names")
    ).select("file_id", positions.cast("array<int>").alias("positions"))
    cells = F.transform("positions", lambda position: F.get("cells", position - 1))
    joined = Lookup(layouts, ["file_id"]).join(records, "inner")
    return joined.withColumn("cells", cells).drop("positions")


def cell_indices_by_type(
    target_schema: StructType = TYPED_TRIP,
) -> dict[DataType, list[int]]:
    """Group the indices of the ordered cells by target data type."""
    indices = defaultdict(list)
    for index, field in enumerate(target_schema):
        indices[field.dataType].append(index)
    return indices


def parse_records(
    files: DataFrame, records: DataFrame, target_schema: StructType = TYPED_TRIP
) -> DataFrame:
    """Parse the records of known files into typed trips; missing or malformed cells become null.

    There is one parser per type, mapped over its cells. With one per column, the generated code
    would be too large for the JVM to compile, and more than twice as slow.
    """
    arrays, columns = {}, {}
    for data_type, indices in cell_indices_by_type(target_schema).items():
        array_name = f"as_{data_type.simpleString()}"
        raw_values = F.array(*(F.get("cells", i) for i in indices))
        arrays[array_name] = _parse_each(raw_values, data_type)
        columns |= {
            target_schema[i].name: F.get(array_name, pos)
            for pos, i in enumerate(indices)
        }
    parsed = with_ordered_cells(files, records, target_schema).withColumns(arrays)
    passthrough = records.drop("cells").columns
    return parsed.select(
        *passthrough, *(columns[name].alias(name) for name in target_schema.names)
    )


def _parse_each(raw_values: Column, data_type: DataType) -> Column:
    return F.transform(raw_values, lambda text: parse(text, data_type))


def meter_columns(source_schema: StructType) -> list[Column]:
    """Build the projection from `source_schema` to the meter record schema.

    If several source columns share a canonical name, the first is used.
    """
    unmatched_fields = {canonical_name(field.name): field for field in METER_RECORD}
    columns = {field.name: F.lit(None).cast(field.dataType) for field in METER_RECORD}
    for source_field in source_schema:
        if field := unmatched_fields.pop(canonical_name(source_field.name), None):
            columns[field.name] = value = F.col(quoted(source_field.name))
            if field.dataType != source_field.dataType:
                columns[field.name] = convert(
                    value, source_field.dataType, field.dataType
                )
    return [column.alias(name) for name, column in columns.items()]


def as_text_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Convert landed Parquet rows to `file_id`, `row_no` and `cells` in source column order."""
    known_names = F.lit([canonical_name(name) for name in METER_RECORD.names])

    def find_position(name: Column, index: Column) -> Column:
        is_first = F.array_position("canonical", name) == index + 1
        return F.when(is_first, F.array_position(known_names, name).cast("int") - 1)

    def get_cell(name: Column, position: Column) -> Column:
        return F.coalesce(F.try_element_at("extras", name), F.get("texts", position))

    layouts = files.withColumn("canonical", canonical_fields(F.col("fields"))).select(
        "file_id",
        F.col("fields.name").alias("names"),
        F.transform("canonical", find_position).alias("positions"),
    )
    texts = F.array(*(F.col(name).cast("string") for name in METER_RECORD.names)).alias(
        "texts"
    )
    df = records.select("file_id", "row_no", "extras", texts)
    df = Lookup(layouts, ["file_id"]).join(df, "inner")
    return df.select(
        "file_id", "row_no", F.zip_with("names", "positions", get_cell).alias("cells")
    )
