"""Read third-party Parquet files on executors with PyArrow.

Spark's built-in reader rejects some valid files, such as those with nanosecond timestamps or column
names that differ only in case, and needs a separate job to infer each file's schema.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

from farehouse.functions.names import canonical_name

_ROWS_AT_ONCE = 16_384
_COLUMN_BUFFER_BYTES = 1024 * 1024
_COPY_BYTES = 8 * 1024 * 1024

# Hadoop URI schemes mapped to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StorageError(Exception):
    """A storage read failed. This does not imply that the file is corrupt."""


class _StorageReader:
    """File wrapper that raises `StorageError` on failed reads.

    PyArrow raises `OSError` for both I/O failures and corrupt data, which must be distinguished.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def __getattr__(self, name: str) -> object:
        return getattr(self._file, name)

    def read_buffer(self, size: int) -> pa.Buffer:
        try:
            return self._file.read_buffer(size)
        except OSError as error:
            raise StorageError(str(error)) from error

    def read(self, size: int) -> bytes:
        return self.read_buffer(size).to_pybytes()


def resolve_url(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop URL to a PyArrow file system and path."""
    scheme, _, path = url.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path.removeprefix("//")
    authority, _, path = path.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def list_deliveries(folder: str) -> Iterator[dict]:
    """Yield `url`, `fetched_at` (UTC) and `parts` for each non-hidden file and subfolder."""
    filesystem, root = resolve_url(folder)
    deliveries = {}
    for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
        segments = entry.path[len(root) :].strip("/").split("/")
        if not any(segment.startswith(("_", ".")) for segment in segments):
            deliveries.setdefault(segments[0], []).append(entry)
    for name, entries in deliveries.items():
        parts = [entry for entry in entries if entry.is_file]
        mtime_ms = max(entry.mtime_ns or 0 for entry in parts or entries) // 1_000_000
        yield {
            "url": f"{folder}/{name}",
            "fetched_at": mtime_ms * 1000,
            "parts": sorted(folder + part.path[len(root) :] for part in parts),
        }


def _open(url: str) -> pa.NativeFile:
    filesystem, path = resolve_url(url)
    return filesystem.open_input_file(path)


def _open_parquet(source: pa.NativeFile | _StorageReader) -> pq.ParquetFile:
    """Open `source` for streaming; by default, PyArrow loads whole row groups of any size."""
    return pq.ParquetFile(
        source,
        buffer_size=_COLUMN_BUFFER_BYTES,
        pre_buffer=False,
        coerce_int96_timestamp_unit="us",
    )


def inspect_delivery(parts: list[str]) -> dict:
    """Return a delivery's `fields` and row `groups`, or a `fault` if it is unreadable.

    Every page is decoded to detect corruption up front rather than during a load.
    Storage errors do not indicate a bad file, so they are raised for Spark to retry the task.
    """
    fields, row_groups, row_offset = {}, [], 0
    for part in parts:
        with _open(part) as source:
            try:
                parquet_file = _open_parquet(_StorageReader(source))
                for batch in parquet_file.iter_batches(
                    _ROWS_AT_ONCE, use_threads=False
                ):
                    batch.validate(full=True)
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError) as error:
                return {"fault": str(error).strip()}
        names = _disambiguate_names(parquet_file.schema_arrow.names)
        fields |= dict(
            zip(names, map(_to_source_type_name, parquet_file.schema_arrow.types))
        )
        for index in range(parquet_file.num_row_groups):
            row_count = parquet_file.metadata.row_group(index).num_rows
            row_groups.append(
                {
                    "part": part,
                    "index": index,
                    "rows_before": row_offset,
                    "rows": row_count,
                }
            )
            row_offset += row_count
    return (
        {"fields": list(fields.items()), "groups": row_groups}
        if parts
        else {"fault": "no files"}
    )


def _to_source_type_name(kind: pa.DataType) -> str:
    if pa.types.is_integer(kind):
        return "bigint"
    if pa.types.is_floating(kind) or pa.types.is_decimal(kind):
        return "double"
    return "timestamp" if pa.types.is_timestamp(kind) else "string"


def _disambiguate_names(names: list[str]) -> list[str]:
    """Append the 1-based position to each name that exactly duplicates an earlier one."""
    return [
        f"{name}#{i + 1}" if name in names[:i] else name for i, name in enumerate(names)
    ]


def copy(source: str, target: str, temp_url: str) -> None:
    """Copy a file byte for byte via `temp_url`, so that `target` appears atomically."""
    (source_fs, source_path), (target_fs, temp_path) = resolve_url(source), resolve_url(
        temp_url
    )
    _, target_path = resolve_url(target)
    target_fs.create_dir(target_path.rpartition("/")[0])
    with (
        source_fs.open_input_stream(source_path, compression=None) as reader,
        target_fs.open_output_stream(temp_path, compression=None) as writer,
    ):
        while chunk := reader.read(_COPY_BYTES):
            writer.write(chunk)
    target_fs.move(temp_path, target_path)


def read_row_group(
    group: dict, record: pa.Schema, start: int, stop: int
) -> Iterator[dict[str, pa.Array]]:
    """Yield rows `start:stop` of a row group as `_conform_batch` batches with `row_no` added.

    PyArrow cannot seek within a row group, so rows before `start` are decoded and skipped.
    """
    with _open(group["part"]) as source:
        parquet_file = _open_parquet(source)
        names, offset = _disambiguate_names(parquet_file.schema_arrow.names), 0
        for batch in parquet_file.iter_batches(
            _ROWS_AT_ONCE, [group["index"]], use_threads=False
        ):
            if offset + len(batch) > start:
                # Convert the whole batch before slicing so values don't depend on split boundaries.
                columns = _conform_batch(batch, names, record)
                first_row_no = group["rows_before"] + offset + 1
                columns["row_no"] = pa.array(
                    np.arange(first_row_no, first_row_no + len(batch))
                )
                row_slice = slice(max(start - offset, 0), stop - offset)
                yield {name: column[row_slice] for name, column in columns.items()}
            offset += len(batch)
            if offset >= stop:
                return


def _conform_batch(
    batch: pa.RecordBatch, names: list[str], record: pa.Schema
) -> dict[str, pa.Array]:
    """Conform `batch`, with column `names`, to the `record` schema plus `texts` and `spellings`.

    Each record field takes the first source column with the same canonical name, if it casts safely.
    All other columns go into the `texts` map as strings. For a field whose cast failed, `spellings`
    holds the key in `texts` to parse it from.
    """
    unmatched_fields = {canonical_name(field.name): field for field in record}
    typed_columns = {field.name: pa.nulls(len(batch), field.type) for field in record}
    source_names = dict.fromkeys(record.names)
    string_columns = {}
    for name, column in zip(names, batch.columns):
        field = unmatched_fields.pop(canonical_name(name), None)
        if field and (cast_column := _try_cast(column, field.type)) is not None:
            typed_columns[field.name] = cast_column
            continue
        string_columns[name] = _cast_to_string(column)
        if field:
            source_names[field.name] = name
    name_arrays = [
        pa.repeat(pa.scalar(s, pa.string()), len(batch)) for s in source_names.values()
    ]
    return typed_columns | {
        "texts": _to_map_array(string_columns, len(batch)),
        "spellings": pa.StructArray.from_arrays(name_arrays, record.names),
    }


def _try_cast(column: pa.Array, target: pa.DataType) -> pa.Array | None:
    """Cast `column` to `target`, or return None if the cast is incompatible or lossy.

    Nanosecond timestamps are an exception: they are truncated to microseconds.
    """
    if pa.types.is_timestamp(column.type) and pa.types.is_timestamp(target):
        # Writers without a timezone-naive type store wall-clock time as if it were UTC.
        column = column.view(pa.timestamp(column.type.unit))
        if column.type.unit == "ns":
            micros = column.view(pa.int64()).fill_null(0).to_numpy() // 1000
            return pa.array(micros, target, mask=column.is_null().to_numpy(False))
    elif not all(map(_is_numeric, (column.type, target))) and column.type != target:
        return None
    try:
        return column.cast(target)
    except pa.ArrowInvalid:
        return None


def _is_numeric(kind: pa.DataType) -> bool:
    return pa.types.is_integer(kind) or pa.types.is_floating(kind)


def _cast_to_string(column: pa.Array) -> pa.Array:
    try:
        return column.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        values = column.to_pylist()
        return pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )


def _to_map_array(columns: dict[str, pa.Array], rows: int) -> pa.MapArray:
    """Build a map of column name to value for each row, omitting nulls."""
    values = pa.concat_arrays([pa.array([], pa.string()), *columns.values()])
    non_null_mask = pc.is_valid(values).to_numpy(False).reshape(len(columns), rows).T
    row_indices, column_indices = np.nonzero(non_null_mask)
    offsets = pa.array(np.append(0, non_null_mask.sum(axis=1).cumsum()), pa.int32())
    keys = pa.array(list(columns), pa.string()).take(column_indices)
    return pa.MapArray.from_arrays(
        offsets, keys, values.take(column_indices * rows + row_indices)
    )
