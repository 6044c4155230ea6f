"""Tests for landing downloads in bronze, from source tables or a folder of Parquet files."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farehouse import Lakehouse, Month, schemas
from farehouse.operators.groups import TASK_ROWS_SETTING
from farehouse.plans import landing, runs
from farehouse.quality import queries as audits
from farehouse.sources import foreign
from farehouse.sources.drops import read_month_folders
from tests.building import (
    NOON,
    make_arrow_table,
    make_bronze_trip,
    data_files,
    make_source_file,
    make_df,
    make_source_row,
    values,
)
from tests.faults import stopping_at

LATER = NOON + timedelta(hours=1)


def land(lake, files: list[dict], rows_per_file: int = 2):
    records = [
        make_source_row(file["file_id"], n + 1)
        for file in files
        for n in range(rows_per_file)
    ]
    landing.land_files(
        lake,
        make_df(lake.spark, "source_files", files),
        make_df(lake.spark, "source_rows", records),
    )


def read_file_statuses(lake) -> dict[int, str]:
    return dict(values(lake.downloads.read(), "file_id", "status"))


def make_meter_table(rows: list[dict]) -> pa.Table:
    return make_arrow_table("bronze_trips", rows).select(schemas.METER_RECORD.names)


def cast_timestamps_to_ns(table: pa.Table) -> pa.Table:
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            nanos = table[index].cast(pa.int64()).to_numpy() * 1000 + 999
            table = table.set_column(
                index, field.name, pa.array(nanos, pa.timestamp("ns"))
            )
    return table


def write_drop_folder(parent: Path, table: pa.Table, **options) -> str:
    (parent / "drop").mkdir()
    pq.write_table(table, parent / "drop/fleet_2019-01.parquet", **options)
    return str(parent / "drop")


def test_landing_is_idempotent(lake, either_size):
    files = [
        make_source_file(1),
        make_source_file(2, "latest.parquet"),
        make_source_file(3, http_status=503),
    ]
    for _ in range(2):
        land(lake, files)
        assert read_file_statuses(lake) == {
            1: "landed",
            2: "bad_name",
            3: "download_failed",
        }
        landed_df = lake.landed_records.read()
        assert values(landed_df, "file_id", "row_no", "year", "month", "cells") == [
            (1, row_no, "2019", "01", make_source_row(1, row_no)["cells"])
            for row_no in (1, 2)
        ]


def test_newer_download_replaces_only_previous_version_of_same_file(lake):
    land(
        lake,
        [
            make_source_file(1),
            make_source_file(2, "b_2019-01.parquet"),
            make_source_file(3, "b_2019-02.parquet"),
        ],
    )
    february_files = data_files(f"{lake.landed_records.path}/year=2019/month=02")

    land(lake, [make_source_file(4, fetched_at=LATER)], rows_per_file=1)

    assert read_file_statuses(lake) == {
        1: "replaced",
        2: "landed",
        3: "landed",
        4: "landed",
    }
    assert values(lake.landed_records.read(), "file_id") == [2, 2, 3, 3, 4]
    assert february_files <= data_files(lake.landed_records.path)


def test_older_or_failed_download_does_not_replace_landed_file(lake):
    land(lake, [make_source_file(1, fetched_at=LATER)])
    land(
        lake,
        [make_source_file(2), make_source_file(3, fetched_at=LATER, http_status=None)],
    )
    assert read_file_statuses(lake) == {
        1: "landed",
        2: "replaced",
        3: "download_failed",
    }
    assert values(lake.landed_records.read(), "file_id") == [1, 1]


def test_empty_file_can_replace_non_empty_file(lake):
    land(lake, [make_source_file(1)])
    land(lake, [make_source_file(2, fetched_at=LATER)], rows_per_file=0)
    assert lake.landed_records.read().collect() == []


def test_interrupted_landing_can_be_rerun(lake):
    with stopping_at("landed_records", lambda df: df.where("row_no = 1")):
        land(lake, [make_source_file(1)])
    land(lake, [make_source_file(1)])
    assert values(lake.landed_records.read(), "row_no") == [1, 2]


def test_parquet_files_with_schema_drift_load_into_gold(spark, lake, tmp_path):
    drop_dir = tmp_path / "drop"
    (drop_dir / "parts_2019-01.parquet").mkdir(parents=True)

    def make_fares(*amounts: float) -> pa.Table:
        return make_meter_table(
            [make_bronze_trip(fare_amount=amount) for amount in amounts]
        )

    string_table = make_fares(12).cast(
        pa.schema(dict.fromkeys(schemas.METER_RECORD.names, pa.string()))
    )
    uppercase_table = make_fares(13).drop_columns(["Airport_fee"])
    uppercase_table = uppercase_table.rename_columns(
        [name.upper() for name in uppercase_table.column_names]
    )
    for name, table in {
        "plain_2019-01.parquet": make_fares(10, 11),
        "as text [1]+%20río_2019-01.parquet": string_table,
        "upper_2019-01.parquet": uppercase_table.select(
            uppercase_table.column_names[::-1]
        ),
        "parts_2019-01.parquet/a.parquet": make_fares(14, 15),
        "parts_2019-01.parquet/b.parquet": make_fares(16),
        "undated.parquet": make_fares(99),
        "nanos_2019-01.parquet": cast_timestamps_to_ns(make_fares(17)),
        "twice_2019-01.parquet": make_fares(18).append_column(
            "FARE_AMOUNT", pa.array([99.0])
        ),
    }.items():
        pq.write_table(table, drop_dir / name)
    (drop_dir / "cut_2019-01.parquet").write_text(
        "made up for the test: a transfer that broke off"
    )

    runs.ingest_folder(lake, str(drop_dir))

    assert values(lake.registered_star().fact, "fare_amount") == list(range(10, 19))
    row_counts_df = (
        spark.table(lake.sql_name("landed_files")).groupBy("file_id").count()
    )
    assert values(row_counts_df, "count") == [1, 1, 1, 1, 2, 3]
    assert values(
        lake.downloads.read().where("status != 'landed'"), "file_name", "status"
    ) == [
        ("cut_2019-01.parquet", "unreadable"),
        ("undated.parquet", "bad_name"),
    ]
    stage_counts_df = audits.silver_stage_counts(spark, lake.root)
    assert values(stage_counts_df, "partition_1", "kept") == [("01", 9)]
    assert audits.download_retry_list(spark, lake.root).count() == 1

    corrected_path = drop_dir / "plain_2019-01.parquet"
    pq.write_table(make_fares(9), corrected_path)
    os.utime(corrected_path, (0, corrected_path.stat().st_mtime + 60))
    runs.ingest_folder(lake, str(drop_dir))
    assert values(lake.registered_star().fact, "fare_amount") == [9, *range(12, 19)]
    originals_dir = Path(lake.originals.path)
    for archived_path in filter(Path.is_file, originals_dir.rglob("*.parquet")):
        source_path = drop_dir.joinpath(
            *archived_path.relative_to(originals_dir).parts[3:]
        )
        assert archived_path.read_bytes() == source_path.read_bytes()
    assert len(list(originals_dir.glob("status=landed/year=2019/month=01/*"))) == 6
    assert (
        originals_dir / "status=unreadable/year=2019/month=01/cut_2019-01.parquet"
    ).exists()


def test_unmapped_and_unparseable_values_are_stored_in_extras(lake, tmp_path):
    source_table = make_meter_table(
        [make_bronze_trip(extra=math.nan)] * 2
    ).drop_columns(["tip_amount"])
    added_columns = {
        "tipAmount": ["1.5", "n/a"],
        "mtaTax": [9, None],
        "a.b": ["x", None],
    }
    for name, column_values in added_columns.items():
        source_table = source_table.append_column(name, pa.array(column_values))
    landing.land_folder(lake, write_drop_folder(tmp_path, source_table))

    first, second = lake.landed_files.read().orderBy(F.desc("tip_amount")).collect()
    assert (first.tip_amount, first.mta_tax) == (1.5, 0.5)
    assert first.extras == {"mtaTax": "9", "a.b": "x"}
    assert (second.tip_amount, second.extras) == (None, {"tipAmount": "n/a"})
    assert math.isnan(first.extra)


@pytest.mark.parametrize("old_format", [False, True])
def test_utc_timestamps_preserve_wall_clock_time(lake, tmp_path, old_format):
    source_table = pa.table(
        {"tpep_pickup_datetime": pa.array([NOON], pa.timestamp("us", "UTC"))}
    )
    drop_dir = write_drop_folder(
        tmp_path, source_table, use_deprecated_int96_timestamps=old_format
    )
    landing.land_folder(lake, drop_dir)
    assert values(lake.landed_files.read(), "tpep_pickup_datetime") == [NOON]


def test_text_and_parquet_versions_of_a_file_replace_each_other(lake, tmp_path):
    def read_landed_fares() -> list[float]:
        with landing.landed_trips(lake, [Month("2019", "01")]) as trips_df:
            return values(trips_df, "fare_amount")

    land(
        lake,
        [make_source_file(1), make_source_file(2, "b_2019-01.parquet")],
        rows_per_file=1,
    )
    landing.land_folder(
        lake,
        write_drop_folder(
            tmp_path, make_meter_table([make_bronze_trip(fare_amount=7.0)])
        ),
    )
    assert read_landed_fares() == [7, 10]
    land(lake, [make_source_file(3, fetched_at=datetime.max)], rows_per_file=2)
    assert read_landed_fares() == [10, 10, 10]


def test_read_month_folders_raises_on_unreadable_file(spark, tmp_path):
    (tmp_path / "2019/01").mkdir(parents=True)
    (tmp_path / "2019/01/fleet.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    with pytest.raises(ValueError, match="cannot read"):
        read_month_folders(spark, str(tmp_path), [("2019", "01")])


def test_landing_accepts_any_column_type_and_floors_nanoseconds(lake, tmp_path):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59)
    source_table = cast_timestamps_to_ns(
        pa.table({"tpep_pickup_datetime": [pre_epoch]})
    )
    for name, column_values in [
        ("fare_amount", pa.array([Decimal("1.50")])),
        ("fare_amount", pa.array([2], pa.uint8())),
        ("passenger_count", pa.array([3], pa.int16())),
        ("payment_type", pa.array([1.5], pa.float32())),
        ("store_and_fwd_flag", pa.array(["Y"]).dictionary_encode()),
        ("stops", pa.array([[1, 2]])),
        ("signature", pa.array([b"\xff"])),
    ]:
        source_table = source_table.append_column(name, column_values)
    landing.land_folder(lake, write_drop_folder(tmp_path, source_table))

    (row,) = lake.landed_files.read().collect()
    assert (row.tpep_pickup_datetime, row.fare_amount) == (pre_epoch, 1.5)
    assert (row.passenger_count, row.payment_type, row.store_and_fwd_flag) == (
        3,
        1,
        "Y",
    )
    assert row.extras == {
        "fare_amount#3": "2",
        "stops": "[1, 2]",
        "signature": "b'\\xff'",
    }


def test_inspect_delivery_reports_corrupt_pages_but_raises_on_storage_errors(
    tmp_path, monkeypatch
):
    path = tmp_path / "fleet.parquet"
    pq.write_table(make_meter_table([make_bronze_trip()] * 100), path)
    # Simulate corruption by zeroing the first page, leaving the footer intact.
    path.write_bytes(b"PAR1" + bytes(40) + path.read_bytes()[44:])
    assert foreign.inspect_delivery([f"file:{path}"])["fault"]
    with pytest.raises(FileNotFoundError):
        foreign.inspect_delivery([f"file:{tmp_path}/absent.parquet"])

    class FailingReader(pa.BufferReader):
        def read_buffer(self, size: int) -> pa.Buffer:
            raise OSError("made up for the test: connection reset")

    monkeypatch.setattr(foreign, "_open", lambda url: FailingReader(path.read_bytes()))
    with pytest.raises(foreign.StorageError):
        foreign.inspect_delivery([f"file:{path}"])


def test_spark_job_count_does_not_grow_with_file_count(spark, tmp_path):
    def count_landing_jobs(num_files: int) -> int:
        drop_dir = tmp_path / f"drop{num_files}"
        drop_dir.mkdir()
        for index in range(num_files):
            drifted_table = make_meter_table([make_bronze_trip()]).append_column(
                f"n{index}", pa.array([1])
            )
            pq.write_table(drifted_table, drop_dir / f"fleet{index}_2019-01.parquet")
        spark.sparkContext.setJobGroup(str(drop_dir), "landing")
        landing.land_folder(
            Lakehouse(spark, str(tmp_path / f"lake{num_files}")), str(drop_dir)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(drop_dir)))

    assert count_landing_jobs(25) <= count_landing_jobs(2) + 2


@pytest.mark.parametrize("group_rows", [7, 1_000_000])
def test_rows_per_task_stay_bounded_for_large_inputs(
    lake, tmp_path, setting, group_rows
):
    task_rows = 10
    setting(TASK_ROWS_SETTING, task_rows)
    row_numbers = range(1, 3 * task_rows * lake.spark.sparkContext.defaultParallelism)
    source_table = pa.table(
        {"fare_amount": row_numbers, "note": [str(n) for n in row_numbers]}
    )
    drop_dir = write_drop_folder(tmp_path, source_table, row_group_size=group_rows)
    pq.write_table(source_table[:0], f"{drop_dir}/empty_2019-01.parquet")
    landing.land_folder(lake, drop_dir)

    landed_rows = lake.landed_files.read().orderBy("row_no").collect()
    assert [(row.row_no, row.fare_amount, row.extras) for row in landed_rows] == [
        (n, n, {"note": str(n)}) for n in row_numbers
    ]
    task_output_files = Path(lake.landed_files.path).rglob("*.parquet")
    assert (
        max(pq.read_metadata(file).num_rows for file in task_output_files)
        < 2 * task_rows
    )


def test_read_row_group_is_independent_of_split_offsets(tmp_path):
    num_rows = 40_000
    path = tmp_path / "fleet.parquet"
    # Only the batch containing the fractional value is read as strings.
    codes = [0.5 if index == 20_000 else float(index) for index in range(num_rows)]
    pq.write_table(pa.table({"payment_type": codes}), path)
    (row_group,) = foreign.inspect_delivery([f"file:{path}"])["groups"]
    schema = pa.schema({"payment_type": pa.int64()})

    def read_splits(*offsets: int) -> pa.Table:
        splits = (
            foreign.read_row_group(row_group, schema, *bounds)
            for bounds in pairwise([0, *offsets, num_rows])
        )
        return pa.Table.from_batches(
            pa.record_batch(batch) for split in splits for batch in split
        )

    assert read_splits()["row_no"].to_pylist() == list(range(1, num_rows + 1))
    assert read_splits(1, 16_384, 20_000, 20_001, 39_999).equals(read_splits())


def test_lakehouse_audits_include_text_and_parquet_records(spark, lake, tmp_path):
    source_table = make_meter_table([make_bronze_trip()] * 3).drop_columns(["extra"])
    source_table = source_table.append_column("Extra", pa.array(["0.5", "n/a", None]))
    landing.land_folder(lake, write_drop_folder(tmp_path, source_table))
    failures_df = audits.cast_failure_counts(spark, lake.root)
    assert values(failures_df, "column_name", "first_row_no", "first_value") == [
        ("extra", 2, "n/a")
    ]

    land(lake, [make_source_file(1, "b_2019-01.parquet")])
    outcomes_df = audits.landed_file_yield(spark, lake.root)
    assert values(outcomes_df, "outcome", "records") == [("kept", 2), ("kept", 3)]
    assert values(audits.silver_stage_counts(spark, lake.root), "kept") == [5]
