"""Tests for streaming jobs: micro-batch processing, mid-write failures and restarts."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.plans import queries_sql as plans_sql
from farehouse.quality.star import check_referential_integrity, reconcile_trips
from farehouse.sources.snapshot import read_table
from farehouse.streaming import bronze, gold, queries_sql, silver, totals
from tests import odd_tables
from tests.building import (
    NOON,
    make_arrow_table,
    make_bronze_trip,
    data_files,
    make_silver_trip,
    values,
)
from tests.comparing import assert_matches_sql
from tests.faults import stopping_at, stopping_before_commit


class FileStreamSource:
    """An input directory of Parquet files and a stream that reads one file per micro-batch."""

    def __init__(self, spark, folder, table_name: str):
        self.folder = folder / "feed"
        self.table = table_name
        self.folder.mkdir()
        reader = spark.readStream.schema(schemas.TABLES[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(self.folder))

    def send(self, rows: list[dict]) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )


@pytest.fixture
def stream_with_a_stop(spark, tmp_path):
    """Return a function that streams a shuffled edge-case table in three micro-batches.

    The second batch fails twice: after its tasks finish but before the commit, then mid-write.
    """

    def run(table_name: str, start_query, stop_at: str) -> None:
        rows = odd_tables.generate_tables()[table_name]
        random.Random(5).shuffle(rows)
        source = FileStreamSource(spark, tmp_path, table_name)
        source.send(rows[0::3])
        start_query(source.stream).awaitTermination()
        source.send(rows[1::3])
        with stopping_before_commit(stop_at):
            start_query(source.stream).awaitTermination()
        with stopping_at(stop_at, lambda df: df.where(F.xxhash64("*") > 0)):
            start_query(source.stream).awaitTermination()
        source.send(rows[2::3])
        start_query(source.stream).awaitTermination()

    return run


def test_every_record_is_landed_or_rejected_exactly_once(
    spark, lake, odd, stream_with_a_stop
):
    files_df = read_table(spark, odd, "source_files")
    stream_with_a_stop(
        "source_rows",
        lambda df: bronze.land_records(lake, files_df, df),
        "landed_records",
    )
    landed_df = lake.landed_records.read().withColumn("status", F.lit("landed"))
    expected_sql = f"""
        WITH {plans_sql.DOWNLOADS_CTE}
        SELECT file_id, row_no, year, month, coalesce(status, 'unknown_file') AS status
        FROM source_rows LEFT JOIN downloads USING (file_id)
    """
    assert_matches_sql(
        landed_df.union(lake.rejected_records.read()).drop("cells"), expected_sql, odd
    )


def test_removes_duplicates_across_batches(lake, odd, stream_with_a_stop):
    stream_with_a_stop(
        "bronze_trips", lambda df: bronze.deduplicate(lake, df), "distinct_records"
    )
    expected_sql = (
        "SELECT DISTINCT * EXCLUDE (partition_0, partition_1) FROM bronze_trips"
    )
    actual_df = (
        bronze.distinct_records_table(lake).read().select(*schemas.METER_RECORD.names)
    )
    assert_matches_sql(actual_df, expected_sql, odd)


def test_invalid_timestamps_share_null_partition_and_are_deduplicated(
    spark, lake, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "bronze_trips")
    table = bronze.distinct_records_table(lake)
    invalid_rows = [
        make_bronze_trip(NOON.replace(year=year), partition_0="2019")
        for year in (2003, 2076)
    ]
    for rows in (
        [make_bronze_trip(partition_1="02")],
        [make_bronze_trip(), make_bronze_trip(extra=1)],
    ):
        source.send(invalid_rows + rows)
        bronze.deduplicate(lake, source.stream).awaitTermination()
    assert values(table.read(), "day") == [NOON.date(), None, None, None]


def test_batch_skips_existing_files_when_no_trip_crosses_fare_bound(
    spark, lake, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "bronze_trips")
    source.send([make_bronze_trip(fare_amount=fare) for fare in (*range(10, 40), 900)])
    silver.refine(lake, source.stream).awaitTermination()
    existing_files = data_files(lake.silver_trips.path) | data_files(
        f"{lake.root}/silver/candidates"
    )
    original_contents = {path: path.read_bytes() for path in existing_files}
    for path in existing_files:
        path.write_text("made up for the test: unreadable")

    source.send([make_bronze_trip(fare_amount=40)])
    with stopping_at("silver_trips"):
        silver.refine(lake, source.stream).awaitTermination()
    silver.refine(lake, source.stream).awaitTermination()

    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)
    assert values(lake.silver_trips.read(), "fare_amount") == list(range(10, 41))


def test_streaming_silver_matches_batch_load(lake, odd, stream_with_a_stop):
    stream_with_a_stop(
        "bronze_trips", lambda df: silver.refine(lake, df), "silver_trips"
    )
    trips_df = lake.silver_trips.read().drop("year", "month")
    assert_matches_sql(trips_df, queries_sql.STREAM_BRONZE_TO_SILVER, odd)


def test_new_records_update_fare_bound_for_their_month_only(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, "bronze_trips")

    def keeps_high_fare_after_batch(rows: list[dict]) -> bool:
        source.send(rows)
        silver.refine(lake, source.stream).awaitTermination()
        return 60 in values(lake.silver_trips.read(), "fare_amount")

    february_rows = [make_bronze_trip(NOON + timedelta(days=30))] * 2
    assert keeps_high_fare_after_batch(
        [make_bronze_trip(), make_bronze_trip(fare_amount=60.0), *february_rows]
    )
    february_files = data_files(f"{lake.silver_trips.path}/year=2019/month=02")
    assert not keeps_high_fare_after_batch([make_bronze_trip()] * 20)
    assert keeps_high_fare_after_batch([make_bronze_trip(fare_amount=900.0)])
    assert february_files <= data_files(lake.silver_trips.path)


def test_streaming_star_schema_loads_each_trip_exactly_once(
    spark, lake, odd, stream_with_a_stop
):
    seen_facts = set()

    def start_query(stream_df):
        seen_facts.update(lake.fact_trips.read().collect())
        return gold.grow_star(lake, stream_df)

    stream_with_a_stop("silver_trips", start_query, "fact_trips")
    star = lake.star()
    trips_df = read_table(spark, odd, "silver_trips")
    assert set(values(reconcile_trips(trips_df, star.fact), "status")) == {"equal"}
    assert len(set(values(star.fact, "trip_id"))) == trips_df.count()
    assert not any(any(row[1:]) for row in check_referential_integrity(star).collect())
    assert seen_facts < set(star.fact.collect())


@pytest.mark.parametrize("stop_at", ["fact_trips", "applied_updates"])
def test_streaming_updates_match_batch_upsert(
    spark, lake, odd, stream_with_a_stop, stop_at
):
    lake.fact_trips.replace(read_table(spark, odd, "fact_trips"))
    stream_with_a_stop("fact_updates", lambda df: gold.apply_updates(lake, df), stop_at)
    expected_sql = f"SELECT * EXCLUDE (action) FROM ({plans_sql.FACT_UPSERT})"
    assert_matches_sql(lake.fact_trips.read(), expected_sql, odd)


@pytest.mark.parametrize(
    ("live", "read", "statement"),
    [
        (
            totals.HOURLY_DEMAND,
            totals.HOURLY_DEMAND.read,
            queries_sql.STREAM_ZONE_HOURLY_DEMAND,
        ),
        (
            totals.SLIDING_REVENUE,
            totals.SLIDING_REVENUE.read,
            queries_sql.STREAM_SLIDING_REVENUE,
        ),
        (totals.BUSY_SLOTS, totals.busy_spells, queries_sql.STREAM_ZONE_BUSY_SPELLS),
    ],
    ids=["hourly", "sliding", "spells"],
)
def test_aggregates_include_late_trips(
    lake, odd, stream_with_a_stop, live, read, statement
):
    stream_with_a_stop("silver_trips", lambda df: live.start(lake, df), live.name)
    assert_matches_sql(read(lake), statement, odd)


def test_late_trip_merges_two_sessions_in_running_stream(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, "silver_trips")
    query = totals.BUSY_SLOTS.start(lake, source.stream, every="1 second")
    try:
        for minute_offsets, expected_counts in (([0, 10, 70, 75], [2, 2]), ([40], [5])):
            source.send(
                [
                    make_silver_trip(NOON + timedelta(minutes=offset))
                    for offset in minute_offsets
                ]
            )
            query.processAllAvailable()
            assert values(totals.busy_spells(lake), "trips") == expected_counts
    finally:
        query.stop()
