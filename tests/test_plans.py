"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse import Month
from farehouse.months import in_month_range
from farehouse.operators import cleaning, facts
from farehouse.operators.joins import BROADCAST_LIMIT_SETTING
from farehouse.plans import gold, queries, silver
from farehouse.quality import queries as quality
from farehouse.reports import queries as reports
from farehouse.sources.snapshot import read_star, read_table
from farehouse.sources.tables import ParquetTable
from tests.building import NOON, data_files, fact_trip, make_df, make_silver_trip

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.maxMetadataStringLength", 2000)

    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each table."""
    captured, original_stage = {}, ParquetTable._stage

    def capture_and_stage(table: ParquetTable, df: DataFrame, path: str) -> None:
        captured[table.name] = df
        original_stage(table, df, path)

    monkeypatch.setattr(ParquetTable, "_stage", capture_and_stage)
    return captured


def test_silver_load_pushes_down_month_filter_without_shuffling_trips(
    spark, lake, sample, written, explain
):
    silver.load_month(
        lake, read_table(spark, sample, "bronze_trips"), Month("2019", "02")
    )
    plan = explain(written["silver_trips"])
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-02-01" in plan
    assert "EqualTo(partition_1,02)" in plan
    assert "VendorID" not in plan
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]


def test_largest_codegen_stages_stay_below_jit_limit(spark, sample, explain):
    bronze_df = read_table(spark, sample, "bronze_trips")
    january_df = cleaning.standardize(bronze_df).where(
        in_month_range([Month("2019", "01")], "pickup_datetime")
    )
    for df in (
        cleaning.silver_trips(january_df),
        cleaning.rejected_records(bronze_df),
        queries.source_rows_typed(spark, sample),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT


def test_report_prunes_columns_and_aggregates_before_join(spark, sample, explain):
    plan = explain(reports.peak_hours(spark, sample))
    assert (
        "ReadSchema: struct<time_id:bigint,passenger_count:int,total_amount:double>"
        in plan
    )
    assert re.search(r"BroadcastHashJoin.*\n.*HashAggregate\(keys=\[time_id", plan)


def test_watermark_does_not_scan_rows_written_before_previous_load(spark, lake):
    lake.fact_trips.replace(
        make_df(spark, "fact_trips", [fact_trip(7), fact_trip(2**40)])
    )
    (path,) = data_files(lake.fact_trips.path)
    gold.load_new_dates(lake, make_df(spark, "silver_trips", []))

    # Simulate corruption: zero out the row data but leave the Parquet footer intact.
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
    path.rename(path.with_name("wiped.parquet"))
    assert gold.read_watermark(lake) == gold.Watermark(NOON.date(), 2**40)


def test_load_reads_only_latest_fact_partition(spark, lake):
    prev_date = NOON.date() - timedelta(days=1)
    lake.fact_trips.replace(
        make_df(spark, "fact_trips", [fact_trip(9, prev_date), fact_trip(1)])
    )
    (path,) = data_files(lake.fact_trips.folder_of(str(prev_date)))
    path.write_text("made up for the test: unreadable")
    trips_df = make_df(
        spark,
        "silver_trips",
        [make_silver_trip(), make_silver_trip(NOON + timedelta(days=1))],
    )
    result = gold.load_new_dates(lake, trips_df)
    assert (result.trips, result.after_trip_id) == (1, 9)


@pytest.mark.parametrize(
    "audit", [quality.bronze_resent_trips, quality.fare_reversal_matching]
)
def test_audit_shuffles_only_candidate_rows_when_keys_cannot_be_broadcast(
    spark, sample, setting, explain, audit
):
    setting(BROADCAST_LIMIT_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    above_scan = explain(audit(spark, sample)).partition("FileScan parquet")[0]
    assert "SortMergeJoin" not in above_scan
    below_last_shuffle = above_scan.rpartition("Exchange hashpartitioning")[2]
    assert re.search(
        r"_bits.*BroadcastHashJoin|BroadcastHashJoin.*_bits", below_last_shuffle, re.S
    )


def test_repairs_do_not_shuffle_entire_fact_table(
    spark, sample, setting, explain, monkeypatch
):
    setting(BROADCAST_LIMIT_SETTING, -1)
    checkpointed, checkpoint = [], facts.checkpoint
    monkeypatch.setattr(
        facts, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    star = read_star(spark, sample)
    duplicate_count = facts.find_duplicate_trips(star).count()
    assert "SortMergeJoin" not in explain(checkpointed[0])
    assert checkpointed[0].count() < 2 * duplicate_count + 0.01 * star.fact.count()
    assert "Exchange" not in explain(queries.star_key_repair(spark, sample))


def test_load_prunes_earlier_silver_month_partitions(spark, lake):
    trips = [make_silver_trip(NOON + timedelta(days=days)) for days in (-30, 0, 1)]
    lake.silver_trips.replace(
        silver.with_month_partitions(make_df(spark, "silver_trips", trips))
    )
    lake.fact_trips.replace(make_df(spark, "fact_trips", [fact_trip(1)]))
    (december_file,) = data_files(f"{lake.silver_trips.path}/year=2018")
    december_file.write_text("made up for the test: unreadable")
    assert gold.load_new_dates(lake, lake.silver_trips.read()).trips == 1


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    template_df = make_df(spark, "fact_trips", [fact_trip(0)]).drop("trip_id")
    literal_cols = {
        name: F.lit(value) for name, value in template_df.first().asDict().items()
    }
    trips_df = (
        spark.range(20_000, numPartitions=8).toDF("trip_id").withColumns(literal_cols)
    )
    lake.fact_trips.append(trips_df.to(lake.fact_trips.schema))
    assert len(data_files(lake.fact_trips.path)) > 3
