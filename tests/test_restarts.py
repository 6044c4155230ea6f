"""Recovery tests that inject a failure at each stage of a write and then rerun the job."""

from __future__ import annotations

from datetime import datetime

import pytest

from farehouse import Month
from farehouse.plans import corrections, gold, history, runs, withdrawals
from farehouse.plans.silver import with_month_partitions
from tests.building import (
    NOON,
    data_files,
    make_source_file,
    fact_trip,
    make_fact_update,
    make_df,
    make_silver_trip,
    make_source_row,
    values,
)
from tests.comparing import assert_same_rows
from tests.faults import FAULT_INJECTORS, stopping_at, stopping_while_publishing
from tests.test_gold import EARLY, LAST, LATE, assert_star_matches_trips, silver

JANUARY = Month("2019", "01")
FEBRUARY = Month("2019", "02")

parametrize_faults = pytest.mark.parametrize(
    "stopping", FAULT_INJECTORS, ids=lambda injector: injector.__name__
)


def ingest(lake, *pickup_times: datetime) -> runs.RunReport:
    """Ingest one two-trip source file per pickup time, with sequential file IDs."""
    files, records = [], []
    for file_id, pickup in enumerate(pickup_times, 1):
        files.append(
            make_source_file(file_id, f"fleet{file_id}_{pickup:%Y-%m}.parquet")
        )
        records += [
            make_source_row(file_id, row_no, pickup=pickup) for row_no in (1, 2)
        ]
    spark = lake.spark
    return runs.ingest(
        lake,
        make_df(spark, "source_files", files),
        make_df(spark, "source_rows", records),
    )


def make_updates_df(lake, *rows: dict):
    return make_df(lake.spark, "fact_updates", rows)


@parametrize_faults
@pytest.mark.parametrize("table", ["fact_trips", "dim_date"])
def test_retried_incremental_load_adds_each_trip_and_dimension_member_once(
    lake, stopping, table
):
    trips = [
        make_silver_trip(EARLY),
        make_silver_trip(LATE),
        make_silver_trip(LAST),
        make_silver_trip(LAST),
    ]
    gold.load_new_dates(lake, silver(lake, trips[0]))
    with stopping(table):
        gold.load_new_dates(lake, silver(lake, *trips))
    gold.load_new_dates(lake, silver(lake, *trips))
    assert_star_matches_trips(lake, *trips)


def test_resumed_load_reflects_changes_to_silver(lake):
    unchanged = make_silver_trip(EARLY)
    updated = make_silver_trip(LATE, tip_amount=9.0)
    with stopping_at("fact_trips"):
        gold.load_new_dates(
            lake,
            silver(lake, unchanged, make_silver_trip(LATE), make_silver_trip(LAST)),
        )
    written_rows = lake.fact_trips.read([str(EARLY.date())]).collect()
    with pytest.raises(RuntimeError, match="run it again"):
        gold.reload_dates(lake, silver(lake, updated))

    gold.load_new_dates(lake, silver(lake, unchanged, updated))

    assert_star_matches_trips(lake, unchanged, updated)
    assert lake.fact_trips.read([str(EARLY.date())]).collect() == written_rows


@parametrize_faults
def test_retried_upsert_inserts_new_ids_once(spark, lake, stopping):
    lake.fact_trips.replace(make_df(spark, "fact_trips", [fact_trip(1)]))
    updates_df = make_updates_df(
        lake, make_fact_update(1, 2), make_fact_update(2, 3, day=LATE.date())
    )
    with stopping("fact_trips"):
        corrections.apply_updates(lake, updates_df)
    corrections.apply_updates(lake, updates_df)
    assert values(lake.fact_trips.read(), "trip_id") == [1, 2, 3]


@pytest.mark.parametrize(
    ("stopping", "table"),
    [
        *((injector, "landed_records") for injector in FAULT_INJECTORS),
        (stopping_at, "downloads"),
        (stopping_while_publishing, "silver_trips"),
        (stopping_while_publishing, "fact_trips"),
    ],
)
def test_retried_ingest_completes_pending_months(lake, stopping, table):
    with stopping(table):
        ingest(lake, EARLY, LATE)
    ingest(lake, EARLY, LATE)
    assert values(lake.landed_records.read(), "file_id") == [1, 1, 2, 2]
    assert_star_matches_trips(
        lake, *[make_silver_trip(EARLY), make_silver_trip(LATE)] * 2
    )


def test_reingest_preserves_corrections_and_reloads_only_months_with_new_files(lake):
    ingest(lake, EARLY, LATE)
    corrected_id = lake.fact_trips.read([str(EARLY.date())]).first().trip_id
    correction = make_fact_update(1, corrected_id, day=EARLY.date(), tip_amount=9.0)
    corrections.apply_updates(lake, make_updates_df(lake, correction))
    files_before = data_files(lake.root)

    assert ingest(lake, EARLY, LATE).gold.trips == 0
    assert data_files(lake.root) == files_before

    january_files = data_files(lake.fact_trips.folder_of(str(EARLY.date())))
    assert [report.month for report in ingest(lake, EARLY, LATE, LAST).silver] == [
        FEBRUARY
    ]
    assert january_files <= data_files(lake.fact_trips.path)
    assert (corrected_id, 9.0) in values(
        lake.registered_star().fact, "trip_id", "tip_amount"
    )
    assert lake.registered_star().fact.count() == 6


@pytest.fixture
def two_months(lake):
    trips_df = silver(
        lake,
        make_silver_trip(EARLY),
        make_silver_trip(LATE),
        make_silver_trip(LAST, extra=None),
    )
    lake.silver_trips.replace(with_month_partitions(trips_df))
    gold.load_new_dates(lake, trips_df, gapless_ids=True)
    lake.register(lake.silver_trips, lake.fact_trips)
    return lake


@pytest.mark.parametrize("stopping", [stopping_at, stopping_while_publishing])
def test_withdraw_and_restore_round_trip_despite_failures(spark, two_months, stopping):
    lake = two_months
    tables = ("silver_trips", "fact_trips")
    snapshots = [spark.table(lake.sql_name(name)).toArrow() for name in tables]
    for step, num_dates in ((withdrawals.withdraw, 1), (withdrawals.restore, 3)):
        with stopping("fact_trips"):
            step(lake, FEBRUARY)
        for _ in range(2):
            step(lake, FEBRUARY)
        assert (
            spark.sql(f"SHOW PARTITIONS {lake.sql_name('fact_trips')}").count()
            == num_dates
        )
        assert (
            withdrawals.get_withdrawn_table(lake, lake.fact_trips).read().count()
            == 3 - num_dates
        )
    for name, expected in zip(tables, snapshots, strict=True):
        assert_same_rows(spark.table(lake.sql_name(name)), expected)


def test_month_reloaded_after_withdrawal_gets_new_ids_and_is_not_overwritten(
    two_months,
):
    lake = two_months
    withdrawals.withdraw(lake, FEBRUARY)
    gold.load_new_dates(lake, silver(lake, make_silver_trip(LATE)), gapless_ids=True)
    for step, message in (
        (withdrawals.restore, "loaded again"),
        (withdrawals.withdraw, "aside"),
    ):
        with pytest.raises(RuntimeError, match=message):
            step(lake, FEBRUARY)
    assert values(lake.fact_trips.read(), "trip_id") == [1, 4]
    assert values(lake.silver_trips.read(), "month") == ["01"]


def test_history_handles_late_updates_and_point_in_time_queries(
    spark, lake, either_size
):
    table = history.get_history_table(lake)
    newer = make_fact_update(1, 1, LAST, extra=3.0)
    older = make_fact_update(2, 1, EARLY, extra=1.0)
    superseded = make_fact_update(3, 1, LATE)
    moved = make_fact_update(4, 1, LATE, day=LAST.date(), extra=2.0)
    lake.fact_trips.append(
        make_df(spark, "fact_trips", [fact_trip(1), fact_trip(2, EARLY.date())])
    )
    history.record_history(lake, make_updates_df(lake, newer))
    corrections.apply_updates(lake, make_updates_df(lake, newer))
    unaffected_files = data_files(table.folder_of(str(EARLY.date())))

    lake.fact_trips.append(make_df(spark, "fact_trips", [fact_trip(3)]))
    late_df = make_updates_df(
        lake, moved, older, newer, superseded, older, make_fact_update(5, 9, LATE)
    )
    with stopping_while_publishing(table.name):
        history.record_history(lake, late_df)
    history.record_history(lake, late_df)
    files_before_rerun = data_files(table.path)
    history.record_history(lake, late_df)

    assert unaffected_files < files_before_rerun == data_files(table.path)
    versions = values(
        table.read().where("trip_id = 1"), "version_no", "update_id", "valid_to"
    )
    assert versions == [
        (1, None, EARLY),
        (2, 2, LATE),
        (3, 3, LATE),
        (4, 4, LAST),
        (5, 1, None),
    ]
    for timestamp, extra, trip_ids in (
        (NOON, 1.0, [1, 2, 3]),
        (LATE, 2.0, [1, 2, 3, 9]),
    ):
        actual = values(history.as_of(table.read(), timestamp), "trip_id", "extra")
        assert actual == [(1, extra), *((trip_id, 0.5) for trip_id in trip_ids[1:])]
