"""End-to-end tests of pipeline runs through the Python API and the CLI."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farehouse import Lakehouse, Month, cli, schemas
from farehouse.operators.dimensions import DIMENSIONS
from farehouse.operators.facts import DIMENSION_IDS
from farehouse.plans import runs
from farehouse.sources.snapshot import read_table
from tests.building import (
    NOON,
    make_arrow_table,
    make_bronze_trip,
    make_fact_update,
    make_df,
    values,
)
from tests.comparing import assert_same_rows
from tests.faults import stopping_at

JANUARY = Month("2019", "01")
FEBRUARY = Month("2019", "02")
IN_FEBRUARY = datetime(2019, 2, 5, 9)


def read_trips_without_ids(lake):
    star = lake.registered_star()
    labelled_df = star.label(star.fact.drop("pickup_date"), *DIMENSIONS)
    return star.flag_airports(labelled_df, "pickup", "dropoff").drop(
        "trip_id", *DIMENSION_IDS
    )


def make_requests_df(spark, *months: tuple[str, str]):
    rows = [
        {"run_id": run_id, "requested_at": NOON, "conf": {"year": year, "month": month}}
        for run_id, (year, month) in enumerate(months)
    ]
    return make_df(spark, "run_requests", rows)


def test_omitted_parameters_use_defaults():
    assert Month.requested(None, None) == JANUARY
    assert Month.requested(None, "02") == FEBRUARY


def test_month_range_crosses_year_boundary():
    assert Month("2018", "12").and_following(3) == [
        Month("2018", "12"),
        JANUARY,
        FEBRUARY,
    ]


@pytest.mark.parametrize(
    ("year", "month"),
    [
        ("", "01"),
        ("2019", ""),
        ("19", "01"),
        ("2019", "1"),
        ("2019", "13"),
        ("2019\n", "01"),
    ],
)
def test_invalid_parameters_are_rejected_before_any_write(lake, year, month):
    with pytest.raises(ValueError, match="empty|expected"):
        runs.run_month(lake, year, month)
    assert not Path(lake.root).exists()


def test_sequential_and_reverse_order_loads_match_single_batch(spark, sample):
    bronze_df = read_table(spark, sample, "bronze_trips")
    batch_lake, sequential_lake, reverse_lake = (
        Lakehouse.scratch(spark) for _ in range(3)
    )
    runs.refresh_months(batch_lake, [JANUARY, FEBRUARY], bronze_df)
    for month in ("01", "02"):
        runs.run_month(sequential_lake, "2019", month, bronze_df)
    for month in (FEBRUARY, JANUARY):
        runs.refresh_months(reverse_lake, [month], bronze_df)

    expected = read_trips_without_ids(batch_lake).toArrow()
    assert expected.num_rows
    assert_same_rows(read_trips_without_ids(sequential_lake), expected)
    assert_same_rows(read_trips_without_ids(reverse_lake), expected)


def test_failed_step_aborts_run_and_retries_are_idempotent(spark, lake):
    bronze_df = make_df(spark, "bronze_trips", [make_bronze_trip()] * 2)
    with stopping_at("silver_trips", lambda df: df.limit(1)):
        runs.run_month(lake, "2019", "01", bronze_df)
    assert not Path(lake.root, "gold").exists()

    assert runs.run_month(lake, "2019", "01", bronze_df).gold.trips == 2
    fact_before = lake.registered_star().fact.toArrow()
    assert runs.run_month(lake, "2019", "01", bronze_df).gold.trips == 0
    assert_same_rows(lake.registered_star().fact, fact_before)
    assert spark.table(lake.sql_name("silver_trips")).count() == 2


def test_run_request_drops_dates_no_longer_in_bronze(spark, lake):
    requests_df = make_requests_df(
        spark, ("2019", "01"), ("2019", "June"), ("2019", "01")
    )
    for pickup in (datetime(2019, 1, 31), NOON):
        runs.process_run_requests(
            lake,
            requests_df,
            make_df(spark, "bronze_trips", [make_bronze_trip(pickup)] * 2),
        )
        assert values(lake.registered_star().fact, "pickup_date") == [pickup.date()] * 2
        assert values(lake.refused_requests.read(), "run_id", "status") == [
            (1, "malformed")
        ]


def test_rejected_requests_load_nothing(spark, lake):
    bronze_df = make_df(spark, "bronze_trips", [make_bronze_trip()] * 2)
    assert (
        runs.process_run_requests(
            lake, make_requests_df(spark, ("", "01")), bronze_df
        ).gold.trips
        == 0
    )
    assert lake.silver_trips.read().collect() == []


def test_cli_runs_lakehouse_end_to_end(lake, tmp_path, capsys):
    def run_cli(*args: object) -> str:
        cli.main([*map(str, args), "--root", lake.root, "--database", lake.database])
        return capsys.readouterr().out

    def write_parquet(path: Path, table) -> None:
        path.parent.mkdir(parents=True)
        pq.write_table(table, path)

    def make_meter_table(pickup: datetime):
        table = make_arrow_table("bronze_trips", [make_bronze_trip(pickup)] * 2)
        return table.select(schemas.METER_RECORD.names)

    write_parquet(tmp_path / "drop/fleet_2019-01.parquet", make_meter_table(NOON))
    write_parquet(
        tmp_path / "archive/2019/02/fleet.parquet", make_meter_table(IN_FEBRUARY)
    )
    write_parquet(
        tmp_path / "updates/a.parquet",
        make_arrow_table("fact_updates", [make_fact_update(1, 99)]),
    )

    assert "'landed': 1" in run_cli("land", tmp_path / "drop")
    assert "kept=2" in run_cli("silver", "--year", "2019", "--month", "01")
    assert "last_trip_id=2" in run_cli("gold", "--gapless-ids")
    assert "trips=2" in run_cli(
        "run-month", "--month", "02", "--bronze-folders", tmp_path / "archive"
    )
    assert "trips=2" in run_cli("refresh-month", "--month", "01")
    with pytest.raises(SystemExit, match="nothing for 2019/02"):
        run_cli("refresh-month", "--month", "02")
    assert "no faults" in run_cli("check")
    assert "'inserted': 1" in run_cli("upsert", tmp_path / "updates", "--keep-history")
    with pytest.raises(
        SystemExit, match="date_id: 1 orphan_refs\npickup_date: 1 different"
    ):
        run_cli("check")
    assert "no faults" in run_cli("check", "--since", "2019-02-01")
    assert "'fact_trips': 1" in run_cli("compact")
    assert "'removed': 2" in run_cli("repair")
    assert "2019-02-01" in run_cli("query", "silver_months")
    assert "['2019-01-01', '2019-02-01']" in run_cli("summarize")
    assert "'landed_files', 'silver_trips', 'fact_trips'" in run_cli("register")
    assert "{'fare_bound': 1}" in run_cli(
        "quarantine", "--settle", "--months", 2, "--allow-empty"
    )

    run_cli("stream", "upsert", tmp_path / "updates")
    assert 99 in values(lake.fact_trips.read(), "trip_id")

    run_cli("query", "peak_hours", "--output", tmp_path / "report")
    report_df = lake.spark.read.parquet(str(tmp_path / "report"))
    assert values(report_df, "pickup_hour", "trips") == [(9, 1), (12, 1)]


def test_cli_settles_refiles_withdraws_and_restores(spark, lake):
    def run_cli(*args: str) -> list[int]:
        month_args = ["--year", "2019", "--month", "01"]
        cli.main([*args, *month_args, "--root", lake.root, "--database", lake.database])
        return values(spark.table(lake.sql_name("silver_trips")), "dropoff_location_id")

    january_trips = [make_bronze_trip(DOLocationID=zone) for zone in (1, 2, 3)]
    refund = january_trips[0] | {"total_amount": -13.3, "partition_1": "02"}
    misfiled = make_bronze_trip(DOLocationID=4, partition_1="02")
    lake.bronze_trips.replace(
        make_df(spark, "bronze_trips", [*january_trips, refund, misfiled])
    )
    lake.register(lake.bronze_trips)
    source_args = ["--bronze-table", lake.sql_name("bronze_trips")]

    assert run_cli("silver", *source_args, "--settle") == [2, 3]
    assert run_cli("silver", *source_args, "--settle", "--refile") == [2, 3, 4]
    assert run_cli("withdraw") == []
    assert run_cli("restore") == [2, 3, 4]


def test_cli_rejects_malformed_month(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run-month", "--root", str(tmp_path), "--month", "1"])
    assert "expected YYYY and 01 to 12" in capsys.readouterr().err
