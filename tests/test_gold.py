"""Tests for gold loads: stable surrogate keys, late-arriving data, restarts and corrections."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farehouse import Lakehouse, schemas
from farehouse.operators.dimensions import (
    DIMENSIONS,
    PAYMENT_TYPE,
    merge_dimension_members,
)
from farehouse.operators.facts import DIMENSION_IDS
from farehouse.plans import corrections, gold, queries, queries_sql, summaries
from farehouse.quality.star import check_referential_integrity, reconcile_trips
from farehouse.sources.snapshot import read_star
from tests.building import (
    NOON,
    data_files,
    fact_trip,
    make_fact_update,
    make_df,
    make_silver_trip,
    make_simple_star,
    values,
    write_snapshot,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import losing_every_task_once, stopping_at

EARLY = datetime(2019, 1, 3, 8)
LATE = datetime(2019, 2, 7, 20)
LAST = datetime(2019, 2, 9, 20)


def silver(lake, *trips: dict):
    return make_df(lake.spark, "silver_trips", trips)


def assert_star_matches_trips(lake, *trips: dict) -> None:
    """Assert the fact matches `trips`, with unique ids and no orphan keys or duplicate members."""
    star = lake.star()
    assert set(values(reconcile_trips(silver(lake, *trips), star.fact), "status")) == {
        "equal"
    }
    assert len(set(values(star.fact, "trip_id"))) == len(trips)
    assert not any(any(row[1:]) for row in check_referential_integrity(star).collect())


def read_dimension_rows(lake) -> set[tuple]:
    return {
        row for dim in DIMENSIONS for row in lake.dimensions[dim.table].read().collect()
    }


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("load", "statement"),
    [
        pytest.param(
            queries.gold_first_load, queries_sql.FIRST_LOAD_WITHOUT_IDS, id="first"
        ),
        pytest.param(
            queries.gold_incremental_load,
            queries_sql.INCREMENTAL_LOAD_WITHOUT_IDS,
            id="later",
        ),
    ],
)
def test_loaded_rows_match_silver_source_values(
    spark, request, tables, load, statement
):
    snapshot = request.getfixturevalue(tables)
    loaded = load(spark, snapshot).toArrow()
    assert_matches_sql(
        loaded.drop_columns(["trip_id", *DIMENSION_IDS]), statement, snapshot
    )

    loaded_pdf = loaded.to_pandas()
    last_trip_id = gold.Watermark.of(read_star(spark, snapshot).fact).last_trip_id
    assert loaded_pdf.trip_id.is_unique
    assert loaded_pdf.trip_id.min() > (
        0 if load is queries.gold_first_load else last_trip_id
    )
    for dimension in DIMENSIONS:
        assert loaded_pdf.groupby(dimension.member)[dimension.id].nunique().max() == 1


def test_incremental_loads_preserve_existing_ids_and_rows(lake, either_size):
    initial_trips = [make_silver_trip(EARLY), make_silver_trip(EARLY)]
    new_trips = [
        make_silver_trip(LATE, rate_code="jfk"),
        make_silver_trip(LATE, payment_type="no_charge"),
    ]
    gold.load_new_dates(lake, silver(lake, *initial_trips))
    members_before = read_dimension_rows(lake)
    files_before = data_files(lake.fact_trips.path)

    assert (
        gold.load_new_dates(lake, silver(lake, *initial_trips, *new_trips)).trips == 2
    )
    assert (
        gold.load_new_dates(lake, silver(lake, *initial_trips, *new_trips)).trips == 0
    )

    assert_star_matches_trips(lake, *initial_trips, *new_trips)
    assert members_before < read_dimension_rows(lake)
    assert files_before < data_files(lake.fact_trips.path)


def test_airport_flags_are_set_but_never_cleared(lake):
    loads = [
        (make_silver_trip(EARLY, airport_fee=None), {1: False, 2: False}),
        (
            make_silver_trip(LATE, dropoff_location_id=3, airport_fee=1.25),
            {1: True, 2: False, 3: True},
        ),
        (make_silver_trip(LAST), {1: True, 2: False, 3: True}),
    ]
    for trip, expected_flags in loads:
        gold.load_new_dates(lake, silver(lake, trip))
        location_df = lake.dimensions["dim_location"].read()
        assert values(location_df, "location_id", "is_airport") == list(
            expected_flags.items()
        )


def test_late_arriving_dates_require_reload_and_ids_are_not_reused(lake):
    late_arrival = make_silver_trip(EARLY)
    latest_trip = make_silver_trip(LATE)
    last_trip_ids = [gold.load_new_dates(lake, silver(lake, latest_trip)).last_trip_id]
    assert gold.load_new_dates(lake, silver(lake, late_arrival)).trips == 0

    last_trip_ids.append(
        gold.reload_dates(lake, silver(lake, late_arrival)).last_trip_id
    )
    assert_star_matches_trips(lake, late_arrival, latest_trip)

    gold.reload_dates(lake, silver(lake), also=[str(EARLY.date())])
    last_trip_ids.append(
        gold.load_new_dates(lake, silver(lake, make_silver_trip(LAST))).last_trip_id
    )
    assert_star_matches_trips(lake, latest_trip, make_silver_trip(LAST))
    assert last_trip_ids == sorted(set(last_trip_ids))


@pytest.mark.parametrize("gapless_ids", [False, True])
def test_rerun_of_partially_loaded_date_appends_only_missing_rows(lake, gapless_ids):
    trips = [
        make_silver_trip(EARLY),
        make_silver_trip(LATE),
        *[make_silver_trip(LAST, extra=None)] * 3,
    ]
    gold.load_new_dates(lake, silver(lake, trips[0]))
    with stopping_at(
        "fact_trips", lambda df: df.where(F.col("extra").isNull()).limit(2)
    ):
        gold.load_new_dates(lake, silver(lake, *trips), gapless_ids)
    written_rows = set(lake.fact_trips.read().collect())
    assert len(written_rows) == 3

    assert gold.load_new_dates(lake, silver(lake, *trips), gapless_ids).trips == 2

    assert_star_matches_trips(lake, *trips)
    assert written_rows < set(lake.fact_trips.read().collect())


def test_corrections_are_rejected_until_interrupted_load_completes(spark, lake):
    trips = [make_silver_trip()] * 2
    updates_df = make_df(spark, "fact_updates", [make_fact_update(1, 1)])
    with stopping_at("fact_trips", lambda df: df.limit(1)):
        gold.load_new_dates(lake, silver(lake, *trips))
    with pytest.raises(RuntimeError, match="run it again"):
        corrections.apply_updates(lake, updates_df)
    with pytest.raises(RuntimeError, match="run it again"):
        corrections.remove_duplicates(lake)

    gold.load_new_dates(lake, silver(lake, *trips))
    assert corrections.remove_duplicates(lake).count() == 1


def test_load_interrupted_during_dimension_writes_can_be_rerun(lake):
    trips = [make_silver_trip(EARLY), make_silver_trip(LATE)]
    with stopping_at("dim_date", lambda df: df.where("month = 2")):
        gold.load_new_dates(lake, silver(lake, *trips))
    assert not lake.fact_trips.exists()
    gold.load_new_dates(lake, silver(lake, *trips))
    assert_star_matches_trips(lake, *trips)


def test_write_task_retries_do_not_drop_or_duplicate_trips(lake):
    trips = [
        make_silver_trip(day, minutes)
        for day in (EARLY, LATE)
        for minutes in range(1, 200)
    ]
    with losing_every_task_once("fact_trips"):
        assert gold.load_new_dates(lake, silver(lake, *trips)).trips == len(trips)
    assert_star_matches_trips(lake, *trips)


def test_gapless_ids_are_deterministic_across_aqe_and_partitioning(
    spark, setting, tmp_path
):
    trips = [
        make_silver_trip(day, minutes)
        for day in (LATE, EARLY)
        for minutes in (9, 3, 3, 5)
    ]
    fact_dfs = []
    for aqe_enabled, partitions in ((True, 1), (False, 5)):
        setting("spark.sql.adaptive.enabled", aqe_enabled)
        lake = Lakehouse(spark, str(tmp_path / str(partitions)))
        gold.load_new_dates(
            lake, silver(lake, *trips).repartition(partitions), gapless_ids=True
        )
        fact_dfs.append(lake.fact_trips.read())
    assert_same_rows(*fact_dfs)
    expected = list(enumerate([3, 3, 5, 9] * 2, 1))
    assert values(fact_dfs[0], "trip_id", "trip_duration_minutes") == expected


def test_trip_with_null_label_is_loaded_with_null_foreign_key(lake):
    gold.load_new_dates(
        lake, silver(lake, make_silver_trip(), make_silver_trip(payment_type=None))
    )
    assert values(lake.fact_trips.read(), "payment_type_id") == [1, None]
    assert values(lake.dimensions["dim_payment_type"].read(), "payment_type") == [
        "credit_card"
    ]


def test_dimension_merge_backfills_missing_attribute_column(spark, lake):
    existing_df = make_df(
        spark, "dim_payment_type", [{"payment_type_id": 7, "payment_type": "no_charge"}]
    )
    trips_df = silver(lake, make_silver_trip(payment_type="voided"))
    merged_df = merge_dimension_members(
        {PAYMENT_TYPE: existing_df.drop("is_cancellation")}, trips_df
    )[PAYMENT_TYPE]
    assert values(merged_df, *PAYMENT_TYPE.columns) == [
        (7, "no_charge", True),
        (8, "voided", False),
    ]


def test_snapshot_without_gold_tables_falls_back_to_initial_load(spark, tmp_path):
    snapshot = write_snapshot(tmp_path, silver_trips=[make_silver_trip()])
    assert values(queries.dim_date_merge(spark, snapshot), "date_id", "is_new") == [
        (1, True)
    ]
    assert values(queries.dim_lookup_merge(spark, snapshot), "member_id") == [1, 1, 1]
    assert values(queries.dim_location_merge(spark, snapshot), "action") == [
        "added",
        "added",
    ]
    assert queries.gold_incremental_load(spark, snapshot).count() == 1


def test_upsert_moves_trips_between_partitions_and_preserves_other_dates(
    spark, lake, either_size
):
    days = {1: EARLY.date(), 2: LATE.date(), 3: LAST.date()}
    lake.fact_trips.replace(
        make_df(spark, "fact_trips", map(fact_trip, days, days.values()))
    )
    unaffected_files = data_files(f"{lake.fact_trips.path}/pickup_date={days[3]}")
    latest_update = make_fact_update(2, 1, LAST, day=days[2], extra=None)
    stale_updates = [
        make_fact_update(9, 1, EARLY, extra=9.0),
        make_fact_update(1, 1, LAST, extra=1.0),
    ]
    updates_df = make_df(
        spark,
        "fact_updates",
        [*stale_updates, latest_update, latest_update, make_fact_update(3, 4)],
    )
    expected_df = make_df(
        spark,
        "fact_trips",
        [latest_update, *map(fact_trip, (2, 3), (days[2], days[3]))],
    )
    expected_df = expected_df.union(make_df(spark, "fact_trips", [fact_trip(4)]))

    for expected_action in ("inserted", "updated"):
        changes_df = corrections.apply_updates(lake, updates_df)
        assert values(changes_df, "trip_id", "action") == [
            (1, "updated"),
            (4, expected_action),
        ]
        assert_same_rows(lake.fact_trips.read(), expected_df)
    assert unaffected_files <= data_files(lake.fact_trips.path)

    assert (
        corrections.apply_updates(
            lake, make_df(spark, "fact_updates", stale_updates)
        ).collect()
        == []
    )
    assert_same_rows(lake.fact_trips.read(), expected_df)


def test_in_place_repairs_restore_integrity_and_are_idempotent(
    spark, lake, odd, either_size
):
    gold.import_star(lake, read_star(spark, odd))
    original = lake.fact_trips.read().drop(*DIMENSION_IDS).toArrow()

    removed = corrections.remove_duplicates(lake).toArrow()
    corrections.repair_keys(lake)

    assert_matches_sql(removed, queries_sql.FACT_DUPLICATE_REMOVAL, odd)
    expected = original.join(
        removed.select(["trip_id"]), "trip_id", join_type="left anti"
    )
    repaired = lake.fact_trips.read().toArrow()
    assert_same_rows(repaired.drop_columns(DIMENSION_IDS), expected)
    violations_df = check_referential_integrity(lake.star()).where(
        F.col("fact_column").isin(DIMENSION_IDS)
    )
    assert not any(
        any(row) for row in violations_df.drop("fact_column", "null_refs").collect()
    )

    files_before = data_files(lake.fact_trips.path)
    assert corrections.remove_duplicates(lake).collect() == []
    corrections.repair_keys(lake)
    assert_same_rows(lake.fact_trips.read(), repaired)
    assert data_files(lake.fact_trips.path) == files_before


def test_removed_duplicate_id_is_not_reused(spark, lake):
    gold.import_star(lake, make_simple_star(spark, [fact_trip(1), fact_trip(2)]))
    corrections.remove_duplicates(lake)
    gold.load_new_dates(
        lake,
        silver(lake, make_silver_trip(NOON), make_silver_trip(LATE)),
        gapless_ids=True,
    )
    assert values(lake.fact_trips.read(), "trip_id") == [1, 3]
    assert spark.read.parquet(lake.fact_trips.path).schema == schemas.FACT_TRIPS


def test_incremental_load_appends_to_externally_written_star(spark, lake):
    existing_star = make_simple_star(spark, [fact_trip(2**33, EARLY.date())])
    for table in lake.gold_tables:
        df = existing_star.table(table.name)
        int_casts = {
            name: F.col(name).cast("int") for name in df.columns if "location" in name
        }
        df = df.withColumns(int_casts).select(*reversed(df.columns))
        df.write.partitionBy(*table.partition_by).parquet(table.path)

    result = gold.load_new_dates(
        lake, silver(lake, make_silver_trip(EARLY), make_silver_trip(LATE))
    )

    assert (result.trips, result.after_trip_id) == (1, 2**33)
    assert_star_matches_trips(lake, make_silver_trip(EARLY), make_silver_trip(LATE))


def test_summary_refresh_recomputes_only_changed_months(spark, lake):
    table = summaries.get_daily_zone_summary_table(lake)
    march = datetime(2019, 3, 1).date()
    assert summaries.refresh(lake) == set()
    trips = [fact_trip(1, EARLY.date()), fact_trip(2, LATE.date()), fact_trip(3, march)]
    lake.fact_trips.replace(make_df(spark, "fact_trips", trips))
    assert len(summaries.refresh(lake)) == 3
    assert summaries.refresh(lake) == set()

    corrections.apply_updates(
        lake, make_df(spark, "fact_updates", [make_fact_update(1, 1, day=march)])
    )
    with stopping_at(table.name):
        summaries.refresh(lake)

    assert summaries.refresh(lake) == {"2019-01-01", "2019-03-01"}
    assert values(table.read(), "pickup_date", "trips") == [
        (LATE.date(), 1),
        (march, 2),
    ]
