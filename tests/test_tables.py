"""Tests for table storage, catalog registration and the shared folder."""

from __future__ import annotations

import shutil
from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from farehouse import Lakehouse
from farehouse.session import default_setting, run_concurrently, get_shared_folder
from farehouse.sources import merge
from tests.building import make_bronze_trip, data_files, fact_trip, make_df, values
from tests.faults import stopping_while_publishing

MONDAY = date(2019, 1, 14)
TUESDAY = date(2019, 1, 15)
WEDNESDAY = date(2019, 1, 16)


def trips(spark, dates_by_trip_id: dict[int, date]):
    return make_df(
        spark,
        "fact_trips",
        [fact_trip(trip_id, day) for trip_id, day in dates_by_trip_id.items()],
    )


def read_stored_rows(table) -> dict[int, date]:
    rows = values(table.read(), "trip_id", "pickup_date")
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_missing_table_reads_as_empty_but_corrupt_table_raises(lake):
    table = lake.dimensions["dim_time"]
    assert table.read().schema == table.schema
    assert table.read().collect() == []

    Path(table.path).mkdir(parents=True)
    Path(table.path, "part-0.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        table.read().collect()


def test_append_rejects_schema_mismatch(spark, lake):
    df = trips(spark, {1: MONDAY})
    with pytest.raises(TypeError, match="fact_trips holds"):
        lake.fact_trips.append(df.withColumn("trip_id", df.trip_id.cast("string")))


def test_replace_overwrites_only_incoming_and_listed_partitions(spark, lake):
    table = lake.fact_trips
    table.replace(trips(spark, {1: MONDAY, 2: TUESDAY, 3: WEDNESDAY}))
    monday_files = data_files(f"{table.path}/pickup_date={MONDAY}")

    table.replace(trips(spark, {4: TUESDAY}), [str(WEDNESDAY), "2019-02-31"])

    assert read_stored_rows(table) == {1: MONDAY, 4: TUESDAY}
    assert monday_files <= data_files(table.path)


def test_replace_clears_partition_with_special_characters(spark, lake):
    rows = [make_bronze_trip(partition_1=name) for name in ("01", "1", "a=b%20:*")]
    lake.bronze_trips.replace(make_df(spark, "bronze_trips", rows))
    lake.bronze_trips.replace(
        make_df(spark, "bronze_trips", []), ["2019/a=b%20:*", "2019/1"]
    )
    assert values(lake.bronze_trips.read(), "partition_1") == ["01"]


def test_next_write_recovers_rewrite_interrupted_after_removing_old_rows(spark, lake):
    table = lake.fact_trips
    table.replace(trips(spark, {1: TUESDAY, 2: TUESDAY, 3: WEDNESDAY}))

    with stopping_while_publishing("fact_trips"):
        merge.upsert(table, trips(spark, {2: MONDAY, 3: TUESDAY}))
    assert 1 not in values(table.read(), "trip_id")

    table.append(trips(spark, {4: MONDAY}))
    assert read_stored_rows(table) == {1: TUESDAY, 2: MONDAY, 3: TUESDAY, 4: MONDAY}


def test_copied_lakehouse_recovers_interrupted_write_independently(
    spark, lake, tmp_path
):
    with stopping_while_publishing("fact_trips"):
        lake.fact_trips.append(trips(spark, {1: MONDAY, 2: TUESDAY}))
    lake_copy = Lakehouse(spark, shutil.copytree(lake.root, tmp_path / "copy"))
    for table in (lake_copy.fact_trips, lake.fact_trips):
        table.recover()
        assert read_stored_rows(table) == {1: MONDAY, 2: TUESDAY}


def test_rewrite_removes_staging_folder_and_archives_old_files(spark, lake):
    table = lake.fact_trips
    table.replace(trips(spark, {1: MONDAY}))
    (old_file,) = data_files(table.path)
    table.replace(table.read())
    assert not Path(
        table.writes.folder, table.writes.last().details["staged"]
    ).parent.exists()
    assert [path.name for path in data_files(f"{table.folder}/_retired")] == [
        old_file.name
    ]
    assert read_stored_rows(table) == {1: MONDAY}


def test_insert_only_upsert_does_not_rewrite_files(spark, lake):
    table = lake.fact_trips
    table.replace(trips(spark, {1: MONDAY}))
    files_before = data_files(table.path)
    assert merge.upsert(table, trips(spark, {2: MONDAY})).collect() == [(2, False)]
    assert read_stored_rows(table) == {1: MONDAY, 2: MONDAY}
    assert files_before < data_files(table.path)


def test_compaction_merges_small_files_and_preserves_rows(spark, lake):
    table = lake.fact_trips
    table.append(trips(spark, {1: MONDAY, 2: TUESDAY}))
    table.append(trips(spark, {3: MONDAY}))

    assert merge.compact(table) == {str(MONDAY)}

    assert len(data_files(table.path)) == 2
    assert read_stored_rows(table) == {1: MONDAY, 2: TUESDAY, 3: MONDAY}
    assert merge.compact(table) == set()


def test_compaction_skips_large_files(spark, lake):
    table = lake.fact_trips
    table.append(trips(spark, dict.fromkeys(range(2000), MONDAY)))
    (large_file,) = data_files(table.path)
    for trip_id in (2000, 2001):
        table.append(trips(spark, {trip_id: MONDAY}))

    merge.compact(table, small_bytes=large_file.stat().st_size)

    assert len(data_files(table.path) - {large_file}) == 1
    assert large_file.exists()
    assert sorted(read_stored_rows(table)) == list(range(2002))


def test_upsert_within_one_date_prunes_other_partitions(spark, lake):
    table = lake.fact_trips
    table.replace(trips(spark, {1: MONDAY, 2: TUESDAY, 3: MONDAY}))
    for path in data_files(table.folder_of(str(TUESDAY))):
        path.write_text("made up for the test: unreadable")
    changes_df = merge.upsert(table, trips(spark, {1: MONDAY, 3: MONDAY, 4: MONDAY}))
    assert sorted(changes_df.collect()) == [(1, True), (3, True), (4, False)]


def test_register_syncs_externally_written_partitions_only_with_discover(spark, lake):
    table = lake.fact_trips
    table_name = lake.sql_name("fact_trips")
    table.append(trips(spark, {1: MONDAY}))
    lake.register(table)
    trips(spark, {2: TUESDAY}).write.partitionBy("pickup_date").parquet(
        table.path, "append"
    )
    table.replace(trips(spark, {3: WEDNESDAY}), [str(MONDAY)])
    table.append(make_df(spark, "fact_trips", [fact_trip(4, pickup_date=None)]))

    lake.register(table)
    assert values(spark.table(table_name), "trip_id") == [3, 4]
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 2
    lake.register(table, discover=True)
    assert values(spark.table(table_name), "trip_id") == [2, 3, 4]


def test_new_partitions_are_visible_in_sql_after_reregistering(spark, lake):
    count_sql = f"SELECT count(*) FROM {lake.sql_name('fact_trips')}"
    lake.register(lake.fact_trips)
    lake.fact_trips.append(trips(spark, {1: MONDAY, 2: TUESDAY}))
    assert spark.sql(count_sql).first()[0] == 0
    for _ in range(2):
        lake.register(lake.fact_trips)
        assert spark.sql(count_sql).first()[0] == 2


def test_register_rejects_name_used_by_another_table(spark, lake, tmp_path):
    lake.register(lake.fact_trips)
    other_lake = Lakehouse(spark, str(tmp_path / "other"), lake.database)
    with pytest.raises(ValueError, match="already stands for"):
        other_lake.register(other_lake.fact_trips)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_setting_is_unset_on_exit_and_respects_session_config(spark, setting):
    key = "spark.sql.files.maxRecordsPerFile"
    with default_setting(spark, key, "5"):
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
    setting(key, 7)
    with default_setting(spark, key, "5"):
        assert spark.conf.get(key) == "7"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_default_setting_persists_until_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with default_setting(spark, key, "5"):
            stack.enter_context(default_setting(spark, key, "5"))
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_journal_finds_latest_entry_after_each_append(lake):
    journal = lake.fact_trips.journal("loads")
    assert journal.last() is None
    for entry_number in range(1, 19):
        entry = journal.begin(batch=entry_number)
        assert (entry.number, journal.unfinished()) == (entry_number, entry)
        journal.finish(entry)
        assert journal.unfinished() is None
