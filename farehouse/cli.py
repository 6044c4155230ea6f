"""Command-line interface with one subcommand per scheduled or manually run job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame

from farehouse import schemas
from farehouse.months import Month, in_month_range, in_month_partitions, distinct_months
from farehouse.operators import rides
from farehouse.operators.cleaning import PARTITION_COLUMNS, rename_columns
from farehouse.operators.facts import filter_trips_after
from farehouse.plans import (
    corrections,
    gold,
    history,
    landing,
    runs,
    silver,
    summaries,
    withdrawals,
)
from farehouse.quality.star import summarize_violations
from farehouse.queries import discover_queries
from farehouse.session import build_session
from farehouse.sources.drops import read_month_folders
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.merge import compact
from farehouse.sources.tables import read_parquet, stream_parquet
from farehouse.streaming.jobs import STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in `argv`. Exits on invalid arguments before starting Spark."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if "year" in arguments:
        try:
            start_month = Month.requested(arguments.year, arguments.month)
            arguments.period = start_month.and_following(arguments.months)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    lake = Lakehouse(
        build_session(arguments.master), arguments.root, arguments.database
    )
    if (report := arguments.job(lake, arguments)) is not None:
        print(report)


def _land(lake: Lakehouse, arguments: Namespace) -> object:
    """Land a folder of downloaded Parquet files in bronze."""
    downloads = landing.land_folder(lake, arguments.folder)
    lake.register(lake.downloads, lake.landed_files)
    return _count_by(downloads, "status")


def _ingest(lake: Lakehouse, arguments: Namespace) -> object:
    """Ingest a folder of downloaded Parquet files through bronze and silver into gold."""
    return runs.ingest_folder(lake, arguments.folder)


def _run_month(lake: Lakehouse, arguments: Namespace) -> object:
    """Overwrite one month in silver and append new dates from silver to gold."""
    with _read_bronze(lake, arguments) as bronze:
        return runs.run_month(lake, arguments.year, arguments.month, bronze)


def _refresh_month(lake: Lakehouse, arguments: Namespace) -> object:
    """Overwrite late-arriving or corrected months in silver and gold."""
    with _read_bronze(lake, arguments) as bronze:
        return runs.refresh_months(lake, arguments.period, bronze)


def _silver(lake: Lakehouse, arguments: Namespace) -> object:
    """Overwrite the given months in silver."""
    with _read_bronze(lake, arguments) as bronze:
        return runs.load_silver(lake, arguments.period, bronze)


def _quarantine(lake: Lakehouse, arguments: Namespace) -> object:
    """Quarantine records rejected from silver in the given months, with the rejection reason."""
    with _read_bronze(lake, arguments) as bronze:
        table = silver.quarantine(lake, bronze)
    lake.register(table)
    return _count_by(table.read(), "reason")


def _gold(lake: Lakehouse, arguments: Namespace) -> object:
    """Append new dates from silver to gold, or resume an interrupted load."""
    loaded = gold.load_new_dates(
        lake, lake.silver_trips.read_for_update(), arguments.gapless_ids
    )
    lake.register(*lake.gold_tables)
    return loaded


def _upsert(lake: Lakehouse, arguments: Namespace) -> object:
    """Upsert a Parquet folder of corrected and new trips into the fact table."""
    updates = read_parquet(lake.spark, arguments.folder, schemas.FACT_UPDATES)
    if arguments.keep_history:
        history.record_history(lake, updates)
        lake.register(history.get_history_table(lake))
    changes = corrections.apply_updates(lake, updates)
    lake.register(lake.fact_trips)
    return _count_by(changes, "action")


def _withdraw(lake: Lakehouse, arguments: Namespace) -> None:
    """Remove an incorrectly loaded month from silver and gold, and archive its rows."""
    withdrawals.withdraw(lake, *arguments.period)


def _restore(lake: Lakehouse, arguments: Namespace) -> None:
    """Restore a withdrawn month with its original trip IDs."""
    withdrawals.restore(lake, *arguments.period)


def _check(lake: Lakehouse, arguments: Namespace) -> object:
    """Fail unless the star schema is valid and reconciles with silver for every date in silver."""
    star = lake.star()
    trips = lake.silver_trips.read()
    if arguments.since:
        star = star.between(arguments.since, date.max)
        trips = filter_trips_after(trips, arguments.since - timedelta(days=1))
    if violations := summarize_violations(star, trips):
        raise SystemExit("\n".join(violations))
    return "no faults"


def _repair(lake: Lakehouse, _: Namespace) -> object:
    """Deduplicate trips that were loaded twice and assign each dimension member a single ID."""
    removed = corrections.remove_duplicates(lake)
    corrections.repair_keys(lake)
    lake.register(*lake.gold_tables)
    return {"removed": removed.count()}


def _compact(lake: Lakehouse, _: Namespace) -> object:
    """Compact the small files created by appends to the gold tables."""
    tables = [*lake.gold_tables, lake.applied_updates]
    rewrite_counts = {table.name: len(compact(table)) for table in tables}
    lake.register(*lake.gold_tables)
    return rewrite_counts


def _summarize(lake: Lakehouse, _: Namespace) -> object:
    """Refresh the daily zone summary from the fact table."""
    refreshed = summaries.refresh(lake)
    lake.register(summaries.get_daily_zone_summary_table(lake))
    return sorted(refreshed)


def _register(lake: Lakehouse, _: Namespace) -> object:
    """Register the bronze, silver and gold tables and their current partitions in the catalog."""
    tables = [
        table for table in (*lake.landing_tables, *lake.layer_tables) if table.exists()
    ]
    lake.register(*tables, discover=True)
    return [table.name for table in tables]


def _stream(lake: Lakehouse, arguments: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    schema, start_query = STREAMS[arguments.name]
    stream_df = stream_parquet(lake.spark, arguments.folder, schema)
    start_query(lake, stream_df, arguments.every).awaitTermination()


def _query(lake: Lakehouse, arguments: Namespace) -> None:
    """Run a named read-only query on a lakehouse or snapshot."""
    result = discover_queries()[arguments.name](lake.spark, lake.root)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(column).count().collect()))


@contextmanager
def _read_bronze(lake: Lakehouse, arguments: Namespace) -> Iterator[DataFrame]:
    """Yield bronze records for the given months. `--settle` and `--refile` scan all partitions."""
    partitions = None if arguments.settle or arguments.refile else arguments.period
    partition_filter = in_month_partitions(arguments.period, *PARTITION_COLUMNS)
    with ExitStack() as stack:
        if arguments.bronze_table:
            bronze = lake.spark.table(arguments.bronze_table)
        elif arguments.bronze_folders:
            months = partitions and [
                (partition.year, partition.month) for partition in partitions
            ]
            bronze = read_month_folders(lake.spark, arguments.bronze_folders, months)
        else:
            bronze = stack.enter_context(landing.landed_trips(lake, partitions))
        missing = set(arguments.period) - set(
            distinct_months(bronze.where(partition_filter), *PARTITION_COLUMNS)
        )
        if missing and not arguments.allow_empty:
            names = ", ".join(month.partition for month in sorted(missing))
            raise SystemExit(
                f"bronze has nothing for {names}; --allow-empty loads that as empty"
            )
        if partitions is None:
            pickup_filter = in_month_range(arguments.period, "pickup_datetime")
            bronze = rename_columns(bronze).where(partition_filter | pickup_filter)
            bronze = rides.refile(bronze) if arguments.refile else bronze
            bronze = rides.settle(bronze) if arguments.settle else bronze
        yield bronze.where(partition_filter)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("farehouse", description="A lakehouse for cab trips.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--root", required=True, help="the lakehouse's folder")
        subparser.add_argument(
            "--database", default="farehouse", help="its name in the catalog"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_monthly_command(name: str, job: Callable) -> ArgumentParser:
        subparser = add_command(name, job)
        subparser.add_argument("--year", help="four digits")
        subparser.add_argument("--month", help="01 to 12")
        subparser.add_argument(
            "--settle", action="store_true", help="net out resends and refunds"
        )
        subparser.add_argument(
            "--refile", action="store_true", help="fetch misfiled records"
        )
        subparser.add_argument(
            "--allow-empty", action="store_true", help="accept absent months"
        )
        source = subparser.add_mutually_exclusive_group()
        source.add_argument(
            "--bronze-table", help="read this catalog table, not the landed files"
        )
        source.add_argument(
            "--bronze-folders", help="read Parquet from YYYY/MM/ under this folder"
        )
        return subparser

    for name, job in (("land", _land), ("ingest", _ingest)):
        add_command(name, job).add_argument("folder")

    subparser = add_command("upsert", _upsert)
    subparser.add_argument("folder")
    subparser.add_argument(
        "--keep-history", action="store_true", help="record every version"
    )

    for name, job in (("withdraw", _withdraw), ("restore", _restore)):
        subparser = add_command(name, job)
        subparser.add_argument("--year", required=True, help="four digits")
        subparser.add_argument("--month", required=True, help="01 to 12")
        subparser.set_defaults(months=1)

    add_monthly_command("run-month", _run_month).set_defaults(months=1)
    multi_month_jobs = (
        ("silver", _silver),
        ("refresh-month", _refresh_month),
        ("quarantine", _quarantine),
    )
    for name, job in multi_month_jobs:
        subparser = add_monthly_command(name, job)
        subparser.add_argument(
            "--months", type=int, default=1, help="how many, from that month on"
        )

    add_command("gold", _gold).add_argument("--gapless-ids", action="store_true")
    add_command("check", _check).add_argument(
        "--since", type=date.fromisoformat, help="YYYY-MM-DD"
    )
    add_command("repair", _repair)
    add_command("compact", _compact)
    add_command("summarize", _summarize)
    add_command("register", _register)

    subparser = add_command("stream", _stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument("folder")
    subparser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )

    subparser = add_command("query", _query)
    subparser.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    subparser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    return parser
