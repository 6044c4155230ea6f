"""Incremental updates to the silver layer from a stream of bronze records.

A new record shifts its zone's fare upper bound, which can make an earlier trip valid or turn it
into an outlier. All candidates are therefore retained, along with a small statistics table holding
the running moments, upper bound and distinct fares per batch and zone. That table shows whether a
bound has crossed any fare, so earlier trips are only reread when an outlier status changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from farehouse import schemas
from farehouse.functions.checks import first_failure
from farehouse.operators import cleaning
from farehouse.operators.cleaning import PARTITION_COLUMNS, ZONE_MONTH_KEY
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint_with_metrics
from farehouse.operators.outliers import upper_bound
from farehouse.schemas import BIGINT, BRONZE_PARTITION, DOUBLE, schema
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.tables import DataFile
from farehouse.streaming.runner import MicroBatch, start

# `squares` is the sum of squared differences from the mean.
_MOMENTS_SCHEMA = schema(
    count=BIGINT, mean=DOUBLE, squares=DOUBLE, lowest=DOUBLE, highest=DOUBLE
)
_BATCH_PARTITION_SCHEMA = schema(BRONZE_PARTITION, batch=BIGINT)
_ZONE_FARES_SCHEMA = schema(
    pickup_location_id=BIGINT,
    moments=_MOMENTS_SCHEMA,
    fare_upper_bound=DOUBLE,
    fares=ArrayType(DOUBLE),
)


def refine(
    lake: Lakehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream bronze into silver, matching a batch load of all records received so far."""
    return start(lake, "silver", bronze, _SilverBatchProcessor(lake).write, every)


class _SilverBatchProcessor:
    """Silver batch writer. Candidates and fares are partitioned by batch for idempotent replays."""

    def __init__(self, lake: Lakehouse):
        self.silver = lake.silver_trips
        self.candidates, self.fares = (
            lake.table(
                "silver",
                name,
                schema(columns, _BATCH_PARTITION_SCHEMA),
                *_BATCH_PARTITION_SCHEMA.names,
                prearranged=True,
            )
            for name, columns in (
                ("candidates", schemas.TYPED_TRIP),
                ("zone_fares", _ZONE_FARES_SCHEMA),
            )
        )

    def write(self, batch: MicroBatch) -> None:
        journal = self.silver.journal("stream")
        label = f"streamed batch {batch.number}"
        self.silver.recover()
        if batch.may_repeat and (last_entry := journal.last()):
            recent_writes = self.silver.writes.since(last_entry.details["writes"])
            if any(entry.details["label"] == label for entry in recent_writes):
                return
        journal.begin(writes=self.silver.writes.length())

        batch_id = F.lit(batch.number).cast("bigint")
        incoming_df = cleaning.candidates(cleaning.standardize(batch.rows))
        self.candidates.replace(incoming_df.withColumn("batch", batch_id))
        batch_partitions = {
            name
            for name in self.candidates.partitions()
            if name.endswith(f"/{batch.number}")
        }
        if not batch_partitions:
            return
        months = set(map(_get_partition_month, batch_partitions))
        prior_partitions = {
            name
            for name in self.fares.partitions() - batch_partitions
            if _get_partition_month(name) in months
        }
        incoming_df = self._candidates(batch_partitions)
        prior_stats_df = self.fares.read_for_update(prior_partitions)
        bounds = Lookup(
            _compute_zone_fares(incoming_df, prior_stats_df), ZONE_MONTH_KEY
        )
        self.fares.replace(bounds.rows.withColumn("batch", batch_id))

        trips_df = cleaning.silver_trips(incoming_df, bounds)
        stale_files = []
        if prior_partitions:
            revised_df, stale_files = self._revise(prior_stats_df, bounds)
            trips_df = trips_df.unionByName(revised_df)
        new_months = months - set(map(_get_partition_month, prior_partitions))
        self.silver.exchange(trips_df, new_months, stale_files, label=label)

    def _candidates(self, partitions: set[str]) -> DataFrame:
        return cleaning.with_time_attributes(self.candidates.read(partitions))

    def _revise(
        self, prior_stats_df: DataFrame, bounds: Lookup
    ) -> tuple[DataFrame, list[DataFile]]:
        """Re-evaluate earlier trips against `bounds` and return trips to write and files to remove.

        Files containing a new outlier are removed. Their remaining trips are returned along with
        the trips that have become valid.
        """
        is_valid = _is_fare_within_bound("fare_upper_bound")
        was_valid = _is_fare_within_bound("earlier_bound")
        bound_columns = ["fare_upper_bound", "earlier_bound"]
        fares_df = prior_stats_df.select(
            *ZONE_MONTH_KEY, "batch", F.explode("fares").alias("fare_amount")
        )
        _, change_metrics = checkpoint_with_metrics(
            bounds.join(fares_df, "inner", bound_columns).where(is_valid != was_valid),
            admitting=F.collect_set(F.when(is_valid, self.fares.partition_name())),
            evicting=F.collect_set(
                F.when(was_valid, F.concat_ws("/", *PARTITION_COLUMNS))
            ),
            lowest=F.min("fare_amount"),
        )
        may_be_affected = F.col("fare_amount") >= change_metrics["lowest"]

        candidates_df = self._candidates(set(change_metrics["admitting"])).where(
            may_be_affected
        )
        candidates_df = bounds.join(candidates_df, "inner", ["earlier_bound"]).where(
            ~was_valid
        )
        newly_valid_df = cleaning.silver_trips(candidates_df, bounds)

        def flag_new_outliers(trips_df: DataFrame) -> DataFrame:
            keyed_df = trips_df.withColumns(
                dict(zip(PARTITION_COLUMNS, map(F.col, self.silver.partition_by)))
            )
            return bounds.join(keyed_df, columns=bound_columns).withColumn(
                "goes", was_valid & ~is_valid
            )

        existing_df = self.silver.read_with_file_names(
            change_metrics["evicting"]
        ).where(may_be_affected)
        stale_files = self.silver.files_of(flag_new_outliers(existing_df).where("goes"))
        retained_df = flag_new_outliers(self.silver.read_files(stale_files)).where(
            ~F.col("goes")
        )
        return (
            newly_valid_df.unionByName(retained_df.select(*newly_valid_df.columns)),
            stale_files,
        )


def _get_partition_month(partition: str) -> str:
    return partition.rpartition("/")[0]


def _is_fare_within_bound(bound_column: str) -> Column:
    return (F.col("fare_amount") <= F.col(bound_column)).eqNullSafe(True)


def _compute_zone_fares(incoming_df: DataFrame, prior_stats_df: DataFrame) -> DataFrame:
    """Compute a `_ZONE_FARES_SCHEMA` row plus `earlier_bound` per zone and month in the batch."""
    fare = F.col("fare_amount")
    other_rules = cleaning.plausibility_rules()
    del other_rules["fare_bound"]
    moments = (
        F.count(fare),
        F.avg(fare),
        F.var_pop(fare) * F.count(fare),
        F.min(fare),
        F.max(fare),
    )
    batch_stats_df = incoming_df.groupBy(*ZONE_MONTH_KEY).agg(
        F.struct(*moments).cast(_MOMENTS_SCHEMA).alias("added"),
        F.collect_set(F.when(first_failure(other_rules).isNull(), fare)).alias("fares"),
    )
    running_stats_df = prior_stats_df.groupBy(*ZONE_MONTH_KEY).agg(
        F.max_by("moments", "batch").alias("so_far"),
        F.max_by("fare_upper_bound", "batch").alias("earlier_bound"),
    )
    merged_df = batch_stats_df.join(running_stats_df, ZONE_MONTH_KEY, "left")
    merged_df = merged_df.withColumn(
        "moments", _merge_moments(F.col("so_far"), F.col("added"))
    )
    return merged_df.withColumn(
        "fare_upper_bound", _compute_fare_upper_bound(F.col("moments"))
    ).drop("so_far", "added")


def _merge_moments(a: Column, b: Column) -> Column:
    """Merge the moments of two sets of fares using Chan et al.'s parallel variance algorithm."""
    count = a["count"] + b["count"]
    delta = b["mean"] - a["mean"]
    merged = F.struct(
        count,
        a["mean"] + delta * b["count"] / count,
        a["squares"] + b["squares"] + delta * delta * a["count"] * b["count"] / count,
        F.least(a["lowest"], b["lowest"]),
        F.greatest(a["highest"], b["highest"]),
    )
    return (
        F.when(a["mean"].isNull(), b)
        .when(b["mean"].isNull(), a)
        .otherwise(merged.cast(_MOMENTS_SCHEMA))
    )


def _compute_fare_upper_bound(moments: Column) -> Column:
    """Compute the fare upper bound consistently with the batch load.

    The bound is null for fewer than two fares, and the fare itself if all fares are equal.
    """
    stddev = F.sqrt(moments["squares"] / (moments["count"] - 1))
    return (
        F.when(moments["count"] < 2, None)
        .when(moments["lowest"] == moments["highest"], moments["lowest"])
        .otherwise(upper_bound(moments["mean"], stddev))
    )
