"""Anomaly scoring for trips that pass validation but are outliers for their route, time or rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import is_weekend
from farehouse.operators.dimensions import RATE_CODE, ROUTE, TIME
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint
from farehouse.operators.star import Star

# Peer groups with fewer trips than this fall back to a coarser group.
MIN_PEER_TRIPS = 8

# Trips scoring at or above this threshold are flagged as anomalies.
ALERT_THRESHOLD = 6.0

# Log values are quantized to steps of 1/100 to bound the cardinality within each peer group.
STEPS_PER_LOG_UNIT = 100

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class AnomalyFeature:
    """A log-scale `value` compared within the peer group defined by the `context` columns.

    Coarser groups drop trailing columns one at a time, as in a rollup, up to the citywide level.
    `least_spread` is a floor on the spread, so low-variance groups do not inflate z-scores.
    """

    value: Column
    context: list[Column | str]
    least_spread: float

    def context_keys(self, name: str) -> list[Column]:
        """Return a hash key for each rollup level, from finest to coarsest."""
        prefix_lengths = range(len(self.context), -1, -1)
        return [
            F.xxhash64(F.lit(f"{name} {length}"), *self.context[:length])
            for length in prefix_lengths
        ]


def _anomaly_features() -> dict[str, AnomalyFeature]:
    def safe_log1p(amount: Column | str) -> Column:
        return F.log1p(F.greatest(amount, F.lit(0.0)))

    log_miles = safe_log1p("trip_distance")
    log_fare = safe_log1p("fare_amount")
    log_charges = safe_log1p(
        F.col("total_amount") - F.col("fare_amount") - F.col("tip_amount")
    )
    is_same_zone = F.col("pickup_location_id") == F.col("dropoff_location_id")
    time_keys = [is_weekend("pickup_date"), F.floor(F.col("pickup_hour") / 2)]
    return {
        "distance": AnomalyFeature(log_miles, [is_same_zone, *ROUTE], 0.2),
        "duration": AnomalyFeature(
            safe_log1p("trip_duration_minutes") - log_miles,
            [F.floor(log_miles * 3), *time_keys],
            0.15,
        ),
        "fare": AnomalyFeature(
            log_fare - log_miles,
            ["rate_code", F.floor(log_miles * 2), F.floor(log_miles * 8)],
            0.1,
        ),
        "charges": AnomalyFeature(
            log_charges, ["rate_code", F.floor(log_miles), F.year("pickup_date")], 0.5
        ),
        "tip": AnomalyFeature(
            safe_log1p(F.col("fare_amount") + F.col("tip_amount")) - log_fare,
            ["rate_code"],
            0.15,
        ),
    }


def _fit_baselines(trips: DataFrame, features: dict[str, AnomalyFeature]) -> Lookup:
    """Compute each peer group's median and robust spread at the finest level with enough trips.

    Trips are scanned once; coarser levels are rolled up from the finest-level counts.
    """
    observations = [
        F.struct(
            F.array(*feature.context_keys(name)).alias("contexts"),
            F.floor(feature.value * STEPS_PER_LOG_UNIT + 0.5).alias("step"),
        )
        for name, feature in features.items()
    ]
    counts = (
        trips.select(F.inline(F.array(*observations)))
        .groupBy("contexts", "step")
        .count()
    )
    counts = checkpoint(counts).select(
        "*", F.posexplode("contexts").alias("width", "wider")
    )
    quartiles = F.percentile(
        F.col("step") / STEPS_PER_LOG_UNIT, [0.25, 0.5, 0.75], F.col("count")
    )
    spread = (quartiles[2] - quartiles[0]) / NORMAL_IQR
    is_citywide = F.max(F.col("width") == F.size("contexts") - 1)
    baselines = counts.groupBy("wider").agg(
        (is_citywide | (F.sum("count") >= MIN_PEER_TRIPS)).alias("is_usable"),
        F.struct(quartiles[1].alias("usual"), spread.alias("spread")).alias("norm"),
    )
    resolved_baselines = (
        counts.select(F.get("contexts", 0).alias("context"), "width", "wider")
        .distinct()
        .join(baselines.where("is_usable"), "wider")
        .groupBy("context")
        .agg(F.min_by("norm", "width").alias("norm"))
    )
    return Lookup(resolved_baselines.select("context", "norm.*"), ["context"])


def score_trips(star: Star) -> DataFrame:
    """Return each trip's robust z-score per feature, combined `score` and `main_reason`.

    The features are distance by route, minutes per mile by distance and hour, fare per mile by
    rate and distance, other charges, and tip relative to fare. Baselines use medians and quartiles,
    so outliers do not distort them. Every feature is scored for every trip: sparse routes fall
    back to their pickup zone's baseline, and sparse zones to the citywide baseline.
    """
    features = _anomaly_features()
    trips = star.label(star.fact, TIME, RATE_CODE)
    baselines = _fit_baselines(trips, features)
    for name, feature in features.items():
        spread = F.greatest("spread", F.lit(feature.least_spread))
        z_score = (feature.value - F.col("usual")) / spread
        keyed_trips = trips.withColumn("context", feature.context_keys(name)[0])
        trips = (
            baselines.join(keyed_trips)
            .withColumn(f"{name}_z", z_score)
            .drop("usual", "spread")
        )

    z_scores = {name: F.col(f"{name}_z") for name in features}
    score = F.sqrt(sum(z * z for z in z_scores.values()))
    top_feature = F.greatest(
        *(
            F.struct(F.abs(z).alias("z"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    return trips.select(
        "trip_id",
        "pickup_date",
        *z_scores.values(),
        score.alias("score"),
        (score >= ALERT_THRESHOLD).alias("is_anomaly"),
        F.when(score > 0, top_feature["name"]).alias("main_reason"),
    )
