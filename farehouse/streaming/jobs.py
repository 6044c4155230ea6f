"""Registry of the streaming jobs that require only a lakehouse and an input stream."""

from farehouse import schemas
from farehouse.streaming import bronze, gold, silver, totals

# Maps each job name to its input schema and start function.
STREAMS = {
    "deduplicate": (schemas.BRONZE_TRIPS, bronze.deduplicate),
    "silver": (schemas.BRONZE_TRIPS, silver.refine),
    "gold": (schemas.SILVER_TRIPS, gold.grow_star),
    "upsert": (schemas.FACT_UPDATES, gold.apply_updates),
    "hourly-demand": (schemas.SILVER_TRIPS, totals.HOURLY_DEMAND.start),
    "sliding-revenue": (schemas.SILVER_TRIPS, totals.SLIDING_REVENUE.start),
    "busy-spells": (schemas.SILVER_TRIPS, totals.BUSY_SLOTS.start),
}
