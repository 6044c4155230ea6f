"""Reports on the star schema: demand, seasonality, zones, revenue and payments.

Trips are aggregated by dimension id before the dimensions are joined, so partial aggregation
reduces a skewed zone or hour to a few rows per task. Window functions run only on those aggregates,
never on individual trips.
"""
