"""roadpulse: a Spark-native engine for road-traffic feed analytics.

Landed JSON poll documents become typed observation tables of alerts, jams and
irregularities per city (tenant); the engine keeps each city's current state,
rolls jam and alert history up by street into hourly and daily buckets with
merged geometry, ranks the road stretches that jam on most days, and prepares
map layers (GeoJSON and Web Mercator).  Every job is a DataFrame plan built
from Spark's own expressions, shared by batch and Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
