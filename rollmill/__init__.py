"""rollmill: production and sensor analytics for a hot strip mill, built on Spark.

The package turns the mill's raw coil, tracking and shift extracts into a star
schema (two coil facts, a versioned shift dimension and an hourly production
aggregate), checks it with declarative data-quality rules, and keeps one-minute
sensor rollups correct as late readings arrive, in batch and in Structured
Streaming.

Layout:
  functions/  Column expressions (flags, sentinels, decimals, time arithmetic).
  sources/    Raw table schemas and readers, the partitioned sensor lake.
  operators/  Generic DataFrame operators: joins, history, sinks, checks.
  plans/      The mill's jobs: staging, facts, aggregates, reports, rollups.
  streaming/  Structured Streaming versions of the sensor rollups.
"""

__version__ = "0.1.0"
