"""Structured Streaming versions of the sensor rollups.

Each stateful operator is written once as a DataFrame function that works on
a streaming DataFrame, and comes with a batch *replay*: the same result as a
plain batch job over the whole history, for backfills and audits, computed
declaratively instead of by re-running thousands of micro-batches.
"""
