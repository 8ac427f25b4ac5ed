"""cadence: cleaning, profiling, auditing and analytics for music-streaming data on Spark.

The library works on five raw source tables (artists, tracks, stream_events,
engagement_events, marketing_campaigns). Every job takes and returns lazy
DataFrames built from Spark's own expressions, so Catalyst prunes columns,
pushes filters into the Parquet scan and plans the shuffles.

Layout
------
- ``cadence.sources``: declared schemas, readers, CSV seeds, stored-table sinks.
- ``cadence.functions``: column expressions (trimming, title case, genre families,
  exact decimal rounding).
- ``cadence.operators``: table-agnostic operators (profiles, value counts, orphan
  keys, interval overlaps and clusters, data checks, deduplication, merges, sketches).
- ``cadence.plans``: the jobs bound to the five tables, one function per job.
- ``cadence.streaming``: Structured Streaming versions of the play pipelines.
"""

from cadence.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
