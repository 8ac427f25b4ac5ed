"""Sources and sinks: declared schemas, Parquet and catalog reads, views, CSV seeds, stored tables."""

from cadence.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS
from cadence.sources.tables import Sources, publish_view, read_source, source_path

__all__ = ["SOURCE_NAMES", "SOURCE_SCHEMAS", "Sources", "publish_view", "read_source", "source_path"]
