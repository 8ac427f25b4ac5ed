"""Reading the raw sources and publishing named views.

A source is addressed by a root (a folder holding ``<name>.parquet`` files or
folders) or, with no root, by a catalog table of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cadence.sources.schemas import SOURCE_SCHEMAS


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str | None, name: str, declared: bool = True) -> DataFrame:
    """All rows of one raw source.

    With ``declared`` the declared schema is imposed on the read, so a missing
    column reads as NULL and no schema inference pass runs over the files.
    Without a root the source is the catalog table ``name``.
    """
    if root is None:
        df = spark.table(name)
        if declared:
            schema = SOURCE_SCHEMAS[name]
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df
    reader = spark.read
    if declared and name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(source_path(root, name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view and return the view, read back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass
class Sources:
    """Lazily read raw sources under one root (or the catalog when root is None)."""

    spark: SparkSession
    root: str | None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    @property
    def artists(self) -> DataFrame:
        return self.get("artists")

    @property
    def tracks(self) -> DataFrame:
        return self.get("tracks")

    @property
    def stream_events(self) -> DataFrame:
        return self.get("stream_events")

    @property
    def engagement_events(self) -> DataFrame:
        return self.get("engagement_events")

    @property
    def marketing_campaigns(self) -> DataFrame:
        return self.get("marketing_campaigns")
