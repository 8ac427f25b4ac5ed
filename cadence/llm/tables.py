"""Helpers shared by the corpus operators: written intermediate tables and document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once under the session's shared checkpoint folder and read it back.

    This cuts the lineage at a place that survives a lost executor, keeps a costly pass over
    the texts from running twice, and lets Spark split skewed keys in later joins, because
    both sides then come straight from a shuffle.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names, so other columns can't clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def text_key(text: str | Column = "text") -> Column:
    """Tells apart rows that share a document id but not a text."""
    return F.xxhash64(text)


def with_document(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the document id (NULL equals NULL) and the text key; keeps left's two columns."""
    right = right.withColumnsRenamed({"doc_id": "right_id", "text_key": "right_key"})
    on = left["doc_id"].eqNullSafe(right["right_id"]) & (left["text_key"] == right["right_key"])
    return left.join(right, on, "left").drop("right_id", "right_key")


def numbered(docs: DataFrame, purpose: str) -> DataFrame:
    """Whole rows as (row, number), stored so that the numbers stay the same: ids may be missing or shared."""
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), purpose)
