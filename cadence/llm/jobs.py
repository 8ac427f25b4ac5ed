"""Corpus jobs over the tables of one folder, each a function (spark, source_root) -> DataFrame.

``documents`` has doc_id and text with lang, source and n_chars; ``benchmark`` has item_id and
text; ``labels`` marks some documents as toxic. Tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.decontamination import contaminated_words
from cadence.llm.lines import without_repeated_lines
from cadence.llm.ngram_join import ngram_duplicates
from cadence.llm.packing import packed_sequences
from cadence.llm.passages import without_repeated_passages
from cadence.llm.quality import judged
from cadence.llm.resampling import resampled
from cadence.llm.sharding import hilbert_shards
from cadence.llm.simhash import near_duplicates
from cadence.llm.token_counts import token_counts
from cadence.llm.toxicity import toxicity_scores
from cadence.llm.whitening import whitened_components


def table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, source_root: str) -> DataFrame:
    """How much of each document repeats benchmark items, in passages of ten words."""
    found = contaminated_words(table(spark, source_root, "documents"), table(spark, source_root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Byte-level BPE tokens of each document, and whether it exceeds a budget of 512."""
    counts = token_counts(table(spark, source_root, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "fit_chars")


def repeated_passage_removal(spark: SparkSession, source_root: str) -> DataFrame:
    """What stays of each document without passages of 35 words that occur elsewhere."""
    kept = without_repeated_passages(table(spark, source_root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, source_root: str) -> DataFrame:
    """Eight shards of equal row counts, cut from a Hilbert curve over the documents' metadata."""
    shards = hilbert_shards(table(spark, source_root, "documents"), shards=8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def line_deduplicated_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """The documents without lines that repeat or nearly repeat earlier ones."""
    return without_repeated_lines(table(spark, source_root, "documents"))


def resampled_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """A quarter of the documents, drawn towards those labelled as good quality."""
    good = table(spark, source_root, "labels").where("quality = 1")
    return resampled(table(spark, source_root, "documents"), good, share=0.25)


def document_sequences(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048."""
    return packed_sequences(table(spark, source_root, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048)


def near_duplicate_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return near_duplicates(table(spark, source_root, "documents"), shingle=4, distance=4)


def similar_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return ngram_duplicates(table(spark, source_root, "documents"), length=4, percent=85)


def whitened_embeddings(spark: SparkSession, source_root: str) -> DataFrame:
    """Every embedding along the four strongest components of all, each of unit variance."""
    return whitened_components(table(spark, source_root, "embeddings"), components=4, steps=256)


def document_toxicity(spark: SparkSession, source_root: str) -> DataFrame:
    """Toxicity score of each document; a fixed quarter of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = toxicity_scores(table(spark, source_root, "documents"), table(spark, source_root, "labels"), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_root: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged(table(spark, source_root, "documents")).select("row.doc_id", *columns)
