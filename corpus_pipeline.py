"""From raw documents to packed training sequences.

Toxic documents go first, then passages that repeat earlier ones, then all but
one document of each group of near-duplicates. What is left is mixed by source
weights in training order and packed into sequences. Each stage takes
(spark, docs, data_dir), works on all that the one before kept, and all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import line_dedup, mixing, packing, similarity_join, toxicity
from ledgerline.llm.queries import read, tokenizer_file, toxicity_model
from ledgerline.llm.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier scores 0.5 or more."""
    scores = toxicity.score(docs, toxicity_model(spark, docs, data_dir))
    rejected = scores.filter("score >= 0.5").select("doc_id").distinct()
    return docs.join(stored(rejected, "toxic"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete repeated passages; documents that consist of nothing else are left out."""
    count = max(docs.columns, key=len) + "_removed"
    cleaned = line_dedup.drop_repeated_passages(docs, count_as=count).withColumn(
        "n_chars", F.when(F.col(count) > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cleaned.filter((F.col(count) == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = similarity_join.near_duplicates(docs)
    dropped = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(dropped, "near_duplicates"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight, up to twice each, in training order."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2,048 tokens, early documents of the mix into early sequences.

    The order of the mix is that of its files and of the rows in them.
    """
    stretch = F.struct("_metadata.file_name", F.floor(F.col("_metadata.row_index") / 10_000))
    order = (stretch, F.col("_metadata.row_index")) if docs.inputFiles() else None
    return packing.pack(docs, tokenizer_file(), order=order)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``, each written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
