"""Keyed merges into stored tables.

A stored table is split into parts by a hash of its key. A merge reads and
rewrites only the parts that its batch has keys in; merging the same batch twice
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.kyc import upsert_by_key
from ledgerline.operators.relational import first_present
from ledgerline.operators.versioning import current_rows
from ledgerline.sources.parts import PART, key_part, merge_parts, read_parts

FACILITY_STATE = ("id", "version", "modified_at", "_row_id", "event_type", "amount", "collateral")
DOCUMENT_KEY = ["customer_id", "recorded_at"]


def merge_current_state(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Current rows of target and batch together: highest version, later modified_at, larger _row_id."""
    return current_rows(target.unionByName(batch.select(*target.columns)))


def merge_facility_state(spark: SparkSession, path: str, batch: DataFrame, parts: int = 16) -> DataFrame:
    """Upsert facility versions into the current-state table stored at ``path``; returns the whole table."""
    batch = batch.select(*FACILITY_STATE)
    merge_parts(path, batch, key_part(["id"], parts), merge_current_state)
    return read_parts(spark, path, batch.schema).drop(PART)


def upsert_documents(spark: SparkSession, path: str, updates: DataFrame, parts: int = 16) -> DataFrame:
    """Upsert KYC documents by (customer_id, recorded_at) into the table stored at ``path``; returns the whole table.

    Keys in ``updates`` take the update's content, images and load id; other
    keys keep the stored row; the larger ``_row_id`` wins within a side.
    """
    merge_parts(path, updates, key_part(DOCUMENT_KEY, parts),
                lambda stored, batch: upsert_by_key(stored, batch, DOCUMENT_KEY))
    return read_parts(spark, path, updates.schema).select(
        *DOCUMENT_KEY, "content", "_load_id", F.coalesce(F.size("document_images"), F.lit(0)).cast("int").alias("image_count"))


def backfill_keys(spark: SparkSession, path: str) -> DataFrame:
    """Customer ids to backfill from a text list: one id per line, or a two-column CSV line.

    The id is the first non-blank of the two columns, trimmed; blank lines
    and lines starting with ``#`` are skipped; each id once.
    """
    lines = spark.read.text(path).select(F.trim("value").alias("line"))
    lines = lines.filter((F.col("line") != "") & ~F.col("line").startswith("#"))
    parts = F.split(F.col("line"), ",")
    return (lines.select(first_present(F.get(parts, 0), F.get(parts, 1)).alias("customer_id"))
            .filter(F.col("customer_id").isNotNull()).distinct())
