"""Intermediate tables in the shared work folder.

Writing a result once and reading it back cuts its lineage: an executor
lost later costs a re-read, not a recomputation, and the size Spark sees is
the real one when it chooses between a broadcast and a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and return it read back."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
