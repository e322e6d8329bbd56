"""Stored tables split into parts, of which a merge rewrites only those that it changes.

The part column follows from a row's key, so all rows of a key share a part. A
part should be small enough for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.warehouse import path_exists, publish_and_read

PART = "part"


def key_part(keys: Sequence[str], parts: int) -> Column:
    """The part of a key when keys are spread evenly over ``parts``."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts))


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table with its part column; empty before the first merge."""
    schema = StructType([*schema.fields]).add(PART, "long")
    if not path_exists(spark, f"{path}/{PART}=*"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def merge_parts(path: str, batch: DataFrame, part: Column, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace each part that ``batch`` has rows for by ``merge`` of its stored rows and the batch.

    Merged parts are written aside first, since a part can't be read while it
    is replaced. Merging a batch again must change nothing; then a job that
    was stopped half-way is simply run again.
    """
    spark = batch.sparkSession
    batch = publish_and_read(spark, batch.withColumn(PART, part.cast("long")), "batch")
    touched = [row[0] for row in batch.select(PART).distinct().collect()]
    if not touched:
        return
    stored = read_parts(spark, path, StructType([f for f in batch.schema.fields if f.name != PART]))
    merged = merge(stored.filter(F.col(PART).isin(touched)).select(*batch.columns), batch)
    (publish_and_read(spark, merged.repartition(PART), "merged_parts").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path))
