"""KYC synchronisation: inbox events to provider documents to flattened identities.

The batch sync keeps a cursor (the newest event time it has finished) in
its state folder and resumes from it; the stream does the same work per
micro-batch of inbox files, with its checkpoint as the cursor. Documents
are landed once per (customer_id, recorded_at); keys cut off by a provider
failure go to a retry table, and the cursor never passes them, so they
are fetched again on the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import kyc
from ledgerline.operators.versioning import latest_per_key
from ledgerline.session import use_utc
from ledgerline.sources.warehouse import read_text, write_text, path_exists

INBOX_SCHEMA = "payload string, recorded_at timestamp"
LANDED_SCHEMA = ("customer_id string, recorded_at timestamp, content string, "
                 "document_images array<struct<image_id:string,base64_image:string>>")


def landed_documents(spark: SparkSession, state_dir: str) -> DataFrame:
    """Documents landed so far, once per (customer_id, recorded_at)."""
    if not path_exists(spark, f"{state_dir}/documents/batch=*"):
        return spark.createDataFrame([], LANDED_SCHEMA)
    log = spark.read.schema(LANDED_SCHEMA).parquet(f"{state_dir}/documents/batch=*")
    return latest_per_key(log, ["customer_id", "recorded_at"], [F.col("content").desc_nulls_last()])


def _deferred(spark: SparkSession, state_dir: str) -> DataFrame:
    """(customer_id, recorded_at) that earlier runs put off and no run has landed since."""
    if not path_exists(spark, f"{state_dir}/retry/batch=*"):
        return spark.createDataFrame([], "customer_id string, recorded_at timestamp")
    put_off = (spark.read.schema("customer_id string, recorded_at timestamp").parquet(f"{state_dir}/retry/batch=*")
               .groupBy("customer_id").agg(F.max("recorded_at").alias("recorded_at")))
    return put_off.join(landed_documents(spark, state_dir), ["customer_id", "recorded_at"], "left_anti")


def _land(enriched: DataFrame, state_dir: str, batch: str) -> None:
    (enriched.filter(F.col("outcome") == "landed").select("customer_id", "recorded_at", "content", "document_images")
     .write.mode("overwrite").parquet(f"{state_dir}/documents/batch={batch}"))
    (enriched.filter(F.col("outcome") == "deferred").select("customer_id", "recorded_at")
     .write.mode("overwrite").parquet(f"{state_dir}/retry/batch={batch}"))


def identities(spark: SparkSession, state_dir: str) -> DataFrame:
    """Flattened customer identities of the newest landed usable document per customer."""
    docs = landed_documents(spark, state_dir).withColumn("_row_id", F.lit(""))
    newest = latest_per_key(docs, ["customer_id"], [F.col("recorded_at").desc_nulls_last()])
    return kyc.customer_identities(kyc.flatten_documents(newest.filter(kyc.usable(F.col("content")))))


def kyc_sync(spark: SparkSession, inbox: DataFrame, responses: DataFrame, images: DataFrame | None,
             state_dir: str) -> DataFrame:
    """One sync run from the stored cursor; returns identities from all documents landed so far.

    The cursor advances to the newest event handled before the first hard
    failure, so deferred keys are seen again on the next run. It is written in
    the session's time zone, which is UTC, and events at the cursor's own time
    are read again: a late one is landed, a repeated one changes nothing.
    """
    use_utc(spark)
    cursor = read_text(spark, f"{state_dir}/_cursor")
    if cursor is not None:
        cursor = spark.range(1).select((F.lit(cursor).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))
                                       .cast("string")).first()[0]
    keys = kyc.changed_keys(inbox, cursor)
    enriched = kyc.enrich_changed(keys, responses, images)
    batch = uuid.uuid4().hex
    _land(enriched, state_dir, batch)
    outcome = spark.read.parquet(f"{state_dir}/retry/batch={batch}").agg(
        F.min("recorded_at").alias("cut"))
    handled = (keys.crossJoin(F.broadcast(outcome))
               .filter(F.col("cut").isNull() | (F.col("recorded_at") < F.col("cut")))
               .agg(F.max("recorded_at").cast("string")).first()[0])
    if handled is not None:
        write_text(spark, f"{state_dir}/_cursor", handled)
    return identities(spark, state_dir)


def stream_kyc_changes(spark: SparkSession, inbox_dir: str, responses: DataFrame, images: DataFrame | None,
                       state_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the sync for every new inbox file; returns the documents landed so far.

    Each micro-batch lands its documents in its own folder (a replayed batch
    overwrites only its own output) and records deferred keys. Keys that
    earlier runs had to defer are fetched again first.
    """
    put_off = _deferred(spark, state_dir)
    if not put_off.isEmpty():
        _land(kyc.enrich_changed(put_off, responses, images), state_dir, f"retry-{uuid.uuid4().hex}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        enriched = kyc.enrich_changed(kyc.changed_keys(batch), responses, images)
        _land(enriched, state_dir, str(batch_id))

    stream = spark.readStream.schema(INBOX_SCHEMA).json(inbox_dir)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return landed_documents(spark, state_dir).select(
        "customer_id", "recorded_at", "content",
        F.coalesce(F.size("document_images"), F.lit(0)).cast("int").alias("image_count"))
