"""Exchange trades from landed replies, and their daily price candles.

Replies overlap, come back later and correct trades. Each trade is stored once,
as the newest reply gives it. The stored trades are split by ranges of trade
ids: an arrival, however late, is compared with its own range only, and no
state is kept in memory for trades that may still come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.versioning import latest_per_key
from ledgerline.sources.parts import merge_parts, read_parts
from ledgerline.streaming.current import file_stream

PRICE = "decimal(18,8)"
TRADE = (f"symbol string, id long, mts long, amount {PRICE}, price {PRICE}, requested_at timestamp, response_id long, "
         "place int")
IDS_PER_PART = 1_000_000

_NUMBER = r"\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*"
_NEWEST = ["requested_at DESC", "response_id DESC", "place DESC"]


def trades(responses: DataFrame) -> DataFrame:
    """One row per trade in every whole reply; entries that aren't four numbers are left out."""
    usable = (F.col("endpoint") == "trades") & (F.col("status") == 200) & F.try_parse_json("body").isNotNull()
    entries = (responses.filter(usable)
               .select("symbol", "requested_at", "response_id", F.posexplode(F.from_json("body", "array<string>")).alias("place", "entry"))
               .filter(F.col("entry").rlike(rf"^\s*\[{_NUMBER}(,{_NUMBER}){{3}}\]\s*$")))
    values = F.split(F.translate("entry", "[] ", ""), ",")
    kinds = (("id", "decimal(20,0)"), ("mts", "decimal(20,0)"), ("amount", PRICE), ("price", PRICE))
    found = entries.select("symbol", "requested_at", "response_id", "place",
                           *[F.get(values, i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(kinds)])
    return found.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                              for f in StructType.fromDDL(TRADE).fields])


def store_trades(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Store the trades of all new replies; returns every trade stored so far.

    ``state_dir`` holds the trades and the checkpoint; a later call goes on from there.
    """
    def newest(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_per_key(stored.unionByName(batch), ["symbol", "id"], _NEWEST)

    def store(batch: DataFrame, batch_id: int) -> None:
        merge_parts(f"{state_dir}/trades", trades(batch), F.floor(F.col("id") / IDS_PER_PART), newest)

    query = (file_stream(spark, source, "exchange_responses", max_files_per_trigger).writeStream.foreachBatch(store)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, f"{state_dir}/trades", StructType.fromDDL(TRADE))


def stream_trades(spark: SparkSession, source: str, state_dir: str, symbol: str) -> DataFrame:
    """Every trade of one symbol, once, however late it arrived."""
    return (store_trades(spark, source, state_dir).filter(F.col("symbol") == symbol)
            .select("id", "mts", "amount", "price", "symbol", F.timestamp_millis("mts").alias("trade_time")))


def candles(stored: DataFrame) -> DataFrame:
    """One row per symbol and UTC day with trades."""
    order, size = F.struct("mts", "id"), F.abs("amount")
    day = F.to_date(F.timestamp_millis("mts")).alias("day")
    sums = stored.groupBy("symbol", day).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("trades"),
        F.sum(size).cast("decimal(28,8)").alias("volume"), F.sum(size.cast("double") * F.col("price").cast("double")).alias("paid"))
    return sums.withColumn("vwap", F.try_divide(F.col("paid"), F.nullif(F.col("volume").cast("double"), F.lit(0.0)))).drop("paid")
