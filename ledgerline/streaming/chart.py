"""Live balances of the chart of accounts.

Snapshots of account balances arrive in any order. Each batch is compared with
the newest snapshot stored for its accounts; where it brings a newer one, the
difference is added to every account set above the account. So a batch costs
work for the accounts it changes, not for the whole ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import LEDGER
from ledgerline.operators import ledger
from ledgerline.operators.versioning import latest_per_key
from ledgerline.sources.parts import key_part, merge_parts, read_parts
from ledgerline.sources.warehouse import path_exists
from ledgerline.streaming.current import file_stream
from ledgerline.streaming.log import read_log, write_batch

CHANGE = f"set_id string, balance {LEDGER}"
ACCOUNT_PARTS = 16


def _sum(changes: DataFrame) -> DataFrame:
    return changes.groupBy("set_id").agg(F.sum("balance").cast(LEDGER).alias("balance"))


def stream_chart_balances(spark: SparkSession, source: str, members: DataFrame, state_dir: str, currency: str = "USD",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Add all new snapshots to the balances of the coded account sets, and return those.

    ``state_dir`` holds the newest snapshots, the differences and the
    checkpoint; a later call goes on from there. It also keeps which accounts
    lie below which set, as ``members`` told when the folder was new: after a
    change of the ledger's structure, start with a new folder.
    """
    above, accounts, changes = (f"{state_dir}/{name}" for name in ("accounts_above", "accounts", "changes"))
    if not path_exists(spark, f"{above}/_SUCCESS"):
        closure = ledger.hierarchy_closure(ledger.ledger_edges(members)).filter("member_type = 'Account'")
        (closure.select(F.col("member_id").alias("account_id"), F.col("ancestor_set_id").alias("set_id"))
         .join(ledger.normal_sides(members), "account_id").write.mode("overwrite").parquet(above))
    sets_above = spark.read.parquet(above)
    key = ["account_id", "currency"]

    def newest(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_per_key(stored.unionByName(batch), key, ledger.NEWEST_SNAPSHOT)

    def add(batch: DataFrame, batch_id: int) -> None:
        arrived = latest_per_key(ledger.balance_snapshots(batch).filter(F.col("currency") == currency), key,
                                 ledger.NEWEST_SNAPSHOT)
        stored = read_parts(spark, accounts, arrived.schema).drop("part")
        touched = stored.join(arrived.select(*key), key, "left_semi")
        # The stored snapshot counts negative and the newest of both positive, so equal ones cancel out.
        moved = newest(touched, arrived).withColumn("sign", F.lit(1)).unionByName(touched.withColumn("sign", F.lit(-1)))
        difference = moved.join(sets_above, "account_id").select(
            "set_id", (F.col("sign") * ledger.signed_balance()).cast(LEDGER).alias("balance"))
        write_batch(_sum(difference), changes, batch_id, _sum)
        merge_parts(accounts, arrived, key_part(key, ACCOUNT_PARTS), newest)

    query = (file_stream(spark, source, "balance_history", max_files_per_trigger).writeStream.foreachBatch(add)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    totals = _sum(read_log(spark, changes, CHANGE))
    return (ledger.coded_sets(members).join(totals, "set_id", "left")
            .select("set_id", "code", "name", F.coalesce("balance", F.lit(0)).cast(LEDGER).alias("balance")))
