"""Keys and roles: facility ledger accounts, account roles and dense surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json_schemas as js
from ledgerline.operators.versioning import current_rows

# Bits of ``monotonically_increasing_id`` that hold the row number inside a partition.
_ROW_BITS = 33


def facility_accounts(facilities: DataFrame) -> DataFrame:
    """(facility, account, role) for the twelve ledger accounts of each current facility, distinct.

    The role is the account_ids key without its trailing ``_id``. Written as
    one projection and an explode, not twelve scans.
    """
    f = current_rows(facilities).withColumn("_acc", js.parse("account_ids", js.FACILITY_ACCOUNTS))
    roles = F.array(*[F.struct(F.lit(k[:-3]).alias("account_type"), F.col(f"_acc.{k}").alias("account_id"))
                      for k in js.FACILITY_ACCOUNT_KEYS])
    return (f.select(F.col("id").alias("facility_id"), F.explode(roles).alias("_r"))
            .select("facility_id", "_r.account_id", "_r.account_type")
            .filter(F.col("account_id").isNotNull()).distinct())


def account_roles(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every ledger account with the facility and role naming it; NULLs for other accounts."""
    ledger_accounts = (members.filter(F.col("member_type") == "Account")
                       .select(F.col("member_id").alias("account_id")).distinct())
    return ledger_accounts.join(accounts, "account_id", "left").select("account_id", "facility_id", "account_type")


def dense_keys(ids: DataFrame, order: tuple[str, ...] = ("id",)) -> DataFrame:
    """Dense keys 1..N per ``kind`` over the distinct rows, which have kind, id and no other columns than ``order``.

    No single-task global window: rows are range-partitioned and sorted,
    each row gets its position inside its partition, and a per-partition
    count (one small row per partition) gives each partition its offset.
    The same ids in any input order get the same keys.
    """
    ordered = ids.distinct().repartitionByRange("kind", *order).sortWithinPartitions("kind", *order)
    tagged = ordered.withColumn("_mono", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_mono", _ROW_BITS))
    # Materialise once: the positions must be the same for the counts and the join.
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part", "kind").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.partitionBy("kind").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_part", "kind", "_offset", "_first")), ["_part", "kind"])
            .select(*ids.columns, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("long").alias("sk")))


def dated_ids(members: DataFrame, facilities: DataFrame) -> DataFrame:
    """(kind, id, first_month): account sets, accounts and facilities with the month of their first row."""
    def named(rows: DataFrame, kind: str, column: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(column).alias("id"), "created_at")

    found = (named(members, "set", "account_set_id")
             .unionByName(named(members.filter("member_type = 'AccountSet'"), "set", "member_id"))
             .unionByName(named(members.filter("member_type = 'Account'"), "account", "member_id"))
             .unionByName(named(facilities, "facility", "id")))
    return (found.filter("id IS NOT NULL").groupBy("kind", "id")
            .agg(F.trunc(F.min("created_at"), "month").alias("first_month")))


def surrogate_ids(members: DataFrame, facilities: DataFrame) -> DataFrame:
    """(kind, id) for account sets, accounts and facilities."""
    return dated_ids(members, facilities).select("kind", "id")


def extend_keys(known: DataFrame | None, ids: DataFrame) -> DataFrame:
    """The key map (kind, id, first_month, sk) with the new ones among ``ids`` (kind, id, first_month) added.

    New ids get the next numbers of their kind, by month and id. Known keys
    stay as they are.
    """
    order = ("first_month", "id")
    if known is None:
        return dense_keys(ids, order)
    fresh = dense_keys(ids.join(known, ["kind", "id"], "left_anti"), order)
    last = known.groupBy("kind").agg(F.max("sk").alias("_last"))
    return known.unionByName(fresh.join(F.broadcast(last), "kind", "left").select(
        *ids.columns, (F.col("sk") + F.coalesce("_last", F.lit(0))).alias("sk")))
