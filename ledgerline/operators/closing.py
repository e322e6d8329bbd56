"""Closing the ledger: month-end figures per account set, and the books against the ledger.

A month-end close needs an account's totals at every month's end. Only the
newest snapshot of each (account, month) matters, and months without a
snapshot carry the earlier totals on. So each account is reduced to its
changes per month first; the changes are summed per account set and added
up over the months, and no account is spread over months in which nothing
happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json_schemas as js
from ledgerline.functions.money import LEDGER, sats_to_btc
from ledgerline.operators import ledger
from ledgerline.operators.versioning import current_rows, latest_per_key


def monthly_changes(balance_history: DataFrame, members: DataFrame, currency: str = "USD") -> DataFrame:
    """(account_id, month, debits, credits, change): how each account's totals moved in each month with a snapshot.

    ``change`` is signed by the account's normal side, 0 for accounts without
    one. A late snapshot can lower the totals, so debits or credits may be negative.
    """
    rows = (ledger.balance_snapshots(balance_history)
            .filter((F.col("currency") == currency) & F.col("recorded_at").isNotNull())
            .withColumn("month", F.trunc(F.to_date("recorded_at"), "month")))
    newest = (latest_per_key(rows, ["account_id", "month"], ledger.NEWEST_SNAPSHOT)
              .join(ledger.normal_sides(members), "account_id", "left")
              .select("account_id", "month", F.coalesce("dr_balance", F.lit(0)).alias("dr"),
                      F.coalesce("cr_balance", F.lit(0)).alias("cr"), ledger.signed_balance().alias("balance")))
    earlier = Window.partitionBy("account_id").orderBy("month")

    def moved(column: str) -> F.Column:
        return (F.col(column) - F.coalesce(F.lag(column).over(earlier), F.lit(0))).cast(LEDGER)

    return newest.select("account_id", "month", moved("dr").alias("debits"), moved("cr").alias("credits"),
                         moved("balance").alias("change"))


def month_end(changes: DataFrame, closure: DataFrame, members: DataFrame) -> DataFrame:
    """Opening, debits, credits and closing of every coded set for every month from the first to the last change.

    ``changes`` comes from ``monthly_changes``. An account counts once per set
    however many routes lead to it; a set without accounts has zeros.
    """
    sets = ledger.coded_sets(members).select("set_id", "code")
    below = (closure.filter(F.col("member_type") == "Account")
             .select(F.col("ancestor_set_id").alias("set_id"), F.col("member_id").alias("account_id"))
             .join(sets, "set_id", "left_semi"))
    sums = (below.join(changes, "account_id").groupBy("set_id", "month")
            .agg(*[F.sum(c).alias(c) for c in ("debits", "credits", "change")]))
    # One row by construction: the first and the last month.
    span = changes.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    grid = sets.crossJoin(F.broadcast(span)).select(
        "set_id", "code", F.explode(F.expr("sequence(_first, _last, INTERVAL 1 MONTH)")).alias("month"))
    so_far = Window.partitionBy("set_id").orderBy("month")
    closed = grid.join(sums, ["set_id", "month"], "left").na.fill(0, ["debits", "credits", "change"]).withColumn(
        "closing", F.sum("change").over(so_far))
    return closed.select("month", "set_id", "code", (F.col("closing") - F.col("change")).cast(LEDGER).alias("opening"),
                         F.col("debits").cast(LEDGER).alias("debits"), F.col("credits").cast(LEDGER).alias("credits"),
                         F.col("closing").cast(LEDGER).alias("closing"))


def book_positions(deposit_balances: DataFrame, accounts: DataFrame, facilities: DataFrame) -> DataFrame:
    """(kind, id, ledger_account_id, currency, book_balance) of deposit accounts and of facilities' collateral."""
    acc = current_rows(accounts.filter(F.col("id").isNotNull())).select(
        "id", js.parse("account_ids", "ledger_account_id string")["ledger_account_id"].alias("ledger_account_id"))
    moved = deposit_balances.filter(F.col("deposit_account_id").isNotNull()).select(
        F.col("deposit_account_id").alias("id"), "balance_usd")
    deposits = acc.join(moved, "id", "full").select(
        F.lit("deposit").alias("kind"), "id", "ledger_account_id", F.lit("USD").alias("currency"),
        F.coalesce("balance_usd", F.lit(0)).cast(LEDGER).alias("book_balance"))
    collateral = current_rows(facilities).select(
        F.lit("collateral").alias("kind"), "id",
        js.parse("account_ids", js.FACILITY_ACCOUNTS)["collateral_account_id"].alias("ledger_account_id"),
        F.lit("BTC").alias("currency"), F.coalesce(sats_to_btc("collateral"), F.lit(0)).cast(LEDGER).alias("book_balance"))
    return deposits.unionByName(collateral)


def reconciliation(positions: DataFrame, members: DataFrame, balances: DataFrame) -> DataFrame:
    """Each position of the books beside its ledger account's balance, with the difference.

    The ledger balance is 0 for an account without a snapshot in the
    currency, and NULL for an account that lies under no set; such a position
    has no difference and does not match.
    """
    known = (ledger.ledger_edges(members).filter(F.col("member_type") == "Account")
             .select(F.col("member_id").alias("account_id")).distinct()
             .join(ledger.normal_sides(members), "account_id", "left")
             .withColumn("_known", F.lit(True)).withColumnRenamed("account_id", "ledger_account_id"))
    held = balances.select(F.col("account_id").alias("ledger_account_id"), "currency", "dr_balance", "cr_balance")
    out = (positions.join(known, "ledger_account_id", "left").join(held, ["ledger_account_id", "currency"], "left")
           .withColumn("ledger_balance", F.when(F.col("_known"), ledger.signed_balance()))
           .withColumn("difference", (F.col("ledger_balance") - F.col("book_balance")).cast(LEDGER)))
    return out.select("kind", "id", "ledger_account_id", "currency", "book_balance", "ledger_balance", "difference",
                      F.coalesce(F.col("difference") == 0, F.lit(False)).alias("matched"))
