"""Deposit accounts: balances, large confirmed movements, holders.

Movements are reduced per account or per id with grouped aggregates
(map-side partial aggregation), so an omnibus account holding a large
share of all movements is combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import USD, cents_to_usd
from ledgerline.operators.relational import running_total
from ledgerline.operators.versioning import current_rows

LARGE_TRANSACTION_USD = "25000.00"


def deposit_balances(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per account: current deposits (any status) minus current approved withdrawals.

    As in the established balances, an approved withdrawal counts even when later
    cancelled; callers that want otherwise filter the inputs first. Movements
    that name no account are kept together under a NULL account.
    """
    dep = current_rows(deposits).select("deposit_account_id", cents_to_usd("amount").alias("_usd"), "modified_at")
    wd = (current_rows(withdrawals).filter(F.col("approved") == F.lit(True))
          .select("deposit_account_id", (-cents_to_usd("amount")).alias("_usd"), "modified_at"))
    terms = dep.unionByName(wd)
    return terms.groupBy("deposit_account_id").agg(
        F.sum("_usd").cast(USD).alias("balance_usd"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"))


def deposit_statement(deposits: DataFrame, withdrawals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every counted movement of each account in order, with the balance after it.

    The movements are those of ``deposit_balances`` that name an account,
    ordered by time, kind and id. An amount that is missing leaves the balance
    as it was. Balances are carried from day to day over daily sums and worked
    out within each day, so an account with a large share of all movements is
    spread over as many tasks as it has days.
    """
    columns = ["deposit_account_id", "id", F.col("created_at").alias("moved_at"), "status", "reference"]
    dep = current_rows(deposits).select(F.lit("deposit").alias("kind"), *columns, cents_to_usd("amount").alias("amount_usd"))
    wd = (current_rows(withdrawals).filter(F.col("approved") == F.lit(True))
          .select(F.lit("withdrawal").alias("kind"), *columns, (-cents_to_usd("amount")).cast(USD).alias("amount_usd")))
    moves = dep.unionByName(wd).filter(F.col("deposit_account_id").isNotNull()).withColumns(
        {"_day": F.to_date("moved_at"), "_usd": F.coalesce("amount_usd", F.lit(0))})
    later_that_day = (Window.partitionBy("deposit_account_id", "_day").orderBy("moved_at", "kind", "id")
                      .rowsBetween(1, Window.unboundedFollowing))
    moves = running_total(moves, ["deposit_account_id"], "_day", "_usd", "_day_end").withColumn(
        "balance_usd", (F.col("_day_end") - F.coalesce(F.sum("_usd").over(later_that_day), F.lit(0))).cast(USD))
    holders = current_rows(accounts).select(F.col("id").alias("deposit_account_id"),
                                            F.col("account_holder_id").alias("customer_id"))
    return moves.join(holders, "deposit_account_id", "left").select(
        "deposit_account_id", "customer_id", "kind", "id", "moved_at", "status", "reference", "amount_usd", "balance_usd")


def threshold_confirmations(deposits: DataFrame, withdrawals: DataFrame,
                            threshold_usd: str = LARGE_TRANSACTION_USD) -> DataFrame:
    """Ids with any version confirmed at or above the threshold, with their first confirmation time.

    One grouped aggregate per kind over all versions: whether any confirmed
    version reaches the threshold, and the earliest confirmed modification.
    """
    limit = F.lit(threshold_usd).cast(USD)

    def one(df: DataFrame, kind: str) -> DataFrame:
        confirmed = F.col("status") == "Confirmed"
        return (df.groupBy("id").agg(
            F.bool_or(confirmed & (cents_to_usd("amount") >= limit)).alias("_qualifies"),
            F.min(F.when(confirmed, F.col("modified_at"))).alias("first_confirmed_at"))
            .filter(F.col("_qualifies"))
            .select(F.lit(kind).alias("kind"), "id", "first_confirmed_at"))

    return one(deposits, "deposit").unionByName(one(withdrawals, "withdrawal"))


def holder_public_ids(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """(deposit_account_id, account_public_id, customer_id, customer_public_id) from current rows."""
    acc = current_rows(accounts).select(F.col("id").alias("deposit_account_id"),
                                        F.col("public_id").alias("account_public_id"),
                                        F.col("account_holder_id").alias("customer_id"))
    cust = current_rows(customers).select(F.col("id").alias("customer_id"),
                                          F.col("public_id").alias("customer_public_id"))
    return acc.join(cust, "customer_id", "left")


def large_movements(deposits: DataFrame, withdrawals: DataFrame, accounts: DataFrame,
                    customers: DataFrame, threshold_usd: str = LARGE_TRANSACTION_USD) -> DataFrame:
    """Current state of every movement ever confirmed at the threshold or more, with its account and holder."""
    hits = threshold_confirmations(deposits, withdrawals, threshold_usd)

    def current(df: DataFrame, kind: str) -> DataFrame:
        return current_rows(df).select(F.lit(kind).alias("kind"), "id", "public_id", "status", "reference",
                                       cents_to_usd("amount").alias("amount_usd"), "deposit_account_id")

    movements = current(deposits, "deposit").unionByName(current(withdrawals, "withdrawal"))
    return (hits.join(movements, ["kind", "id"])
            .join(holder_public_ids(accounts, customers), "deposit_account_id", "left"))


def large_transactions(deposits: DataFrame, withdrawals: DataFrame, accounts: DataFrame,
                       customers: DataFrame, threshold_usd: str = LARGE_TRANSACTION_USD) -> DataFrame:
    """The large movements dated at first confirmation: withdrawals have a sending account, deposits a receiving one."""
    is_withdrawal = F.col("kind") == "withdrawal"
    return large_movements(deposits, withdrawals, accounts, customers, threshold_usd).select(
        "kind", "id", "public_id", F.col("first_confirmed_at").alias("reported_at"), "amount_usd", "status",
        F.when(is_withdrawal, F.col("deposit_account_id")).alias("sender_account_id"),
        F.when(~is_withdrawal, F.col("deposit_account_id")).alias("receiver_account_id"),
        "customer_public_id")


def account_holders(balances: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Public ids of holder and account for each account with movements."""
    return balances.select("deposit_account_id").join(
        holder_public_ids(accounts, customers), "deposit_account_id", "left").select(
        "deposit_account_id", "account_public_id", "customer_public_id")
