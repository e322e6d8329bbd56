"""Entity histories: every version of an entity with its JSON unpacked and money in USD.

These are narrow projections; each JSON column is parsed once and every
derived field reads the parsed struct. Nothing here shuffles except the
de-duplication of replayed copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_schemas as js
from ledgerline.functions.money import RATE, btc_value_usd, cents_to_usd, sats_to_btc, try_ratio, whole_days
from ledgerline.operators.versioning import current_rows, distinct_versions


def as_of_timestamp(as_of: str | dt.date | dt.datetime) -> Column:
    """An ``as_of`` value (date or timestamp text, UTC) as a timestamp literal."""
    return F.lit(str(as_of)).cast("timestamp")


def as_of_date(as_of: str | dt.date | dt.datetime) -> Column:
    return F.to_date(as_of_timestamp(as_of))


def facility_terms(df: DataFrame) -> DataFrame:
    """Adds parsed ``_terms`` and the term fields every facility job reads.

    maturity = activation date plus ``duration.value`` months when the
    duration is in months, else NULL.
    """
    t = js.parse("terms", js.TERMS)
    out = df.withColumn("_terms", t)
    duration_type = F.col("_terms.duration.type")
    duration_value = F.col("_terms.duration.value")
    return out.withColumns({
        "annual_rate": F.col("_terms.annual_rate").cast(RATE),
        "duration_type": duration_type,
        "duration_value": duration_value,
        "accrual_cycle_interval": F.col("_terms.accrual_cycle_interval.type"),
        "maturity": F.when(duration_type == "months",
                           F.add_months(F.to_date("activated_at"), duration_value)),
    }).drop("_terms")


def facility_history(facilities: DataFrame) -> DataFrame:
    """Every distinct facility version with terms, outstanding amounts and account ids unpacked."""
    f = facility_terms(distinct_versions(facilities))
    f = f.withColumns({
        "_out": js.parse("outstanding", js.OUTSTANDING),
        "_acc": js.parse("account_ids", js.FACILITY_ACCOUNTS),
        "amount_usd": cents_to_usd("amount"),
        "collateral_btc": sats_to_btc("collateral"),
        "price_usd": cents_to_usd("price"),
        "collateral_usd": btc_value_usd("collateral", "price"),
    })
    return f.select(
        "id", "version", "_row_id", "event_type", "customer_id", "amount_usd", "collateral_btc", "price_usd",
        "collateral_usd",
        (try_ratio(F.col("collateral_usd"), F.col("amount_usd")) * 100).alias("cvl"),
        "annual_rate", "duration_type", "duration_value", "accrual_cycle_interval", "activated_at", "maturity",
        cents_to_usd("_out.disbursed").alias("outstanding_disbursed_usd"),
        cents_to_usd("_out.interest").alias("outstanding_interest_usd"),
        F.col("_acc.facility_account_id").alias("facility_account_id"),
        F.col("_acc.collateral_account_id").alias("collateral_account_id"),
        "modified_at",
    )


def accrual_history(accruals: DataFrame) -> DataFrame:
    """Every distinct accrual-cycle version: period, cycle type, rate, accrued and posted interest."""
    a = distinct_versions(accruals).withColumns({
        "_p": js.parse("period", js.PERIOD),
        "_t": js.parse("terms", js.TERMS),
    })
    return a.select(
        "id", "version", "_row_id", "facility_id", "idx", "effective",
        js.json_timestamp(F.col("_p.start")).alias("period_start"),
        js.json_timestamp(F.col("_p.end")).alias("period_end"),
        F.col("_p.interval.type").alias("accrual_cycle_interval"),
        F.col("_t.annual_rate").cast(RATE).alias("annual_rate"),
        cents_to_usd("amount").alias("accrued_interest_usd"),
        cents_to_usd("total").alias("posted_interest_usd"),
        F.col("is_interest_accruals_posted").alias("is_posted"),
    )


def disbursal_history(disbursals: DataFrame) -> DataFrame:
    """Every distinct disbursal version, amount in USD, ``effective`` as midnight UTC."""
    return distinct_versions(disbursals).select(
        "id", "version", "_row_id", "facility_id", "obligation_id", "public_id",
        cents_to_usd("amount").alias("amount_usd"),
        F.col("effective").cast("timestamp").alias("effective"),
        "due_date", "overdue_date", "approved", "is_settled", "is_cancelled", "modified_at",
    )


def deposit_history(deposits: DataFrame) -> DataFrame:
    """Every distinct deposit version with its amount in USD; text as stored."""
    return distinct_versions(deposits).select(
        "id", "version", "_row_id", "deposit_account_id", "public_id", "status", "reference",
        cents_to_usd("amount").alias("amount_usd"), "modified_at",
    )


def withdrawal_history(withdrawals: DataFrame) -> DataFrame:
    """Every distinct withdrawal version with amount in USD and its approval flags."""
    return distinct_versions(withdrawals).select(
        "id", "version", "_row_id", "deposit_account_id", "public_id", "status", "approved", "is_confirmed",
        "is_cancelled", cents_to_usd("amount").alias("amount_usd"), "modified_at",
    )


def obligation_aging(obligations: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Current obligations aged at ``as_of`` (UTC).

    overdue: due and overdue dates reached, not completed, not defaulted,
    amount positive; any NULL makes it false. overdue_days: whole days
    since the overdue date, 0 when not overdue.
    """
    at = as_of_timestamp(as_of)
    o = current_rows(obligations)
    overdue = (
        (F.col("due_date") <= at) & (F.col("overdue_date") <= at)
        & ~F.coalesce(F.col("is_completed"), F.lit(False))
        & ~F.coalesce(F.col("is_defaulted_recorded"), F.lit(False))
        & (F.col("amount") > 0)
    )
    overdue = F.coalesce(overdue, F.lit(False))
    days = F.when(overdue, F.greatest(whole_days(F.col("overdue_date"), at), F.lit(0))).otherwise(F.lit(0))
    return o.select(
        F.col("id").alias("obligation_id"),
        F.col("beneficiary_id").alias("facility_id"),
        "obligation_type",
        cents_to_usd("amount").alias("amount_usd"),
        cents_to_usd("due_amount").alias("due_amount_usd"),
        cents_to_usd("overdue_amount").alias("overdue_amount_usd"),
        cents_to_usd("defaulted_amount").alias("defaulted_amount_usd"),
        "due_date", "overdue_date",
        overdue.alias("overdue"),
        days.cast("int").alias("overdue_days"),
    )

