"""Credit analytics: facility figures, the loan book, delinquency, reserves and cash flows.

All facility-level figures are computed as grouped aggregates keyed by the
facility id (partial aggregation runs map-side, so a facility with very
many children never lands in one task whole) and joined back on that same
key. Every join here is on the facility id, so after the first exchange
Spark keeps one hash partitioning for the rest of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_schemas as js
from ledgerline.functions.money import BTC, USD, btc_value_usd, cents_to_usd, sats_to_btc, try_ratio, usd_sum
from ledgerline.operators.entities import as_of_date, facility_terms, obligation_aging
from ledgerline.operators.relational import running_total
from ledgerline.operators.versioning import current_rows

# Regulator's reserve bands by days overdue, inclusive at both ends:
# (category, reserve percent, first day, last day).
RESERVE_BANDS: tuple[tuple[str, str, int, int], ...] = (
    ("A1", "0.00", 0, 7),
    ("A2", "1.00", 8, 30),
    ("B", "5.00", 31, 60),
    ("C1", "15.00", 61, 90),
    ("C2", "25.00", 91, 120),
    ("D1", "50.00", 121, 150),
    ("D2", "75.00", 151, 180),
    ("E", "100.00", 181, 50000),
)

# Loan status bands by days overdue, inclusive: (status, first day, last day).
LOAN_STATUS_BANDS: tuple[tuple[str, int, int], ...] = (
    ("Current - current", -50000, 0),
    ("Current - past due", 1, 90),
    ("Passed", 91, 50000),
)

INTEREST_FLOW = "projected_interest_cash_flow"
PRINCIPAL_FLOW = "projected_principal_cash_flow"


def _sql_literal(v: object) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def band_lookup(value: Column | str, bands: Sequence[tuple], default: str | None = None) -> list[Column]:
    """Inclusive range lookup of ``value`` in a short band list, as ``CASE`` expressions.

    Returns one column per payload field of the bands (all fields except
    the two trailing bounds). The band list is a fixed, tiny lookup, so a
    conditional expression replaces a nested-loop join and stays inside
    generated code. ``value`` is a column name (or a Column); ``default`` is
    the text given outside every band (NULL when omitted).
    """
    if isinstance(value, Column):
        outs = []
        for i in range(len(bands[0]) - 2):
            expr = None
            for band in bands:
                cond = value.between(band[-2], band[-1])
                expr = F.when(cond, F.lit(band[i])) if expr is None else expr.when(cond, F.lit(band[i]))
            outs.append(expr.otherwise(F.lit(default)) if default is not None else expr)
        return outs
    name = "`" + value.replace("`", "``") + "`"
    outs = []
    for i in range(len(bands[0]) - 2):
        whens = " ".join(f"WHEN {name} BETWEEN {b[-2]} AND {b[-1]} THEN {_sql_literal(b[i])}" for b in bands)
        tail = f" ELSE {_sql_literal(default)}" if default is not None else ""
        outs.append(F.expr(f"CASE {whens}{tail} END"))
    return outs


def current_facilities(facilities: DataFrame) -> DataFrame:
    """Current facility rows with term fields (maturity, rate, cycle type) unpacked."""
    return facility_terms(current_rows(facilities))


def allocation_totals(allocations: DataFrame) -> DataFrame:
    """Per facility: paid interest and principal and the latest payment date of each kind."""
    return paid_totals(current_rows(allocations))


def paid_totals(current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same from current allocations, for each value of ``by``."""
    a = current.withColumn("_usd", cents_to_usd("amount"))
    is_interest = F.col("obligation_type") == "Interest"
    is_principal = F.col("obligation_type") == "Disbursal"
    return a.groupBy(*by, F.col("beneficiary_id").alias("facility_id")).agg(
        usd_sum(F.when(is_interest, F.col("_usd"))).alias("interest_paid_usd"),
        usd_sum(F.when(is_principal, F.col("_usd"))).alias("principal_paid_usd"),
        F.max(F.when(is_interest, F.col("effective"))).alias("last_interest_payment"),
        F.max(F.when(is_principal, F.col("effective"))).alias("last_principal_payment"),
    )


def posted_interest(accruals: DataFrame) -> DataFrame:
    """Per facility: interest posted by its current accrual cycles."""
    return posted_totals(current_rows(accruals))


def posted_totals(current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same from current accrual cycles, for each value of ``by``."""
    return current.filter(F.col("is_interest_accruals_posted")).groupBy(*by, "facility_id").agg(usd_sum(cents_to_usd("total")).alias("interest_incurred_usd"))


def facility_summary(facilities: DataFrame, disbursals: DataFrame, accruals: DataFrame,
                     allocations: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Per activated facility: settled disbursals, posted interest, payments, collateral change, matured."""
    fac = current_facilities(facilities).filter(F.col("activated_at").isNotNull())
    settled = (current_rows(disbursals).filter(F.col("is_settled"))
               .groupBy("facility_id").agg(usd_sum(cents_to_usd("amount")).alias("total_disbursed_usd")))
    collateral_changes = (facilities.filter(F.col("event_type") == "collateralization_state_changed")
                          .groupBy(F.col("id").alias("facility_id"))
                          .agg(F.max("modified_at").alias("last_collateral_change")))
    zero = F.lit(0).cast(USD)
    out = (fac.select(F.col("id").alias("facility_id"), "customer_id", "maturity")
           .join(settled, "facility_id", "left")
           .join(posted_interest(accruals), "facility_id", "left")
           .join(allocation_totals(allocations), "facility_id", "left")
           .join(collateral_changes, "facility_id", "left"))
    return out.select(
        "facility_id", "customer_id",
        F.coalesce("total_disbursed_usd", zero).alias("total_disbursed_usd"),
        F.coalesce("interest_incurred_usd", zero).alias("interest_incurred_usd"),
        F.coalesce("interest_paid_usd", zero).alias("interest_paid_usd"),
        F.coalesce("principal_paid_usd", zero).alias("principal_paid_usd"),
        "last_interest_payment", "last_principal_payment", "last_collateral_change", "maturity",
        (F.col("maturity") < as_of_date(as_of)).alias("matured"),
    )


def loan_book(facilities: DataFrame, disbursals: DataFrame, accruals: DataFrame,
              allocations: DataFrame, payment_split: str = "allocations") -> DataFrame:
    """One row per settled disbursal of an activated facility, with facility figures split onto it.

    share = disbursed / facility total; collateral and principal paid are
    split by share. Interest incurred and paid are split by
    share x days from the loan's effective date to the facility's last
    interest payment, normalised over the facility. NULL figures become 0.

    ``payment_split="allocations"`` takes interest and principal paid from
    the payment allocations by obligation type; ``"none"`` reproduces the
    established figures, where a payment's interest and principal parts are
    always 0 (no payment dates, every balance equals its disbursed amount).
    """
    if payment_split not in ("allocations", "none"):
        raise ValueError(f"unknown payment_split {payment_split!r}")
    updated = facilities.groupBy(F.col("id").alias("facility_id")).agg(F.max("modified_at").alias("collateral_updated_at"))
    paid = allocation_totals(allocations)
    if payment_split == "none":
        paid = paid.select("facility_id", *[F.lit(None).cast(t).alias(c) for c, t in
                                            (("interest_paid_usd", USD), ("principal_paid_usd", USD),
                                             ("last_interest_payment", "date"), ("last_principal_payment", "date"))])
    return book_of(current_rows(facilities), current_rows(disbursals), posted_interest(accruals), paid).join(
        updated, "facility_id").select(*BOOK_COLUMNS, "collateral_updated_at")


BOOK_COLUMNS = ("disbursal_id", "facility_id", "customer_id", "effective", "maturity", "annual_rate",
                "accrual_cycle_interval", "disbursed_usd", "share", "collateral_usd", "principal_paid_usd",
                "interest_incurred_usd", "interest_paid_usd")


def book_of(facilities: DataFrame, disbursals: DataFrame, posted: DataFrame, paid: DataFrame,
            by: Sequence[str] = ()) -> DataFrame:
    """The loan book from current facilities and disbursals and the facilities' totals, for each value of ``by``."""
    key = [*by, "facility_id"]
    fac = facility_terms(facilities.filter(F.col("activated_at").isNotNull())).select(
        *by, F.col("id").alias("facility_id"), "customer_id", "maturity", "annual_rate", "accrual_cycle_interval",
        btc_value_usd("collateral", "price").alias("_collateral_value"))
    settled = disbursals.filter(F.col("is_settled")).select(
        *by, F.col("id").alias("disbursal_id"), "facility_id", "effective", cents_to_usd("amount").alias("disbursed_usd"))
    # With the last payment's day number p and a loan's own e, the sum of disbursed x (p - e) over a facility
    # follows from two sums over its loans, so the loans are read once more only to be grouped.
    day = F.datediff("effective", F.lit("1970-01-01").cast("date"))
    totals = settled.groupBy(*key).agg(
        F.sum("disbursed_usd").alias("_disbursed"),
        F.sum(F.when(day.isNotNull(), F.col("disbursed_usd"))).alias("_dated"),
        F.sum(F.col("disbursed_usd") * day).alias("_disbursed_day"))
    last = F.datediff("last_interest_payment", F.lit("1970-01-01").cast("date"))
    figures = (fac.join(totals, key).join(paid, key, "left").join(posted, key, "left")
               .withColumn("_disbursed_days", last * F.col("_dated") - F.col("_disbursed_day")))
    days = F.datediff(F.col("last_interest_payment"), F.col("effective"))
    step = (settled.join(figures, key)
            .withColumn("share", try_ratio(F.col("disbursed_usd"), F.col("_disbursed")))
            .withColumn("_interest_share", F.when(F.col("share").isNotNull(), try_ratio(
                F.col("disbursed_usd") * days, F.col("_disbursed_days")))))

    def split(share: str, value: str) -> Column:
        return F.coalesce(F.col(share) * F.col(value).cast("double"), F.lit(0.0))

    return step.select(
        *by, "disbursal_id", "facility_id", "customer_id", "effective", "maturity", "annual_rate",
        "accrual_cycle_interval", "disbursed_usd", "share",
        split("share", "_collateral_value").alias("collateral_usd"),
        split("share", "principal_paid_usd").alias("principal_paid_usd"),
        split("_interest_share", "interest_incurred_usd").alias("interest_incurred_usd"),
        split("_interest_share", "interest_paid_usd").alias("interest_paid_usd"))


def facility_delinquency(obligations: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Per facility with overdue obligations: earliest overdue date and most days, by type."""
    aged = obligation_aging(obligations, as_of).filter(F.col("overdue_days") > 0)
    principal = F.col("obligation_type") == "Disbursal"
    interest = F.col("obligation_type") == "Interest"
    out = aged.groupBy("facility_id").agg(
        F.min(F.when(principal, F.col("overdue_date"))).alias("principal_overdue_since"),
        F.max(F.when(principal, F.col("overdue_days"))).alias("principal_days"),
        F.min(F.when(interest, F.col("overdue_date"))).alias("interest_overdue_since"),
        F.max(F.when(interest, F.col("overdue_days"))).alias("interest_days"),
    )
    return out.withColumn(
        "days_overdue",
        F.greatest(F.coalesce("principal_days", F.lit(0)), F.coalesce("interest_days", F.lit(0))).cast("int"),
    )


def unmatured(loans: DataFrame, as_of: str) -> DataFrame:
    """Loans whose maturity is known and not before the ``as_of`` date."""
    return loans.filter(F.col("maturity").isNotNull() & (F.col("maturity") >= as_of_date(as_of)))


RESERVE_COLUMNS = ("disbursal_id", "facility_id", "balance_usd", "collateral_usd", "net_risk_usd", "days_overdue",
                   "category", "reserve_rate", "reserve_usd")


def reserve_positions(loans: DataFrame, delinquency: DataFrame, as_of: str = "2026-01-01",
                      unmatured_only: bool = True) -> DataFrame:
    """The loan book with reserve figures added to every loan's own columns.

    balance = disbursed + interest incurred - interest paid - principal paid;
    net risk = balance - collateral (may be negative); every loan inherits
    its facility's days overdue (0 when none); reserve = band rate x
    max(0, net risk). Reports that need both the book and the reserves read
    this one frame, so the book is computed once.
    """
    book = unmatured(loans, as_of) if unmatured_only else loans
    balance = (F.col("disbursed_usd").cast("double") + F.col("interest_incurred_usd")
               - F.col("interest_paid_usd") - F.col("principal_paid_usd"))
    out = (book.join(delinquency.select("facility_id", "days_overdue"), "facility_id", "left")
           .withColumn("days_overdue", F.coalesce("days_overdue", F.lit(0)).cast("int"))
           .withColumn("balance_usd", balance)
           .withColumn("net_risk_usd", F.col("balance_usd") - F.col("collateral_usd")))
    category, rate = band_lookup("days_overdue", RESERVE_BANDS)
    return out.withColumns({
        "category": category,
        "reserve_rate": rate.cast("decimal(5,2)"),
        "reserve_usd": rate.cast("double") / 100 * F.greatest(F.col("net_risk_usd"), F.lit(0.0)),
    })


def loan_reserves(loans: DataFrame, delinquency: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Reserve per unmatured loan: balance, net risk over collateral, band and reserve."""
    return reserve_positions(loans, delinquency, as_of).select(*RESERVE_COLUMNS)


def projected_cash_flows(loans: DataFrame, daily_periods: bool = False) -> DataFrame:
    """Monthly projected interest (360-day year) and one principal row per loan.

    Interest rows run per calendar month from the loan's effective month to
    its maturity month, each clipped to the loan's dates. Cycles of type
    ``end_of_day`` step per day to the end of the maturity month and carry
    their month's figures, so months repeat (as in the established projections);
    ``daily_periods=True`` gives those cycles one-day periods instead.
    """
    start = F.col("effective")
    end = F.col("maturity")
    end_of_end_month = F.last_day(end)
    daily = F.coalesce(F.col("accrual_cycle_interval") == "end_of_day", F.lit(False))
    steps = F.when(
        start.isNotNull() & end.isNotNull() & (F.trunc(start, "month") <= F.trunc(end, "month")),
        F.when(daily, F.sequence(start, end_of_end_month, F.expr("INTERVAL 1 DAY")))
        .otherwise(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))),
    ).otherwise(F.array().cast("array<date>"))
    base = loans.select("disbursal_id", "facility_id", "effective", "maturity", "annual_rate",
                        "accrual_cycle_interval", "disbursed_usd")
    month = F.col("_step")
    one_day = F.lit(daily_periods) & daily
    interest = (base.withColumn("_step", F.explode(steps))
                .withColumn("period_start", F.when(one_day, month)
                            .otherwise(F.greatest(F.trunc(month, "month"), start)))
                .withColumn("period_end", F.when(one_day, month).otherwise(F.least(F.last_day(month), end))))
    days = (F.datediff(F.col("period_end"), F.col("period_start")) + 1).cast("int")
    interest = interest.select(
        "disbursal_id", "facility_id", F.lit(INTEREST_FLOW).alias("flow_type"), "period_start", "period_end",
        days.alias("days"),
        (F.col("disbursed_usd").cast("double") * F.col("annual_rate").cast("double") / 100 / 360 * days)
        .alias("amount_usd"),
    )
    principal = base.select(
        "disbursal_id", "facility_id", F.lit(PRINCIPAL_FLOW).alias("flow_type"),
        start.alias("period_start"), end.alias("period_end"),
        (F.datediff(end, start) + 1).cast("int").alias("days"),
        F.col("disbursed_usd").cast("double").alias("amount_usd"),
    )
    return interest.unionByName(principal)


def projected_balance(cash_flows: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """One row of twelve monthly totals of projected flows ending in the ``as_of`` year."""
    year = F.year(as_of_date(as_of))
    in_year = F.year("period_end") == year
    months = [
        F.coalesce(F.sum(F.when(in_year & (F.month("period_end") == m), F.col("amount_usd"))), F.lit(0.0))
        .alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return cash_flows.agg(*months).select(
        F.lit("TODO").alias("label_a"), F.lit("TODO").alias("label_b"), *[f"m{m:02d}" for m in range(1, 13)]
    )


def running_disbursed(disbursals: DataFrame) -> DataFrame:
    """Running total of settled disbursals per facility by effective date; equal dates share a total.

    Amounts are first summed per (facility, date) with a map-side partial
    aggregate; the running window then runs over those daily totals, which
    are few per facility however many disbursals a facility has. The totals
    join back to the disbursals on (facility, date).
    """
    loans = (current_rows(disbursals).filter(F.col("is_settled"))
             .select(F.col("id").alias("disbursal_id"), "facility_id", "effective",
                     cents_to_usd("amount").alias("amount_usd")))
    out = running_total(loans, ["facility_id"], "effective", "amount_usd", "running_usd")
    return out.select("disbursal_id", "facility_id", "effective", "amount_usd",
                      F.col("running_usd").cast(USD).alias("running_usd"))


def payment_summary(allocations: DataFrame) -> DataFrame:
    """Per payment: allocated total, latest effective, first created, last modified, obligation types."""
    a = current_rows(allocations).filter(F.col("payment_id").isNotNull())
    return a.groupBy("payment_id").agg(
        F.min("beneficiary_id").alias("facility_id"),
        usd_sum(cents_to_usd("amount")).alias("allocated_usd"),
        F.max("effective").alias("last_effective"),
        F.min("created_at").alias("first_created_at"),
        F.max("modified_at").alias("last_modified_at"),
        F.array_sort(F.collect_set("obligation_type")).alias("obligation_types"),
    )


def payment_history(payments: DataFrame, facilities: DataFrame) -> DataFrame:
    """Payments with the customer of their facility (NULL when the facility is unknown)."""
    fac = current_rows(facilities).select(F.col("id").alias("facility_id"), "customer_id")
    return payments.join(fac, "facility_id", "left").select(
        "payment_id", "facility_id", "customer_id", "allocated_usd", "last_effective", "first_created_at",
        "last_modified_at")


def active_loans(facilities: DataFrame, disbursals: DataFrame) -> DataFrame:
    """Facilities flagged not matured, with count and sum of all their current disbursals."""
    fac = current_rows(facilities).filter(F.col("is_matured") == F.lit(False))
    d = current_rows(disbursals).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("disbursal_count"), usd_sum(cents_to_usd("amount")).alias("disbursed_usd"))
    return (fac.select(F.col("id").alias("facility_id"), "customer_id", "activated_at")
            .join(d, "facility_id", "left")
            .select("facility_id", "customer_id", "activated_at", "disbursal_count", "disbursed_usd"))


def latest_price(facilities: DataFrame) -> DataFrame:
    """One row: the newest non-null price over all facility versions (ties to larger _row_id)."""
    priced = facilities.filter(F.col("price").isNotNull())
    return priced.agg(F.max_by("price", F.struct("modified_at", "_row_id")).alias("_latest_price"))


def collateral_at_latest_price(facilities: DataFrame) -> DataFrame:
    """Each facility's current collateral valued at the single newest price seen."""
    price = latest_price(facilities).select(cents_to_usd("_latest_price").alias("latest_price_usd"))
    fac = current_rows(facilities).select(F.col("id").alias("facility_id"),
                                          sats_to_btc("collateral").alias("collateral_btc"))
    # The price side is a global aggregate: exactly one row by construction.
    out = fac.crossJoin(F.broadcast(price))
    return out.select("facility_id", F.col("collateral_btc").cast(BTC), "latest_price_usd",
                      (F.col("collateral_btc") * F.col("latest_price_usd")).cast("double").alias("value_usd"))


def collateral_watchlist(facilities: DataFrame) -> DataFrame:
    """Each activated facility's CVL at the newest price against its own CVL thresholds.

    CVL = collateral value at the newest price / facility amount x 100 (NULL
    on a zero or missing amount or price). The state is ``liquidation``
    below the liquidation CVL, ``margin_call`` below the margin-call CVL,
    ``below_initial`` below the initial CVL, otherwise ``ok``; NULL when the
    CVL or the terms are unknown.
    """
    price = F.broadcast(latest_price(facilities))
    fac = current_facilities(facilities).filter(F.col("activated_at").isNotNull())
    terms = js.parse("terms", js.TERMS)
    cvl = try_ratio(F.expr("CAST(CAST(collateral AS DECIMAL(20,0)) / 100000000 AS DECIMAL(18,8)) * "
                           "CAST(CAST(_latest_price AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2))"),
                    cents_to_usd("amount")) * 100
    out = fac.crossJoin(price).select(
        F.col("id").alias("facility_id"), "customer_id", cents_to_usd("amount").alias("amount_usd"),
        sats_to_btc("collateral").alias("collateral_btc"), cents_to_usd("_latest_price").alias("latest_price_usd"),
        cvl.alias("cvl"),
        terms.getField("initial_cvl").cast("double").alias("initial_cvl"),
        terms.getField("margin_call_cvl").cast("double").alias("margin_call_cvl"),
        terms.getField("liquidation_cvl").cast("double").alias("liquidation_cvl"))
    state = (F.when(F.col("cvl").isNull() | F.col("liquidation_cvl").isNull(), F.lit(None).cast("string"))
             .when(F.col("cvl") < F.col("liquidation_cvl"), F.lit("liquidation"))
             .when(F.col("cvl") < F.col("margin_call_cvl"), F.lit("margin_call"))
             .when(F.col("cvl") < F.col("initial_cvl"), F.lit("below_initial"))
             .otherwise(F.lit("ok")))
    return out.withColumn("state", state)
