"""Worked examples and edge cases of the loan book, reserves, aging and cash flows."""

import json

import pytest

from builders import d, table, ts
from ledgerline.operators import credit, entities

TERMS = json.dumps({"annual_rate": 12.0, "duration": {"type": "months", "value": 24},
                    "accrual_cycle_interval": {"type": "end_of_month"}})


@pytest.fixture()
def two_loans(spark):
    """One facility with two loans of 6,000 and 4,000; collateral worth 5,000; 200 posted interest.

    A payment on 2024-03-01 puts 100 on interest and 1,000 on principal.
    """
    facilities = table(spark, "facility_versions", [
        # 0.1 BTC at 50,000.00 USD per BTC = 5,000.00 USD of collateral
        {"id": "f1", "version": 1, "activated_at": ts("2024-01-01 00:00:00"), "collateral": 10_000_000,
         "price": 5_000_000, "terms": TERMS, "customer_id": "c1", "amount": 1_000_000},
        # an older version with a later timestamp must not win over the higher version
        {"id": "f1", "version": 0, "modified_at": ts("2030-01-01 00:00:00"), "collateral": 1, "price": 1},
    ])
    disbursals = table(spark, "disbursal_versions", [
        {"id": "d1", "facility_id": "f1", "amount": 600_000, "effective": d("2024-01-01"), "is_settled": True},
        {"id": "d2", "facility_id": "f1", "amount": 400_000, "effective": d("2024-01-31"), "is_settled": True},
        {"id": "d3", "facility_id": "f1", "amount": 999_999, "effective": d("2024-01-31"), "is_settled": False},
    ])
    accruals = table(spark, "accrual_versions", [
        {"id": "a1", "facility_id": "f1", "total": 20_000, "is_interest_accruals_posted": True},
        {"id": "a2", "facility_id": "f1", "total": 55_555, "is_interest_accruals_posted": False},
    ])
    allocations = table(spark, "allocation_versions", [
        {"id": "p1", "beneficiary_id": "f1", "amount": 10_000, "obligation_type": "Interest",
         "effective": d("2024-03-01"), "payment_id": "pay1"},
        {"id": "p2", "beneficiary_id": "f1", "amount": 100_000, "obligation_type": "Disbursal",
         "effective": d("2024-03-01"), "payment_id": "pay1"},
    ])
    return facilities, disbursals, accruals, allocations


def test_loan_book_splits_by_share_and_interest_days(two_loans):
    book = {r.disbursal_id: r for r in credit.loan_book(*two_loans).collect()}
    assert set(book) == {"d1", "d2"}
    assert book["d1"].share == pytest.approx(0.6)
    assert book["d2"].share == pytest.approx(0.4)
    assert book["d1"].collateral_usd == pytest.approx(3000.0)
    assert book["d1"].principal_paid_usd == pytest.approx(600.0)
    # 60 and 30 days to the last interest payment: weights 36 and 12, shares 0.75 and 0.25
    assert book["d1"].interest_incurred_usd == pytest.approx(150.0)
    assert book["d2"].interest_paid_usd == pytest.approx(25.0)


def test_reserve_worked_example(spark, two_loans):
    facilities = two_loans[0]
    obligations = table(spark, "obligation_versions", [
        # overdue 45 days at 2024-03-16 00:00 -> band B (5%)
        {"id": "o1", "beneficiary_id": "f1", "amount": 100, "obligation_type": "Disbursal",
         "due_date": ts("2024-01-01 00:00:00"), "overdue_date": ts("2024-01-31 00:00:00")},
    ])
    book = credit.loan_book(*two_loans)
    late = credit.facility_delinquency(obligations, "2024-03-16 00:00:00")
    res = {r.disbursal_id: r for r in credit.loan_reserves(book, late, "2024-03-16").collect()}
    assert facilities.count() == 2
    d1 = res["d1"]
    assert d1.balance_usd == pytest.approx(5475.0)
    assert d1.net_risk_usd == pytest.approx(2475.0)
    assert (d1.days_overdue, d1.category, float(d1.reserve_rate)) == (45, "B", 5.0)
    assert d1.reserve_usd == pytest.approx(123.75)
    assert res["d2"].reserve_usd == pytest.approx(81.25)


def test_reserve_band_edges(spark):
    rows = [{"id": f"o{days}", "beneficiary_id": f"f{days}", "amount": 1, "obligation_type": "Interest",
             "due_date": ts("2023-01-01 00:00:00"), "overdue_date": ts("2025-01-01 00:00:00")}
            for days in (0,)]
    obligations = table(spark, "obligation_versions", rows)
    aged = entities.obligation_aging(obligations, "2025-01-01 23:00:00").first()
    # 23 hours overdue is still 0 whole days
    assert (aged.overdue, aged.overdue_days) == (True, 0)
    from pyspark.sql import functions as F
    edges = spark.createDataFrame([(v,) for v in (0, 7, 8, 30, 31, 60, 61, 90, 91, 120, 121, 150, 151, 180, 181,
                                                  50000, 50001)], "days int")
    category, rate = credit.band_lookup(F.col("days"), credit.RESERVE_BANDS)
    got = {r.days: (r.c, r.r) for r in edges.select("days", category.alias("c"), rate.alias("r")).collect()}
    assert got[7] == ("A1", "0.00") and got[8] == ("A2", "1.00") and got[181] == ("E", "100.00")
    assert got[50001] == (None, None)


def test_aging_excludes_completed_defaulted_zero_and_undated(spark):
    base = {"beneficiary_id": "f", "obligation_type": "Interest", "due_date": ts("2024-01-01 00:00:00"),
            "overdue_date": ts("2024-01-10 00:00:00"), "amount": 5}
    rows = [dict(base, id="ok"), dict(base, id="done", is_completed=True),
            dict(base, id="defaulted", is_defaulted_recorded=True), dict(base, id="zero", amount=0),
            dict(base, id="undated", overdue_date=None)]
    aged = {r.obligation_id: (r.overdue, r.overdue_days)
            for r in entities.obligation_aging(table(spark, "obligation_versions", rows), "2024-02-09").collect()}
    assert aged == {"ok": (True, 30), "done": (False, 0), "defaulted": (False, 0), "zero": (False, 0),
                    "undated": (False, 0)}


def test_cash_flow_worked_example(spark):
    loans = spark.createDataFrame(
        [("d1", "f1", d("2024-01-15"), d("2024-03-15"), "12.000000", "end_of_month", "10000.00")],
        "disbursal_id string, facility_id string, effective date, maturity date, annual_rate string, "
        "accrual_cycle_interval string, disbursed_usd string",
    ).selectExpr("disbursal_id", "facility_id", "effective", "maturity", "cast(annual_rate as decimal(12,6)) annual_rate",
                 "accrual_cycle_interval", "cast(disbursed_usd as decimal(18,2)) disbursed_usd")
    rows = sorted(credit.projected_cash_flows(loans).collect(), key=lambda r: (r.flow_type, r.period_start))
    interest = [r for r in rows if r.flow_type == credit.INTEREST_FLOW]
    assert [r.days for r in interest] == [17, 29, 15]
    assert [round(r.amount_usd, 2) for r in interest] == [56.67, 96.67, 50.0]
    principal = [r for r in rows if r.flow_type == credit.PRINCIPAL_FLOW]
    assert len(principal) == 1 and principal[0].amount_usd == 10000.0


def test_cash_flow_start_after_maturity_and_daily_cycle(spark):
    loans = spark.createDataFrame(
        [("late", "f", d("2024-05-01"), d("2024-04-30"), "daily", "end_of_month"),
         ("daily", "f", d("2024-02-27"), d("2024-02-28"), "daily", "end_of_day")],
        "disbursal_id string, facility_id string, effective date, maturity date, x string, accrual_cycle_interval string",
    ).selectExpr("disbursal_id", "facility_id", "effective", "maturity", "cast(12 as decimal(12,6)) annual_rate",
                 "accrual_cycle_interval", "cast(1000 as decimal(18,2)) disbursed_usd")
    rows = credit.projected_cash_flows(loans).collect()
    late = [r for r in rows if r.disbursal_id == "late"]
    assert [r.flow_type for r in late] == [credit.PRINCIPAL_FLOW]
    daily = [r for r in rows if r.disbursal_id == "daily" and r.flow_type == credit.INTEREST_FLOW]
    # one row per day from the start to the end of February (a leap month), each carrying the month's figures
    assert len(daily) == 3 and {r.days for r in daily} == {2}


def test_zero_total_disbursed_gives_null_share_and_zero_figures(spark):
    facilities = table(spark, "facility_versions", [
        {"id": "f", "activated_at": ts("2024-01-01 00:00:00"), "terms": TERMS, "collateral": 1, "price": 1}])
    disbursals = table(spark, "disbursal_versions", [
        {"id": "d", "facility_id": "f", "amount": 0, "effective": d("2024-01-02"), "is_settled": True}])
    empty = table(spark, "accrual_versions", [])
    none = table(spark, "allocation_versions", [])
    row = credit.loan_book(facilities, disbursals, empty, none).first()
    assert row.share is None and row.collateral_usd == 0.0 and row.interest_paid_usd == 0.0


def test_payment_split_none_reproduces_zero_payments(two_loans):
    book = {r.disbursal_id: r for r in credit.loan_book(*two_loans, payment_split="none").collect()}
    assert book["d1"].principal_paid_usd == 0.0 and book["d1"].interest_paid_usd == 0.0
    assert book["d1"].interest_incurred_usd == 0.0


def test_daily_periods_gives_one_day_rows(spark):
    loans = spark.createDataFrame(
        [("daily", "f", d("2024-02-27"), d("2024-02-28"), "end_of_day")],
        "disbursal_id string, facility_id string, effective date, maturity date, accrual_cycle_interval string",
    ).selectExpr("*", "cast(36 as decimal(12,6)) annual_rate", "cast(1000 as decimal(18,2)) disbursed_usd")
    rows = [r for r in credit.projected_cash_flows(loans, daily_periods=True).collect()
            if r.flow_type == credit.INTEREST_FLOW]
    assert sorted((r.period_start.day, r.days) for r in rows) == [(27, 1), (28, 1), (29, 1)]
    assert rows[0].amount_usd == pytest.approx(1.0)


def test_layout_renders_money_dates_and_widths(spark):
    from ledgerline.operators import layout

    df = spark.createDataFrame([(-1.005, 2.675, None, d("2024-03-05"), "12-34-56789012345678", "áéíóúáéíóú!")],
                               "a double, b double, c double, day date, nit string, name string")
    r = layout.apply_layout(df, [("a", "money", None), ("b", "money", None), ("c", "money", None),
                                 ("day", "date", None), ("day", "compact", None), ("nit", "nodash", 14),
                                 ("name", "text", 10)]).collect()[0]
    assert r[0] == "-1.01" and r[1] == "2.68" and r[2] is None
    assert r[3] == "2024-03-05" and r[4] == "20240305"
    assert r[5] == "12345678901234" and r[6] == "áéíóúáéíóú"


def test_loan_statement_shows_each_payment_once_and_lowers_the_balance(spark):
    from ledgerline.operators import reports

    loans = spark.createDataFrame(
        [("d1", "f", "c", d("2024-01-01"), d("2025-01-01"), 100), ("d2", "f", "c", d("2024-02-01"), d("2025-01-01"), 200)],
        "disbursal_id string, facility_id string, customer_id string, effective date, maturity date, disbursed_usd int"
    ).selectExpr("* EXCEPT (disbursed_usd)", "CAST(disbursed_usd AS DECIMAL(18,2)) AS disbursed_usd",
                 "CAST(12 AS DECIMAL(12,6)) AS annual_rate")
    disbursals = table(spark, "disbursal_versions", [{"id": "d1", "obligation_id": "o1"}, {"id": "d2", "obligation_id": "o2"}])
    paid = {"payment_id": "p", "beneficiary_id": "f", "effective": d("2024-03-01")}
    allocations = table(spark, "allocation_versions", [
        {"id": "a1", "obligation_id": "o2", "obligation_type": "Disbursal", "amount": 5000, **paid},
        {"id": "a2", "obligation_id": "i1", "obligation_type": "Interest", "amount": 500, **paid}])
    late = spark.createDataFrame([], "facility_id string, days_overdue int")
    names = spark.createDataFrame([("c", "Ana Paz")], "customer_id string, borrower_name string")
    rows = reports.loan_statement(loans, allocations, disbursals, late, names).orderBy("entry_date").collect()
    assert [(r.entry_type, r.disbursal_id, r.amount_usd, r.principal_balance_usd) for r in rows] == [
        ("disbursement", "d1", 100, 100), ("disbursement", "d2", 200, 300), ("payment", "d2", 55, 250)]
    assert (rows[2].principal_usd, rows[2].interest_usd, rows[2].borrower_name) == (50, 5, "Ana Paz")
