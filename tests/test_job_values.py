"""Whole jobs on small made-up tables, with every figure worked out by hand."""

import datetime as dt
import json
import os

import pytest

from builders import table, ts
from ledgerline.operators import reports
from ledgerline.plans import ledger
from ledgerline.plans import reports as report_jobs
from ledgerline.sources.tables import raw_schema
from test_ledger import members, snapshot


def line(number, file_name, no, text):
    return number, file_name, no, text


@pytest.fixture()
def books(spark, tmp_path):
    """A chart of three coded sets under one root, and layouts that list them plainly and with spaces."""
    sets = [("Assets", "11"), ("Income", "6110020100"), ("Equity", "31")]
    rows = [{"account_set_id": None, "member_id": "Root", "member_type": "AccountSet", "member_code": "1", "member_name": "Root"}]
    rows += [{"account_set_id": "Root", "member_id": name, "member_type": "AccountSet", "member_code": code, "member_name": name}
             for name, code in sets]
    rows += [{"account_set_id": name, "member_id": f"{name}-1", "member_type": "Account",
              "normal_balance_type": "debit" if name == "Assets" else "credit"} for name, _ in sets]
    members(spark, rows).write.parquet(str(tmp_path / "ledger_members.parquet"))
    table(spark, "balance_history", [snapshot("Assets-1", "USD", "900", "100"), snapshot("Income-1", "USD", "5", "305"),
                                     snapshot("Equity-1", "USD", "0", "500")]).write.parquet(str(tmp_path / "balance_history.parquet"))
    header = "order_by,title,account_codes"
    lines = []
    for name, texts in {
        "balance_sheet_layout": ['100,Assets,"[""11"", ""11""]"', '200,"Assets, equity","[""11"", ""31""]"', "300,Nothing,[]"],
        "income_statement_layout": ['100,Spaced,"[""6110 02 0100""]"', '200,Plain,"[""6110020100""]"', '300,Other,"[""6110""]"'],
        "cash_flow_layout": ['100,Cash,"[""11""]"'],
        "equity_layout": ['100,Capital,"[""31""]"'],
    }.items():
        lines += [line(len(lines) + i, name, i, text) for i, text in enumerate([header, *texts])]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(
        str(tmp_path / "lookup_lines.parquet"))
    return str(tmp_path)


def test_statements_add_up_their_codes(spark, books):
    def totals(frame):
        return [(r["line_no"], r["title"], float(r["total"])) for r in frame.collect()]

    assert totals(ledger.balance_sheet(spark, books)) == [(100, "Assets", 800), (200, "Assets, equity", 1300), (300, "Nothing", 0)]
    assert totals(ledger.income_statement(spark, books)) == [(100, "Spaced", 300), (200, "Plain", 300), (300, "Other", 0)]
    assert totals(ledger.cash_flow_statement(spark, books)) == [(100, "Cash", 800)]


def test_chart_of_accounts_names_each_set_and_its_parent(spark, books):
    found = {r["set_id"]: r.asDict() for r in ledger.chart_of_accounts(spark, books).collect()}
    assert set(found) == {"Root", "Assets", "Income", "Equity"}
    assert found["Assets"]["parent_set_id"] == "Root" and "1.1" in found["Assets"].values()


@pytest.fixture()
def exchange(spark, tmp_path):
    """Made-up exchange replies: one of each kind, one repeated page, a failure and a cut-off body."""
    page = [[1, 1_700_000_000_000, 0.5, 42000.5], [2, 1_700_000_001_000, -1, 42001]]
    bodies = [("ticker", 200, list(range(1, 11))), ("trades", 200, page), ("trades", 200, page), ("trades", 429, {"error": "wait"}),
              ("trades", 200, "[[3, 17000"), ("book", 200, [[42000, 2, 0.25], [42002, 1, -0.5]])]
    rows = [(i, kind, "tBTCUSD", ts("2024-01-01 00:00:00"), status, body if isinstance(body, str) else json.dumps(body), "1")
            for i, (kind, status, body) in enumerate(bodies)]
    spark.createDataFrame(rows, raw_schema("exchange_responses")).write.parquet(str(tmp_path / "exchange_responses.parquet"))
    return str(tmp_path)


def test_replayed_versions_count_once_in_the_approval_history(spark, tmp_path):
    rows = [{"id": "f", "version": v, "_row_id": f"r{v}", "event_type": e, "created_at": ts("2024-01-01 00:00:00"),
             "modified_at": ts(f"2024-01-0{v} 06:00:00"), "activated_at": ts("2024-01-02 06:00:00") if v > 1 else None}
            for v, e in ((1, "initialized"), (2, "activated"), (2, "activated"))]
    table(spark, "facility_versions", rows).write.parquet(str(tmp_path / "facility_versions.parquet"))
    found = report_jobs.facility_approvals(spark, str(tmp_path)).first()
    assert (found["version_rows"], found["latest_version"], found["approved"], found["hours_to_activation"]) == (2, 2, True, 30)


def test_a_new_loan_has_no_previous_status(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    portfolio = report_jobs.loan_portfolio(spark, folder)
    loans = [r[0] for r in portfolio.select("disbursal_id").orderBy("disbursal_id").collect()]
    earlier = spark.createDataFrame([(loans[0],)], "disbursal_id string")
    nothing_late = spark.createDataFrame([], "facility_id string, days_overdue int")
    found = {r["disbursal_id"]: r["previous_status"] for r in reports.loan_status_report(portfolio, earlier, nothing_late).collect()}
    assert found == {loan: "Current - current" if loan == loans[0] else None for loan in loans}


def test_credit_register_shows_the_figures_of_the_risk_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    register = {r["num_referencia"]: r for r in report_jobs.credit_register(spark, folder).collect()}
    risk = report_jobs.net_risk_report(spark, folder).collect()
    assert len(register) == len(risk) > 0
    for row in risk:
        filed = register[row["loan_public_id"]]
        assert float(filed["saldo_referencia"]) == pytest.approx(row["principal_balance_usd"], abs=0.006)
        assert dt.date.fromisoformat(filed["fecha_vencimiento"]) >= dt.date(2026, 1, 1)
