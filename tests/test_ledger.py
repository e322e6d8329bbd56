"""Ledger closure, balances and statements on small hand-built trees."""

import json

import pytest
from pyspark.sql import functions as F

from builders import table, ts
from ledgerline.operators import ledger
from ledgerline.plans import ledger as jobs


def members(spark, rows):
    return table(spark, "ledger_members", [dict(created_at=ts("2024-01-01 00:00:00"), **r) for r in rows])


def snapshot(account, currency, dr, cr, version=1, at="2024-06-01 00:00:00", row_id=None):
    values = json.dumps({"account_id": account, "currency": currency, "version": version,
                         "settled": {"dr_balance": dr, "cr_balance": cr}})
    row = {"journal_id": "j", "account_id": account, "currency": currency, "version": version,
           "recorded_at": ts(at), "values": values}
    if row_id:
        row["_row_id"] = row_id
    return row


@pytest.fixture()
def diamond(spark):
    """Root holds Left and Right; Left holds x; Right holds x and y."""
    m = members(spark, [
        {"account_set_id": None, "member_id": "Root", "member_type": "AccountSet", "member_code": "1",
         "member_name": "Root"},
        {"account_set_id": "Root", "member_id": "Left", "member_type": "AccountSet", "member_code": "11",
         "member_name": "Left & <co>"},
        {"account_set_id": "Root", "member_id": "Right", "member_type": "AccountSet", "member_code": "12",
         "member_name": "Right"},
        {"account_set_id": "Left", "member_id": "x", "member_type": "Account", "normal_balance_type": "debit"},
        {"account_set_id": "Right", "member_id": "x", "member_type": "Account", "normal_balance_type": "debit"},
        {"account_set_id": "Right", "member_id": "y", "member_type": "Account", "normal_balance_type": "credit"},
        {"account_set_id": "Right", "member_id": "y", "member_type": "Account", "normal_balance_type": "credit",
         "_load_id": "older"},
    ])
    b = table(spark, "balance_history", [
        snapshot("x", "USD", "500", "100"), snapshot("y", "USD", "20", "70"),
        snapshot("y", "BTC", "0", "9"),
        # a late row with an older recording time never replaces the newer snapshot
        snapshot("x", "USD", "1", "1", version=9, at="2024-01-01 00:00:00"),
    ])
    return m, b


def chart(m, b):
    closure = ledger.hierarchy_closure(ledger.ledger_edges(m))
    balances = ledger.account_balances(b)
    return {r.set_id: float(r.balance) for r in
            ledger.chart_balances(m, ledger.member_balances(closure, m, balances)).collect()}


def test_diamond_counts_each_account_once(diamond):
    assert chart(*diamond) == {"Root": 450.0, "Left": 400.0, "Right": 450.0}


def test_closure_paths_and_depth(diamond):
    m, _ = diamond
    closure = {(r.ancestor_set_id, r.member_id): (list(r.path), r.depth)
               for r in ledger.hierarchy_closure(ledger.ledger_edges(m)).collect()}
    assert closure[("Root", "x")] == (["Root", "Right"], 2)
    assert closure[("Left", "x")] == (["Left"], 1)
    assert len(closure) == 7


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    publish = ledger.publish_and_read
    monkeypatch.setattr(ledger, "publish_and_read", lambda *args: rounds.append(1) or publish(*args))
    chain = spark.createDataFrame([(f"s{i:03d}", f"s{i + 1:03d}", "AccountSet") for i in range(100)] + [("s000", "s050", "AccountSet")],
                                  "account_set_id string, member_id string, member_type string")
    found = {(r[0], r[1]): r.depth for r in ledger.hierarchy_closure(chain).collect()}
    assert found == {(f"s{i:03d}", f"s{j:03d}"): j - i for i in range(101) for j in range(i + 1, 101)}
    assert len(rounds) <= 8


def test_cycle_raises(spark):
    m = members(spark, [
        {"account_set_id": "A", "member_id": "B", "member_type": "AccountSet"},
        {"account_set_id": "B", "member_id": "A", "member_type": "AccountSet"},
    ])
    with pytest.raises(ledger.LedgerCycleError):
        ledger.hierarchy_closure(ledger.ledger_edges(m))


def test_statement_lines_exact_codes_once(spark, diamond):
    m, b = diamond
    closure = ledger.hierarchy_closure(ledger.ledger_edges(m))
    cb = ledger.chart_balances(m, ledger.member_balances(closure, m, ledger.account_balances(b)))
    lines = spark.createDataFrame([(1, ["11", "11", "12"]), (2, []), (3, None), (4, ["1 "]), (5, ["1"])],
                                  "line_no int, codes array<string>")
    got = {r.line_no: float(r.total) for r in ledger.statement_lines(cb, lines).collect()}
    assert got == {1: 850.0, 2: 0.0, 3: 0.0, 4: 0.0, 5: 450.0}


def test_liquidity_terms_repeat_and_subtract_lists_add(spark, diamond):
    m, b = diamond
    closure = ledger.hierarchy_closure(ledger.ledger_edges(m))
    cb = ledger.chart_balances(m, ledger.member_balances(closure, m, ledger.account_balances(b)))
    lines = spark.createDataFrame([(1, ["11", "11"], ["12"]), (2, [], [])],
                                  "line_no int, add_codes array<string>, sub_codes array<string>")
    terms = ledger.liquidity_terms(cb, lines)
    got = {r.line_no: (r.term_count, float(r.total)) for r in ledger.liquidity_totals(terms).collect()}
    assert got == {1: (3, 1250.0)}
    weighted = {r.line_no: float(r.total) for r in ledger.liquidity_totals(terms, weighted=True).collect()}
    assert weighted == {1: 350.0}


def test_trial_balance_cleans_and_uppercases(spark):
    cb = spark.createDataFrame([("s", "123456789012", 'crédito & <"x">' + "a" * 100, "1.5")],
                               "set_id string, code string, name string, balance string").withColumn(
        "balance", F.col("balance").cast("decimal(28,8)"))
    r = ledger.trial_balance(cb).first()
    assert r.code_10 == "3456789012"
    assert r.name_80.startswith("CRÉDITO _ __X__") and len(r.name_80) == 80


def test_two_currencies_are_kept_apart(diamond):
    _, b = diamond
    got = {(r.account_id, r.currency): (float(r.dr_balance), float(r.cr_balance))
           for r in ledger.account_balances(b).collect()}
    assert got[("y", "BTC")] == (0.0, 9.0) and got[("x", "USD")] == (500.0, 100.0)


def test_closure_sees_a_table_replaced_in_the_same_session(spark, tmp_path):
    from ledgerline.operators.ledger import hierarchy_closure

    path, schema = str(tmp_path / "edges"), "account_set_id string, member_id string, member_type string"
    for member in ("x", "y"):
        spark.createDataFrame([("R", "A", "AccountSet"), ("A", member, "Account")], schema).coalesce(1).write.mode(
            "overwrite").parquet(path)
        found = {(r["ancestor_set_id"], r["member_id"]) for r in hierarchy_closure(spark.read.parquet(path)).collect()}
        assert found == {("R", "A"), ("A", member), ("R", member)}


def test_lookup_lines_keep_quotes_commas_and_spaces(spark, tmp_path):
    from ledgerline.plans import lookups

    lines = [(0, "equity_layout", 0, "order_by,title,account_codes"),
             (1, "equity_layout", 1, '100,"  A ""b"", c","[""011"", ""12""]"'), (2, "equity_layout", 2, "200, d,[]")]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(
        str(tmp_path / "lookup_lines.parquet"))
    found = [tuple(r) for r in lookups.statement_layout(spark, str(tmp_path), "equity_layout").orderBy("line_no").collect()]
    assert found == [(100, '  A "b", c', ["011", "12"]), (200, " d", [])]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_snapshot_is_parsed_once(diamond):
    assert _plan(ledger.account_balances(diamond[1])).count("from_json(") == 1


def test_newest_balances_are_computed_once_for_all_jobs(spark, diamond, tmp_path):
    for name, rows in zip(("ledger_members", "balance_history"), diamond):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.member_balances(spark, str(tmp_path))
    assert "from_json(" not in _plan(found)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in ledger.member_balances(
        ledger.hierarchy_closure(ledger.ledger_edges(diamond[0])), diamond[0], ledger.account_balances(diamond[1])).collect()}
