"""Surrogate keys, stream restarts and plan shapes."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import table, ts
from ledgerline.operators import keys
from ledgerline.operators.versioning import current_rows
from ledgerline.plans import lending
from ledgerline.sources import merge, warehouse
from ledgerline.sources.tables import raw_schema, read_raw
from ledgerline.streaming import market


def test_dense_keys_are_gapless_and_order_independent(spark):
    ids = spark.createDataFrame([("set", f"s{i:03d}") for i in range(50)] + [("account", f"a{i}") for i in range(30)]
                                + [("set", "s001")], "kind string, id string")
    first = {(r.kind, r.id): r.sk for r in keys.dense_keys(ids.repartition(7)).collect()}
    again = {(r.kind, r.id): r.sk for r in keys.dense_keys(ids.orderBy(F.rand(3)).repartition(3)).collect()}
    assert first == again
    assert sorted(v for (k, _), v in first.items() if k == "set") == list(range(1, 51))
    assert first[("set", "s000")] == 1


def test_current_rows_trims_each_key_before_the_shuffle(spark):
    df = table(spark, "facility_versions", [{"id": "a", "version": 1}, {"id": "a", "version": 2}])
    plan = current_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def replies(spark, folder, *pages):
    """Land made-up trade pages: (response_id, time of the reply, [[id, mts, amount, price], ...])."""
    rows = [(i, "trades", "tBTCUSD", ts(at), 200, body if isinstance(body, str) else json.dumps(body), "1") for i, at, body in pages]
    spark.createDataFrame(rows, raw_schema("exchange_responses")).coalesce(1).write.mode("append").parquet(folder)


def test_trades_are_stored_once_however_late_they_come(spark, tmp_path):
    landed, state = str(tmp_path / "landed"), str(tmp_path / "state")
    day = 1_700_000_000_000
    first = [[1, day, 0.5, 42000.0], [2, day + 60_000, -0.1, 42010.0]]
    replies(spark, landed, (1, "2023-11-15 00:00:00", first), (2, "2023-11-15 01:00:00", first), (3, "2023-11-15 02:00:00", "[[7, 1"))
    assert market.store_trades(spark, landed, state).count() == 2
    late = [[1, day, 0.5, 43000.0], [3, day + 1000, 2, 41000], ["4", None, 1, 2], [5, 6, 7], "x"]
    replies(spark, landed, (4, "2024-11-20 00:00:00", late), (5, "2023-11-14 00:00:00", [[2, day, -9, 1.0]]))
    candle = market.candles(market.store_trades(spark, landed, state)).collect()
    assert [(float(c["open"]), float(c["high"]), float(c["low"]), float(c["close"]), c["trades"], float(c["volume"]))
            for c in candle] == [(43000, 43000, 41000, 42010, 3, 2.6)]
    assert market.stream_trades(spark, landed, state, "tETHUSD").count() == 0


def test_a_merge_rewrites_only_the_parts_it_changes(spark, tmp_path):
    path = str(tmp_path / "table")
    facilities = table(spark, "facility_versions", [{"id": f"f{i}", "version": 1, "_row_id": f"r{i}"} for i in range(60)])
    merge.merge_facility_state(spark, path, facilities, parts=8)
    before = set(glob.glob(f"{path}/part=*/*.parquet"))
    batch = table(spark, "facility_versions", [{"id": "f7", "version": 2, "_row_id": "new"}, {"id": "f8", "version": 0, "_row_id": "old"}])
    merged = {r["id"]: r["_row_id"] for r in merge.merge_facility_state(spark, path, batch, parts=8).collect()}
    assert merged == {f"f{i}": "new" if i == 7 else f"r{i}" for i in range(60)}
    assert len(before - set(glob.glob(f"{path}/part=*/*.parquet"))) <= 2


def test_lasting_keys_never_change(spark):
    rows = [("set", f"s{i * 7 % 30:02d}", dt.date(2024, 1 + i % 4, 1)) for i in range(30)] + [("account", "a", dt.date(2024, 3, 1))]
    ids = spark.createDataFrame(rows, "kind string, id string, first_month date")
    known = None
    for month in range(1, 5):
        before = set(map(tuple, known.collect())) if known else set()
        known = keys.extend_keys(known, ids.filter(F.month("first_month") <= month))
        assert before <= set(map(tuple, known.collect()))
    assert sorted(map(tuple, known.collect())) == sorted(map(tuple, keys.extend_keys(None, ids).collect()))
    assert sorted(r.sk for r in known.filter("kind = 'set'").collect()) == list(range(1, 31))


def test_a_table_may_be_published_from_itself(spark):
    warehouse.publish(spark, spark.range(3), "reports.numbers")
    warehouse.publish(spark, spark.table("reports.numbers").selectExpr("id + 1 AS id"), "reports.numbers")
    assert sorted(r.id for r in spark.table("reports.numbers").collect()) == [1, 2, 3]


def test_the_loan_book_is_computed_once_for_each_state_of_the_tables(spark, small_dir, tmp_path):
    files = lending.loan_book(spark, small_dir).inputFiles()
    assert lending.loan_book(spark, small_dir).inputFiles() == files
    for name in lending.BOOK_TABLES:
        read_raw(spark, small_dir, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert lending.loan_book(spark, str(tmp_path)).count() == 0
    assert lending.loan_book(spark, small_dir).count() > 0


def test_each_month_of_the_history_equals_the_book_as_of_that_day(spark, small_dir):
    history = lending.loan_book_history(spark, small_dir).cache()
    last = history.agg(F.max("month_start").cast("string")).first()[0]
    assert history.filter(F.col("month_start") == last).count() == lending.loan_book(spark, small_dir).count()
    for day in ("2023-09-01", "2024-10-01", last):
        past = lending.loan_book_as_of(spark, small_dir, day)
        month = history.filter(F.col("month_start") == day).select(*[c for c in history.columns if c != "month_start"])
        want = {r[0]: r for r in past.select(*month.columns).collect()}
        found = {r[0]: r for r in month.collect()}
        assert want.keys() == found.keys() != set()
        assert all(found[i][:6] == want[i][:6] and found[i][6:] == pytest.approx(want[i][6:]) for i in want)
