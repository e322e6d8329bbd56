"""Generic pro-rata splits, running totals, entity histories and backfill id lists."""

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from builders import table
from ledgerline.operators import relational
from ledgerline.sources import merge


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 1000)), min_size=1, max_size=30))
def test_shares_sum_to_the_group_total(spark, rows):
    df = spark.createDataFrame([(g, w, 900) for g, w in rows], "g string, w long, total long")
    out = relational.allocate_pro_rata(df, ["g"], "w", ["total"]).collect()
    for g in {g for g, _ in rows}:
        got = [r for r in out if r.g == g]
        if sum(w for gg, w in rows if gg == g) == 0:
            assert all(r.share is None for r in got)
        else:
            assert sum(r.total_allocated for r in got) == pytest.approx(900)


def test_running_total_shares_equal_dates_and_nulls_first(spark):
    df = spark.createDataFrame([("f", 1, 10), ("f", 1, 5), ("f", 2, 1), ("f", None, 100), ("g", 1, 7)],
                               "f string, day int, amount int")
    got = sorted(((r.f, r.day, r.amount, r.running_total)
                  for r in relational.running_total(df, ["f"], "day", "amount").collect()), key=str)
    assert got == sorted([("f", 1, 10, 115), ("f", 1, 5, 115), ("f", 2, 1, 116), ("f", None, 100, 100),
                          ("g", 1, 7, 7)], key=str)


def test_entity_history_converts_cents_and_prefixes_times(spark):
    df = table(spark, "deposit_versions", [{"id": "x", "amount": 12345}, {"id": "x", "amount": 12345}])
    row = relational.entity_history(df, "deposit").first()
    assert float(row.amount_usd) == 123.45
    assert "deposit_created_at" in row.asDict() and "deposit_id" in row.asDict()


def test_backfill_keys_trim_skip_and_pick_either_column(spark):
    folder = tempfile.mkdtemp(prefix="ids-")
    with open(os.path.join(folder, "ids.txt"), "w") as fh:
        fh.write("# customers to re-fetch\n  c1  \n\n,c2\nc3, other\n#c9\nc1\n")
    got = sorted(r.customer_id for r in merge.backfill_keys(spark, folder).collect())
    assert got == ["c1", "c2", "c3"]
