"""Properties: closure equals a plain graph walk, order and replays do not change results."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import table, ts
from ledgerline.operators import ledger, quality
from ledgerline.operators.versioning import current_rows, top_version_rows


def walk(edges):
    """Longest route length from each ancestor to each member, by brute force over all routes."""
    children = {}
    for parent, child in edges:
        children.setdefault(parent, set()).add(child)
    best = {}

    def visit(start, node, depth):
        for child in children.get(node, ()):
            key = (start, child)
            best[key] = max(best.get(key, 0), depth)
            visit(start, child, depth + 1)

    for parent in children:
        visit(parent, parent, 1)
    return best


dags = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)).filter(lambda e: e[0] < e[1]),
                min_size=1, max_size=14, unique=True)


@settings(max_examples=8, deadline=None)
@given(dags)
def test_closure_equals_a_plain_graph_walk(spark, edges):
    rows = [{"account_set_id": f"s{p}", "member_id": f"s{c}", "member_type": "AccountSet",
             "created_at": ts("2024-01-01 00:00:00")} for p, c in edges]
    members = table(spark, "ledger_members", rows)
    got = {(r.ancestor_set_id, r.member_id): r.depth
           for r in ledger.hierarchy_closure(ledger.ledger_edges(members)).collect()}
    want = {(f"s{a}", f"s{m}"): d for (a, m), d in walk(edges).items()}
    assert got == want


versions = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 4), st.integers(0, 5)),
                    min_size=1, max_size=20)


def _rows(spark, items):
    return table(spark, "facility_versions", [
        {"id": i, "version": v, "modified_at": dt.datetime(2024, 1, 1 + m), "_row_id": f"{i}-{v}-{m}"}
        for i, v, m in items])


@settings(max_examples=8, deadline=None)
@given(versions)
def test_current_state_ignores_order_partitioning_and_replays(spark, items):
    df = _rows(spark, items)
    once = sorted(map(tuple, current_rows(df).select("id", "version", "_row_id").collect()))
    shuffled = sorted(map(tuple, current_rows(df.repartition(5).orderBy("_row_id", ascending=False))
                          .select("id", "version", "_row_id").collect()))
    replayed = sorted(map(tuple, current_rows(df.unionByName(df)).select("id", "version", "_row_id").collect()))
    assert once == shuffled == replayed
    tops = sorted(map(tuple, top_version_rows(df.unionByName(df)).select("id", "version", "_row_id").collect()))
    assert tops == sorted(map(tuple, top_version_rows(df).select("id", "version", "_row_id").collect()))


@settings(max_examples=5, deadline=None)
@given(versions)
def test_adding_lower_versions_never_changes_current_rows(spark, items):
    df = _rows(spark, items)
    top = {r.id: r.version for r in current_rows(df).collect()}
    lower = [(i, v - 10, 9) for i, v, _ in items]
    more = _rows(spark, items + lower)
    assert {r.id: r.version for r in current_rows(more).collect()} == top


def test_report_keys_hold_through_the_quality_checks(spark):
    report = spark.createDataFrame([("r1", "c1"), ("r2", "c1"), ("r2", None)], "`num referencia` string, cliente string")
    dupes = quality.check_unique({"report": report}, {"report": ["num referencia"]}).collect()
    assert [(r.table_name, r.occurrences) for r in dupes] == [("report", 2)]
    nulls = report.withColumn("_row_id", report["num referencia"])
    missing = quality.check_not_null({"report": nulls}, [("report", "cliente")]).collect()
    assert [(r.column_name, r._row_id, r.occurrences) for r in missing] == [("cliente", "r2", 1)]
