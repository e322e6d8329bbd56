"""Ledger jobs over a folder of raw tables: closure, balances, chart figures and statements.

The closure of the ledger tree, the newest balances of the accounts and the chart
balances are published once for each state of the raw tables, and every job reads
those copies. Statements match chart
balances to code lists given as DataFrames (by default the regulator layouts
bundled with the package).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import ledger, loads
from ledgerline.plans import lookups
from ledgerline.session import table_path
from ledgerline.sources import seeds
from ledgerline.sources.tables import read_raw
from ledgerline.sources.warehouse import publish_and_read, published_once


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "ledger_members")


def ledger_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_edges(_members(spark, data_dir))


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set with all below it, published as ``ledger.hierarchy_closure``."""
    return published_once(spark, "ledger.hierarchy_closure", [table_path(data_dir, "ledger_members")],
                          lambda: ledger.hierarchy_closure(ledger.ledger_edges(_members(spark, data_dir))))


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.hierarchy_paths(hierarchy_closure(spark, data_dir), _members(spark, data_dir))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest balance of every account and currency, published as ``ledger.account_balances``."""
    return published_once(spark, "ledger.account_balances", [table_path(data_dir, "balance_history")],
                          lambda: ledger.account_balances(read_raw(spark, data_dir, "balance_history")))


def member_balances(spark: SparkSession, data_dir: str, currency: str = "USD") -> DataFrame:
    return ledger.member_balances(hierarchy_closure(spark, data_dir), _members(spark, data_dir),
                                  account_balances(spark, data_dir), currency)


def chart_balances(spark: SparkSession, data_dir: str, currency: str = "USD") -> DataFrame:
    """Balance of every coded account set, published as ``ledger.chart_balances_<currency>``."""
    paths = [table_path(data_dir, name) for name in ("ledger_members", "balance_history")]
    return published_once(spark, f"ledger.chart_balances_{currency.lower()}", paths, lambda: ledger.chart_balances(
        _members(spark, data_dir), member_balances(spark, data_dir, currency)))


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.trial_balance(chart_balances(spark, data_dir))


def statement_lines(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Line totals for ``lines`` (line_no, codes); the balance-sheet layout by default."""
    lines = lines if lines is not None else seeds.bundled_layout(spark, "balance_sheet_lines")
    return ledger.statement_lines(chart_balances(spark, data_dir), lines)


def _titled_statement(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Layout lines with the total of the chart balances in their code lists, which may write codes with spaces."""
    lines = lookups.statement_layout(spark, data_dir, layout)
    plain = lines.withColumn("codes", F.transform("codes", lambda code: F.replace(code, F.lit(" "), F.lit(""))))
    totals = ledger.statement_lines(chart_balances(spark, data_dir), plain)
    return (lines.select("line_no", "title").join(totals, "line_no", "left")
            .select("line_no", "title", "total").orderBy("line_no"))


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of financial position: layout lines matched on plain chart codes."""
    return _titled_statement(spark, data_dir, "balance_sheet_layout")


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income statement: layout lines matched on chart codes, plain or spaced as in ``6110 02 0100``."""
    return _titled_statement(spark, data_dir, "income_statement_layout")


def cash_flow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-flow statement: layout lines matched on plain chart codes."""
    return _titled_statement(spark, data_dir, "cash_flow_layout")


def statement_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity statement cells (row x column) with each cell's code list and matched chart nodes."""
    grid = seeds.statement_grid(lookups.statement_layout(spark, data_dir, "equity_layout"),
                                seeds.bundled_layout(spark, "equity_columns"))
    chart = chart_balances(spark, data_dir)
    cell_codes = grid.select("line_no", "column_no", F.explode_outer("codes").alias("code"))
    matched = (cell_codes.join(chart.select("code", "set_id"), "code", "left")
               .groupBy("line_no", "column_no")
               .agg(F.count("set_id").alias("matched_nodes")))
    return grid.join(matched, ["line_no", "column_no"], "left")


def equity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of changes in equity: rows by columns, each cell the total of its listed codes."""
    rows = lookups.statement_layout(spark, data_dir, "equity_layout")
    columns = seeds.bundled_layout(spark, "equity_columns")
    grid = seeds.statement_grid(rows, columns)
    chart = chart_balances(spark, data_dir)
    cells = grid.select("line_no", "row_title", "column_no", F.explode_outer(F.array_distinct("codes")).alias("code"))
    totals = (cells.join(ledger.code_totals(chart), "code", "left")
              .groupBy("line_no", "row_title")
              .pivot("column_no", [r for r in range(100, 1100, 100)])
              .agg(F.coalesce(F.sum("_code_balance"), F.lit(0)).cast("decimal(28,8)")))
    renamed = totals.select("line_no", "row_title",
                            *[F.col(str(c)).alias(f"c{i:02d}") for i, c in enumerate(range(100, 1100, 100), 1)])
    return renamed.orderBy("line_no")


def statement_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement layout line with each code it lists, and the chart nodes carrying that code."""
    coa = ledger.coded_sets(_members(spark, data_dir)).select("set_id", "code")
    parts = []
    for layout in ("balance_sheet_lines", "income_statement_lines", "cash_flow_lines", "equity_rows"):
        lines = seeds.bundled_layout(spark, layout)
        parts.append(lines.select(F.lit(layout).alias("layout"), "line_no", F.lit("add").alias("side"),
                                  F.explode("codes").alias("code")))
    liq = seeds.bundled_layout(spark, "liquidity_lines")
    parts.append(liq.select(F.lit("liquidity_lines").alias("layout"), "line_no", F.lit("add").alias("side"),
                            F.explode("add_codes").alias("code")))
    parts.append(liq.select(F.lit("liquidity_lines").alias("layout"), "line_no", F.lit("subtract").alias("side"),
                            F.explode("sub_codes").alias("code")))
    config = parts[0]
    for p in parts[1:]:
        config = config.unionByName(p)
    return config.join(coa, "code", "left").select("layout", "line_no", "side", "code", "set_id")


def liquidity_reserve(spark: SparkSession, data_dir: str, lines: DataFrame | None = None,
                      weighted: bool = False) -> DataFrame:
    """Liquidity reserve totals per line; the per-code detail is published alongside.

    ``lines`` holds (line_no, add_codes, sub_codes), by default the
    regulator's layout. Subtract-list codes are added unless ``weighted``.
    """
    lines = lines if lines is not None else seeds.bundled_layout(spark, "liquidity_lines")
    chart = chart_balances(spark, data_dir)
    coefficients = seeds.bundled_layout(spark, "liquidity_coefficients") if weighted else None
    terms = publish_and_read(spark, ledger.liquidity_terms(chart, lines, coefficients), "liquidity_reserve_detail")
    return ledger.liquidity_totals(terms, weighted)


def chart_of_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.chart_of_accounts(_members(spark, data_dir), hierarchy_closure(spark, data_dir))


def current_load_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance snapshots from loads at or after the ledger's initialization load."""
    return loads.current_load_only(read_raw(spark, data_dir, "balance_history"), _members(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables registered as views under their names (UTC session).
# The closure enumerates every route with a recursive walk and keeps the best one, which is
# independent of the level-by-level plan above; statement layouts are read from the bundled files.

LEDGER_EDGES_SQL = """
SELECT DISTINCT account_set_id, member_id, member_type
FROM ledger_members WHERE account_set_id IS NOT NULL AND member_id IS NOT NULL
"""

HIERARCHY_CLOSURE_SQL = f"""
WITH RECURSIVE e AS ({LEDGER_EDGES_SQL}),
walk(ancestor_set_id, member_id, member_type, path) AS (
  SELECT account_set_id, member_id, member_type, [account_set_id] FROM e
  UNION ALL
  SELECT w.ancestor_set_id, e.member_id, e.member_type, list_append(w.path, e.account_set_id)
  FROM walk w JOIN e ON e.account_set_id = w.member_id
  WHERE NOT list_contains(w.path, w.member_id))
SELECT ancestor_set_id, member_id, member_type, path, CAST(len(path) AS INTEGER) AS depth
FROM walk
QUALIFY row_number() OVER (PARTITION BY ancestor_set_id, member_id, member_type
                           ORDER BY len(path) DESC, path DESC) = 1
"""

_SET_NAMES = """
names AS (SELECT member_id AS set_id, min(member_name) AS name FROM ledger_members
          WHERE member_type = 'AccountSet' AND member_name IS NOT NULL GROUP BY 1)
"""

HIERARCHY_PATHS_SQL = f"""
WITH c AS ({HIERARCHY_CLOSURE_SQL}), {_SET_NAMES},
steps AS (SELECT ancestor_set_id, member_id, member_type, unnest(path) AS set_id,
                 generate_subscripts(path, 1) AS pos FROM c)
SELECT s.ancestor_set_id, s.member_id, s.member_type, string_agg(n.name, ':' ORDER BY s.pos) AS path_names
FROM steps s JOIN names n USING (set_id)
GROUP BY 1, 2, 3
"""

ACCOUNT_BALANCES_SQL = """
WITH v AS (SELECT *, CASE WHEN json_valid("values") THEN CAST("values" AS JSON) END AS j FROM balance_history),
x AS (SELECT j ->> '$.account_id' AS account_id, j ->> '$.currency' AS currency,
             CAST(j ->> '$.settled.dr_balance' AS DECIMAL(28,8)) AS dr_balance,
             CAST(j ->> '$.settled.cr_balance' AS DECIMAL(28,8)) AS cr_balance,
             version, recorded_at, _row_id
      FROM v WHERE j ->> '$.account_id' IS NOT NULL)
SELECT account_id, currency, dr_balance, cr_balance, version, recorded_at FROM x
QUALIFY row_number() OVER (PARTITION BY account_id, currency ORDER BY recorded_at DESC, version DESC, _row_id DESC) = 1
"""

MEMBER_BALANCES_SQL = f"""
WITH c AS ({HIERARCHY_CLOSURE_SQL}),
b AS ({ACCOUNT_BALANCES_SQL}),
sides AS (SELECT member_id AS account_id, min(normal_balance_type) AS normal_balance_type
          FROM ledger_members WHERE normal_balance_type IS NOT NULL GROUP BY 1)
SELECT c.ancestor_set_id, c.member_id AS account_id, s.normal_balance_type,
       CAST(COALESCE(CASE WHEN s.normal_balance_type = 'credit' THEN b.cr_balance - b.dr_balance
                          WHEN s.normal_balance_type = 'debit' THEN b.dr_balance - b.cr_balance
                          ELSE 0 END, 0) AS DECIMAL(28,8)) AS balance
FROM c LEFT JOIN sides s ON s.account_id = c.member_id
LEFT JOIN b ON b.account_id = c.member_id AND b.currency = 'USD'
WHERE c.member_type = 'Account'
"""

CHART_BALANCES_SQL = f"""
WITH mb AS ({MEMBER_BALANCES_SQL}),
coded AS (SELECT member_id AS set_id, min(member_code) AS code, min(member_name) AS name FROM ledger_members
          WHERE member_type = 'AccountSet' AND member_code IS NOT NULL GROUP BY 1),
sums AS (SELECT ancestor_set_id AS set_id, sum(balance) AS s FROM mb GROUP BY 1)
SELECT coded.set_id, code, name, CAST(COALESCE(s, 0) AS DECIMAL(28,8)) AS balance
FROM coded LEFT JOIN sums USING (set_id)
"""

TRIAL_BALANCE_SQL = f"""
WITH cb AS ({CHART_BALANCES_SQL})
SELECT set_id, right(code, 10) AS code_10,
       upper(left(regexp_replace(name, '[&<>"]', '_', 'g'), 80)) AS name_80, balance
FROM cb
"""

STATEMENT_LINES_SQL = f"""
WITH cb AS ({CHART_BALANCES_SQL}),
lines AS (SELECT order_by AS line_no, CAST(source_account_codes AS VARCHAR[]) AS codes
          FROM read_csv('{seeds.SEED_DIR}/balance_sheet_lines.csv', header = true, all_varchar = true,
                        quote = '"', escape = '"')),
codes AS (SELECT DISTINCT line_no, unnest(codes) AS code FROM lines),
per_code AS (SELECT code, sum(balance) AS b FROM cb GROUP BY code),
totals AS (SELECT line_no, sum(b) AS t FROM codes JOIN per_code USING (code) GROUP BY line_no)
SELECT CAST(l.line_no AS INTEGER) AS line_no, CAST(COALESCE(t.t, 0) AS DECIMAL(28,8)) AS total
FROM lines l LEFT JOIN totals t USING (line_no)
"""

LIQUIDITY_RESERVE_SQL = f"""
WITH cb AS ({CHART_BALANCES_SQL}),
lines AS (SELECT CAST(order_by AS INTEGER) AS line_no, CAST(sum_account_codes AS VARCHAR[]) AS add_codes,
                 CAST(diff_account_codes AS VARCHAR[]) AS sub_codes
          FROM read_csv('{seeds.SEED_DIR}/liquidity_lines.csv', header = true, all_varchar = true,
                        quote = '"', escape = '"')),
terms AS (SELECT line_no, unnest(add_codes) AS code FROM lines
          UNION ALL SELECT line_no, unnest(sub_codes) FROM lines),
per_code AS (SELECT code, sum(balance) AS b FROM cb GROUP BY code)
SELECT line_no, count(*) AS term_count, CAST(sum(COALESCE(b, 0)) AS DECIMAL(28,8)) AS total
FROM terms LEFT JOIN per_code USING (code)
GROUP BY line_no
"""
