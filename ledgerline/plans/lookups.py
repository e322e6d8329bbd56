"""Lookup files landed as text lines, turned into typed warehouse tables.

Each line is a CSV record: fields with a comma or a double quote stand in
double quotes, with quotes inside doubled; leading zeros and spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import table_path
from ledgerline.sources.warehouse import publish_many

_LINES = "order_by int, title string, account_codes string"
LOOKUPS = {
    "countries": "code string, nationality string, country string, iso_alpha_3_code string",
    "reserve_bands": "category string, reserve_percentage decimal(9,4), from_days int, to_days int",
    "loan_statuses": "status string, explanation string, from_days int, to_days int",
    "bank_address": "full_address string, town_id string, region_id string",
    "balance_sheet_layout": _LINES, "income_statement_layout": _LINES, "cash_flow_layout": _LINES,
    "equity_layout": _LINES,
    "liquidity_layout": "order_by int, title string, sum_account_codes string, diff_account_codes string",
}
_CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST"}


def lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One lookup file as a typed table; code lists become arrays."""
    lines = spark.read.parquet(table_path(data_dir, "lookup_lines")).filter(
        (F.regexp_replace("file_name", r"\.csv$", "") == name) & (F.col("line_no") > 0))
    rows = lines.select(F.from_csv("line", F.lit(LOOKUPS[name]), _CSV).alias("r")).select("r.*")
    return rows.withColumns({c: F.from_json(c, "array<string>") for c in rows.columns if c.endswith("account_codes")})


def statement_layout(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """(line_no, title, codes) of a statement layout."""
    return lookup(spark, data_dir, name).select(F.col("order_by").alias("line_no"), "title",
                                                F.col("account_codes").alias("codes"))


def load_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every lookup file as a typed warehouse table; returns (table_name, row_count)."""
    tables = {name: lookup(spark, data_dir, name) for name in LOOKUPS}
    published = publish_many(spark, tables, "lookups")
    counts = [published[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name in LOOKUPS]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
