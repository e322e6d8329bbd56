"""Typed lookup files: statement layouts, liquidity lines and coefficients.

``load_seed`` reads a lookup CSV from shared storage with a declared
schema (leading zeros, leading spaces and doubled quotes survive).
``bundled_layout`` serves the regulator's published statement layouts
that ship with this package; they are small fixed files, parsed on the
driver and turned into DataFrames, and every code list is parsed from its
JSON text into ``array<string>``.
"""

from __future__ import annotations

import csv
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "seeds")

# Declared schemas of the lookup files (all text read as text, codes as JSON text).
SEED_SCHEMAS: dict[str, str] = {
    "balance_sheet_lines": "order_by int, title string, source_account_codes string",
    "income_statement_lines": "order_by int, title string, source_account_spaced_codes string",
    "cash_flow_lines": "order_by int, title string, source_account_codes string",
    "equity_rows": "order_by int, title string, source_account_codes string",
    "equity_columns": "column_order_by int, column_title string",
    "liquidity_lines": "order_by int, title string, sum_account_codes string, "
                       "diff_account_codes string",
    "liquidity_coefficients": "account_code string, account_name string, "
                              "coefficient decimal(5,2)",
}

CODE_LIST = "array<string>"


def load_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup CSV with a header and a declared schema; text is kept exactly as written."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("quote", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def _rows(name: str) -> list[dict[str, str]]:
    with open(os.path.join(SEED_DIR, f"{name}.csv"), encoding="utf-8", newline="") as fh:
        return list(csv.DictReader(fh))


def _codes(text: str | None) -> list[str] | None:
    if text is None or text.strip() == "":
        return None
    return [str(c) for c in json.loads(text)]


def bundled_layout(spark: SparkSession, name: str) -> DataFrame:
    """A bundled layout as a DataFrame with code lists parsed into arrays.

    Line layouts come back as ``(line_no, title, codes)``; the liquidity
    lines as ``(line_no, title, add_codes, sub_codes)``; equity columns as
    ``(column_no, title)``; coefficients as ``(account_code, coefficient)``.
    """
    rows = _rows(name)
    if name == "liquidity_lines":
        data = [(int(r["order_by"]), r["title"], _codes(r["sum_account_codes"]) or [],
                 _codes(r["diff_account_codes"]) or []) for r in rows]
        return spark.createDataFrame(data, f"line_no int, title string, add_codes {CODE_LIST}, sub_codes {CODE_LIST}")
    if name == "equity_columns":
        data = [(int(r["column_order_by"]), r["column_title"]) for r in rows]
        return spark.createDataFrame(data, "column_no int, title string")
    if name == "liquidity_coefficients":
        data = [(r["account_code"], r["coefficient"]) for r in rows]
        return (spark.createDataFrame(data, "account_code string, coefficient string")
                .withColumn("coefficient", F.col("coefficient").cast("decimal(5,2)")))
    code_key = "source_account_spaced_codes" if name == "income_statement_lines" else "source_account_codes"
    data = [(int(r["order_by"]), r["title"], _codes(r[code_key])) for r in rows]
    return spark.createDataFrame(data, f"line_no int, title string, codes {CODE_LIST}")


def statement_grid(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Every (row, column) cell of a statement grid with the row's code list.

    The column list is a short fixed layout, so it is broadcast.
    """
    return rows.select("line_no", F.col("title").alias("row_title"), "codes").crossJoin(
        F.broadcast(columns.select("column_no", F.col("title").alias("column_title"))))
