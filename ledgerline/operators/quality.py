"""Data-quality checks that return offending rows, and a summary per table and rule.

Every check is a filter plus a grouped count (partial aggregation), so
its cost is one scan of the checked column and a shuffle of only the
failing values. Column names are matched exactly, including names with
spaces or accents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]


def _c(name: str) -> Column:
    """A column reference that survives spaces, dots and accents in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for p in parts:
        out = out.unionByName(p)
    return out


DEFAULT_NOT_NULL: tuple[tuple[str, str], ...] = (
    ("facility_versions", "customer_id"),
    ("obligation_versions", "due_date"),
    ("disbursal_versions", "effective"),
    ("kyc_applicants", "content"),
)

DEFAULT_UNIQUE_TABLES: tuple[str, ...] = (
    "customer_versions", "deposit_account_versions", "facility_versions", "disbursal_versions",
    "accrual_versions", "obligation_versions", "allocation_versions", "deposit_versions", "withdrawal_versions",
)

# Code lists per (table, column); comparison is exact.
DEFAULT_ACCEPTED: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("obligation_versions", "obligation_type", ("Disbursal", "Interest")),
    ("deposit_versions", "status", ("Confirmed", "Reverted")),
    ("withdrawal_versions", "status",
     ("PendingApproval", "PendingConfirmation", "Confirmed", "Denied", "Cancelled")),
    ("customer_versions", "level", ("NotKyced", "Basic", "Advanced")),
)

# Inclusive bounds in stored units (cents, sats).
DEFAULT_RANGES: tuple[tuple[str, str, int, int], ...] = (
    ("deposit_versions", "amount", 1, 10**11),
    ("withdrawal_versions", "amount", 1, 10**11),
    ("facility_versions", "collateral", 0, 21 * 10**14),
)

# (child table, child column, parent table, parent column).
DEFAULT_RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("disbursal_versions", "facility_id", "facility_versions", "id"),
    ("obligation_versions", "beneficiary_id", "facility_versions", "id"),
    ("allocation_versions", "beneficiary_id", "facility_versions", "id"),
    ("allocation_versions", "obligation_id", "obligation_versions", "id"),
    ("deposit_versions", "deposit_account_id", "deposit_account_versions", "id"),
    ("withdrawal_versions", "deposit_account_id", "deposit_account_versions", "id"),
    ("facility_versions", "customer_id", "customer_versions", "id"),
    ("deposit_account_versions", "account_holder_id", "customer_versions", "id"),
    ("kyc_applicants", "customer_id", "customer_versions", "id"),
)

EMAIL_SHAPE = r"^[^@ ]+@[^@ ]+$"


def _rule_email(tables: Tables) -> DataFrame:
    c = tables["customer_versions"]
    bad = c.filter(_c("email").isNotNull() & ~_c("email").rlike(EMAIL_SHAPE))
    return bad.groupBy(F.col("_row_id").alias("row_ref")).agg(F.count(F.lit(1)).alias("occurrences"))


def _rule_name_length(tables: Tables) -> DataFrame:
    m = tables["ledger_members"]
    bad = m.filter(_c("member_name").isNotNull() & (F.char_length(_c("member_name")) > 80))
    return bad.groupBy(F.col("member_id").alias("row_ref")).agg(F.count(F.lit(1)).alias("occurrences"))


# Named row rules: each returns (row_ref, occurrences) for failing rows.
DEFAULT_EXPRESSIONS: tuple[tuple[str, Callable[[Tables], DataFrame]], ...] = (
    ("email_shape", _rule_email),
    ("name_length", _rule_name_length),
)


def check_not_null(tables: Tables, rules: Sequence[tuple[str, str]] = DEFAULT_NOT_NULL) -> DataFrame:
    """Per rule, each distinct ``_row_id`` whose column is NULL, with how many rows hold it."""
    spark = next(iter(tables.values())).sparkSession
    empty = spark.createDataFrame([], "table_name string, column_name string, _row_id string, occurrences long")
    parts = [tables[t].filter(_c(col).isNull()).groupBy("_row_id").agg(F.count(F.lit(1)).alias("occurrences"))
             .select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "_row_id", "occurrences")
             for t, col in rules]
    return _union(parts, empty)


def check_unique(tables: Tables, keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Key values held by more than one row (copies included); NULL key parts compare equal.

    With the default keys the result has (table_name, id, version, occurrences).
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for t, cols in (keys or {t: ("id", "version") for t in DEFAULT_UNIQUE_TABLES}).items():
        dup = (tables[t].groupBy(*[_c(c) for c in cols]).agg(F.count(F.lit(1)).alias("occurrences"))
               .filter(F.col("occurrences") > 1))
        parts.append(dup.select(F.lit(t).alias("table_name"), *[_c(c) for c in cols], "occurrences"))
    if keys is None:
        return _union(parts, spark.createDataFrame([], "table_name string, id string, version int, occurrences long"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def check_accepted_values(tables: Tables,
                          rules: Sequence[tuple[str, str, Sequence[str]]] = DEFAULT_ACCEPTED) -> DataFrame:
    """Per rule, each distinct non-null value outside its code list, with its row count."""
    spark = next(iter(tables.values())).sparkSession
    empty = spark.createDataFrame([], "table_name string, column_name string, value string, occurrences long")
    parts = [tables[t].filter(_c(col).isNotNull() & ~_c(col).isin(list(values)))
             .groupBy(_c(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
             .select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")
             for t, col, values in rules]
    return _union(parts, empty)


def check_range(tables: Tables, rules: Sequence[tuple[str, str, int, int]] = DEFAULT_RANGES) -> DataFrame:
    """Per rule, each distinct ``_row_id`` whose non-null value lies outside the inclusive bounds."""
    spark = next(iter(tables.values())).sparkSession
    empty = spark.createDataFrame(
        [], "table_name string, column_name string, _row_id string, value long, occurrences long")
    parts = [tables[t].filter(_c(col).isNotNull() & ~_c(col).between(lo, hi))
             .groupBy("_row_id").agg(F.max(_c(col)).cast("long").alias("value"),
                                     F.count(F.lit(1)).alias("occurrences"))
             .select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "_row_id", "value",
                     "occurrences")
             for t, col, lo, hi in rules]
    return _union(parts, empty)


def check_relationship(tables: Tables,
                       rules: Sequence[tuple[str, str, str, str]] = DEFAULT_RELATIONSHIPS) -> DataFrame:
    """Per rule, each distinct non-null child key with no parent row, with its row count.

    Children are first reduced to (value, count) with a partial aggregate,
    then anti-joined to the distinct parent keys.
    """
    spark = next(iter(tables.values())).sparkSession
    empty = spark.createDataFrame(
        [], "child_table string, child_column string, value string, occurrences long")
    parts = []
    for child, col, parent, pcol in rules:
        values = (tables[child].filter(_c(col).isNotNull())
                  .groupBy(_c(col).alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))
        parents = tables[parent].select(_c(pcol).alias("value")).distinct()
        parts.append(values.join(parents, "value", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "value", "occurrences"))
    return _union(parts, empty)


def check_expression(tables: Tables,
                     rules: Sequence[tuple[str, Callable[[Tables], DataFrame]]] = DEFAULT_EXPRESSIONS) -> DataFrame:
    """Per named row rule, each failing row reference with the number of identical failing rows."""
    spark = next(iter(tables.values())).sparkSession
    empty = spark.createDataFrame([], "rule string, row_ref string, occurrences long")
    parts = [fn(tables).select(F.lit(name).alias("rule"), "row_ref", F.col("occurrences").cast("long"))
             for name, fn in rules]
    return _union(parts, empty)


CHECKS: tuple[tuple[str, str, Callable[[Tables], DataFrame]], ...] = (
    ("check_not_null", "error", check_not_null),
    ("check_unique", "error", check_unique),
    ("check_accepted_values", "warn", check_accepted_values),
    ("check_range", "warn", check_range),
    ("check_relationship", "error", check_relationship),
    ("check_expression", "warn", check_expression),
)


def quality_summary(tables: Tables) -> DataFrame:
    """Row count per table (severity info) and total failures per check (severity warn or error)."""
    spark = next(iter(tables.values())).sparkSession
    parts = [df.agg(F.count(F.lit(1)).alias("failures"))
             .select(F.lit(name).alias("table_name"), F.lit("row_count").alias("rule"),
                     F.lit("info").alias("severity"), "failures")
             for name, df in tables.items()]
    for rule, severity, check in CHECKS:
        parts.append(check(tables).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("failures"))
                     .select(F.lit("all").alias("table_name"), F.lit(rule).alias("rule"),
                             F.lit(severity).alias("severity"), "failures"))
    empty = spark.createDataFrame([], "table_name string, rule string, severity string, failures long")
    return _union(parts, empty)
