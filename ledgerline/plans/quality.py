"""Data-quality jobs over a folder of raw tables, with the default rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality
from ledgerline.sources.tables import RAW_SCHEMAS, read_raw


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in RAW_SCHEMAS}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_tables(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(_tables(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_range(_tables(spark, data_dir))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_relationship(_tables(spark, data_dir))


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_expression(_tables(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(_tables(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables registered as views under their names (UTC session).

CHECK_NOT_NULL_SQL = """
SELECT 'facility_versions' AS table_name, 'customer_id' AS column_name, _row_id, count(*) AS occurrences
FROM facility_versions WHERE customer_id IS NULL GROUP BY _row_id
UNION ALL SELECT 'obligation_versions', 'due_date', _row_id, count(*)
FROM obligation_versions WHERE due_date IS NULL GROUP BY _row_id
UNION ALL SELECT 'disbursal_versions', 'effective', _row_id, count(*)
FROM disbursal_versions WHERE effective IS NULL GROUP BY _row_id
UNION ALL SELECT 'kyc_applicants', 'content', _row_id, count(*)
FROM kyc_applicants WHERE content IS NULL GROUP BY _row_id
"""

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, version, count(*) AS occurrences FROM {t} "
    "GROUP BY id, version HAVING count(*) > 1"
    for t in quality.DEFAULT_UNIQUE_TABLES)

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'obligation_versions' AS table_name, 'obligation_type' AS column_name, obligation_type AS value,
       count(*) AS occurrences
FROM obligation_versions WHERE obligation_type NOT IN ('Disbursal', 'Interest') GROUP BY 3
UNION ALL
SELECT 'deposit_versions', 'status', status, count(*)
FROM deposit_versions WHERE status NOT IN ('Confirmed', 'Reverted') GROUP BY 3
UNION ALL
SELECT 'withdrawal_versions', 'status', status, count(*)
FROM withdrawal_versions
WHERE status NOT IN ('PendingApproval', 'PendingConfirmation', 'Confirmed', 'Denied', 'Cancelled') GROUP BY 3
UNION ALL
SELECT 'customer_versions', 'level', level, count(*)
FROM customer_versions WHERE level NOT IN ('NotKyced', 'Basic', 'Advanced') GROUP BY 3
"""

CHECK_RANGE_SQL = """
SELECT 'deposit_versions' AS table_name, 'amount' AS column_name, _row_id, max(amount) AS value,
       count(*) AS occurrences
FROM deposit_versions WHERE amount < 1 OR amount > 100000000000 GROUP BY _row_id
UNION ALL
SELECT 'withdrawal_versions', 'amount', _row_id, max(amount), count(*)
FROM withdrawal_versions WHERE amount < 1 OR amount > 100000000000 GROUP BY _row_id
UNION ALL
SELECT 'facility_versions', 'collateral', _row_id, max(collateral), count(*)
FROM facility_versions WHERE collateral < 0 OR collateral > 2100000000000000 GROUP BY _row_id
"""

CHECK_RELATIONSHIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, {col} AS value, count(*) AS occurrences "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"GROUP BY {col}"
    for child, col, parent, pcol in quality.DEFAULT_RELATIONSHIPS)

CHECK_EXPRESSION_SQL = """
SELECT 'email_shape' AS rule, _row_id AS row_ref, count(*) AS occurrences
FROM customer_versions WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@ ]+@[^@ ]+')
GROUP BY _row_id
UNION ALL
SELECT 'name_length', member_id, count(*)
FROM ledger_members WHERE member_name IS NOT NULL AND length(member_name) > 80
GROUP BY member_id
"""

QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'row_count' AS rule, 'info' AS severity, count(*) AS failures FROM {t}"
     for t in RAW_SCHEMAS]
    + [f"SELECT 'all', '{name}', '{severity}', CAST(COALESCE(sum(occurrences), 0) AS BIGINT) FROM ({sql})"
       for name, severity, sql in (
           ("check_not_null", "error", CHECK_NOT_NULL_SQL),
           ("check_unique", "error", CHECK_UNIQUE_SQL),
           ("check_accepted_values", "warn", CHECK_ACCEPTED_VALUES_SQL),
           ("check_range", "warn", CHECK_RANGE_SQL),
           ("check_relationship", "error", CHECK_RELATIONSHIP_SQL),
           ("check_expression", "warn", CHECK_EXPRESSION_SQL))])
