"""Deposit jobs over a folder of raw tables: histories, balances, large movements, holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import deposits, entities
from ledgerline.sources.tables import read_raw


def deposit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.deposit_history(read_raw(spark, data_dir, "deposit_versions"))


def withdrawal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.withdrawal_history(read_raw(spark, data_dir, "withdrawal_versions"))


def deposit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposits.deposit_balances(read_raw(spark, data_dir, "deposit_versions"),
                                     read_raw(spark, data_dir, "withdrawal_versions"))


def deposit_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated movements of every deposit account with the balance after each."""
    return deposits.deposit_statement(read_raw(spark, data_dir, "deposit_versions"),
                                      read_raw(spark, data_dir, "withdrawal_versions"),
                                      read_raw(spark, data_dir, "deposit_account_versions"))


def threshold_confirmations(spark: SparkSession, data_dir: str,
                            threshold_usd: str = deposits.LARGE_TRANSACTION_USD) -> DataFrame:
    return deposits.threshold_confirmations(read_raw(spark, data_dir, "deposit_versions"),
                                            read_raw(spark, data_dir, "withdrawal_versions"), threshold_usd)


def large_transactions(spark: SparkSession, data_dir: str,
                       threshold_usd: str = deposits.LARGE_TRANSACTION_USD) -> DataFrame:
    return deposits.large_transactions(
        read_raw(spark, data_dir, "deposit_versions"), read_raw(spark, data_dir, "withdrawal_versions"),
        read_raw(spark, data_dir, "deposit_account_versions"), read_raw(spark, data_dir, "customer_versions"),
        threshold_usd)


def account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposits.account_holders(deposit_balances(spark, data_dir),
                                    read_raw(spark, data_dir, "deposit_account_versions"),
                                    read_raw(spark, data_dir, "customer_versions"))


# Reference SQL (DuckDB) over the raw tables registered as views under their names (UTC session).

_CURRENT = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, modified_at DESC, _row_id DESC) = 1"

DEPOSIT_HISTORY_SQL = """
SELECT DISTINCT id, version, _row_id, deposit_account_id, public_id, status, reference,
       CAST(amount / 100.0 AS DECIMAL(18,2)) AS amount_usd, modified_at
FROM deposit_versions
"""

WITHDRAWAL_HISTORY_SQL = """
SELECT DISTINCT id, version, _row_id, deposit_account_id, public_id, status, approved, is_confirmed, is_cancelled,
       CAST(amount / 100.0 AS DECIMAL(18,2)) AS amount_usd, modified_at
FROM withdrawal_versions
"""

DEPOSIT_BALANCES_SQL = f"""
WITH d AS (SELECT * FROM deposit_versions {_CURRENT}),
w AS (SELECT * FROM withdrawal_versions {_CURRENT}),
t AS (SELECT deposit_account_id, amount AS cents, modified_at FROM d
      UNION ALL
      SELECT deposit_account_id, -amount, modified_at FROM w WHERE approved)
SELECT deposit_account_id, CAST(sum(cents) / 100.0 AS DECIMAL(18,2)) AS balance_usd,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM t GROUP BY deposit_account_id
"""

DEPOSIT_STATEMENT_SQL = f"""
WITH m AS (
  SELECT deposit_account_id, 'deposit' AS kind, id, created_at AS moved_at, status, reference, amount AS cents
  FROM (SELECT * FROM deposit_versions {_CURRENT})
  UNION ALL
  SELECT deposit_account_id, 'withdrawal', id, created_at, status, reference, -amount
  FROM (SELECT * FROM withdrawal_versions {_CURRENT}) WHERE approved)
SELECT m.deposit_account_id, a.account_holder_id AS customer_id, kind, m.id, moved_at, m.status, reference,
       CAST(cents / 100.0 AS DECIMAL(18,2)) AS amount_usd,
       CAST(sum(COALESCE(cents, 0)) OVER (PARTITION BY m.deposit_account_id ORDER BY moved_at, kind, m.id
                                          ROWS UNBOUNDED PRECEDING) / 100.0 AS DECIMAL(18,2)) AS balance_usd
FROM m LEFT JOIN (SELECT * FROM deposit_account_versions {_CURRENT}) a ON a.id = m.deposit_account_id
WHERE m.deposit_account_id IS NOT NULL
"""

THRESHOLD_CONFIRMATIONS_SQL = """
SELECT 'deposit' AS kind, id, min(modified_at) FILTER (WHERE status = 'Confirmed') AS first_confirmed_at
FROM deposit_versions GROUP BY id HAVING bool_or(status = 'Confirmed' AND amount >= 2500000)
UNION ALL
SELECT 'withdrawal', id, min(modified_at) FILTER (WHERE status = 'Confirmed')
FROM withdrawal_versions GROUP BY id HAVING bool_or(status = 'Confirmed' AND amount >= 2500000)
"""

LARGE_TRANSACTIONS_SQL = f"""
WITH hits AS ({THRESHOLD_CONFIRMATIONS_SQL}),
m AS (SELECT 'deposit' AS kind, id, public_id, status, amount, deposit_account_id
      FROM deposit_versions {_CURRENT}
      UNION ALL
      SELECT 'withdrawal', id, public_id, status, amount, deposit_account_id
      FROM withdrawal_versions {_CURRENT}),
acc AS (SELECT id, account_holder_id FROM deposit_account_versions {_CURRENT}),
cust AS (SELECT id, public_id FROM customer_versions {_CURRENT})
SELECT h.kind, h.id, m.public_id, h.first_confirmed_at AS reported_at,
       CAST(m.amount / 100.0 AS DECIMAL(18,2)) AS amount_usd, m.status,
       CASE WHEN h.kind = 'withdrawal' THEN m.deposit_account_id END AS sender_account_id,
       CASE WHEN h.kind = 'deposit' THEN m.deposit_account_id END AS receiver_account_id,
       c.public_id AS customer_public_id
FROM hits h JOIN m ON m.kind = h.kind AND m.id = h.id
LEFT JOIN acc a ON a.id = m.deposit_account_id
LEFT JOIN cust c ON c.id = a.account_holder_id
"""

ACCOUNT_HOLDERS_SQL = f"""
WITH b AS ({DEPOSIT_BALANCES_SQL}),
acc AS (SELECT id, public_id, account_holder_id FROM deposit_account_versions {_CURRENT}),
cust AS (SELECT id, public_id FROM customer_versions {_CURRENT})
SELECT b.deposit_account_id, a.public_id AS account_public_id, c.public_id AS customer_public_id
FROM b LEFT JOIN acc a ON a.id = b.deposit_account_id LEFT JOIN cust c ON c.id = a.account_holder_id
"""
