"""Lending jobs over a folder of raw tables: histories, loan book, reserves and cash flows.

Each function takes a Spark session and the folder holding the raw
tables, and returns a DataFrame; nothing is collected. ``as_of`` replaces
every use of the wall clock, so a rerun for a past date gives the same
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import credit, entities, history
from ledgerline.session import table_path
from ledgerline.sources.tables import read_raw
from ledgerline.sources.warehouse import published_once

DEFAULT_AS_OF = "2026-01-01"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_raw(spark, data_dir, n) for n in names]


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.facility_history(read_raw(spark, data_dir, "facility_versions"))


def accrual_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.accrual_history(read_raw(spark, data_dir, "accrual_versions"))


def disbursal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.disbursal_history(read_raw(spark, data_dir, "disbursal_versions"))


def obligation_aging(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return entities.obligation_aging(read_raw(spark, data_dir, "obligation_versions"), as_of)


def facility_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f, d, a, al = _tables(spark, data_dir, "facility_versions", "disbursal_versions", "accrual_versions",
                          "allocation_versions")
    return credit.facility_summary(f, d, a, al, as_of)


BOOK_TABLES = ("facility_versions", "disbursal_versions", "accrual_versions", "allocation_versions")


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book, published as ``lending.loan_book``.

    Every report reads this one copy. It is computed again only when a raw
    table it depends on has changed.
    """
    return published_once(spark, "lending.loan_book", [table_path(data_dir, name) for name in BOOK_TABLES],
                          lambda: credit.loan_book(*_tables(spark, data_dir, *BOOK_TABLES)))


def loan_book_as_of(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """The loan book as it was known at ``as_of``, 00:00 UTC: only rows recorded before count."""
    return credit.loan_book(*[history.known_before(t, as_of) for t in _tables(spark, data_dir, *BOOK_TABLES)])


def loan_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book as it was known at the start of every month."""
    return history.monthly_loan_book(*_tables(spark, data_dir, *BOOK_TABLES))


def facility_delinquency(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return credit.facility_delinquency(read_raw(spark, data_dir, "obligation_versions"), as_of)


def loan_reserves(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    delinquency = credit.facility_delinquency(read_raw(spark, data_dir, "obligation_versions"), as_of)
    return credit.loan_reserves(loan_book(spark, data_dir), delinquency, as_of)


def projected_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.projected_cash_flows(loan_book(spark, data_dir))


def projected_balance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return credit.projected_balance(projected_cash_flows(spark, data_dir), as_of)


def running_disbursed(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.running_disbursed(read_raw(spark, data_dir, "disbursal_versions"))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.payment_summary(read_raw(spark, data_dir, "allocation_versions"))


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = credit.payment_summary(read_raw(spark, data_dir, "allocation_versions"))
    return credit.payment_history(payments, read_raw(spark, data_dir, "facility_versions"))


def active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    f, d = _tables(spark, data_dir, "facility_versions", "disbursal_versions")
    return credit.active_loans(f, d)


def collateral_at_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.collateral_at_latest_price(read_raw(spark, data_dir, "facility_versions"))


def collateral_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activated facilities with their CVL at the newest price and their margin-call or liquidation state."""
    return credit.collateral_watchlist(read_raw(spark, data_dir, "facility_versions"))


# Reference SQL (DuckDB) over the raw tables registered as views under their names,
# with the session time zone set to UTC. Each states the same result independently.

_CURRENT = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, modified_at DESC, _row_id DESC) = 1"

FACILITY_HISTORY_SQL = """
SELECT id, version, _row_id, event_type, customer_id,
       CAST(amount / 100.0 AS DECIMAL(18,2)) AS amount_usd,
       CAST(collateral / 100000000.0 AS DECIMAL(18,8)) AS collateral_btc,
       CAST(price / 100.0 AS DECIMAL(18,2)) AS price_usd,
       collateral / 1e8 * price / 100.0 AS collateral_usd,
       (collateral / 1e8 * price / 100.0) / NULLIF(amount / 100.0, 0) * 100 AS cvl,
       CAST(t ->> '$.annual_rate' AS DECIMAL(12,6)) AS annual_rate,
       t ->> '$.duration.type' AS duration_type,
       CAST(t ->> '$.duration.value' AS INTEGER) AS duration_value,
       t ->> '$.accrual_cycle_interval.type' AS accrual_cycle_interval,
       activated_at,
       CASE WHEN t ->> '$.duration.type' = 'months'
            THEN CAST(CAST(activated_at AS DATE) + to_months(CAST(t ->> '$.duration.value' AS INTEGER)) AS DATE)
       END AS maturity,
       CAST(CAST(o ->> '$.disbursed' AS BIGINT) / 100.0 AS DECIMAL(18,2)) AS outstanding_disbursed_usd,
       CAST(CAST(o ->> '$.interest' AS BIGINT) / 100.0 AS DECIMAL(18,2)) AS outstanding_interest_usd,
       a ->> '$.facility_account_id' AS facility_account_id,
       a ->> '$.collateral_account_id' AS collateral_account_id,
       modified_at
FROM (SELECT DISTINCT *,
             CASE WHEN json_valid(terms) THEN CAST(terms AS JSON) END AS t,
             CASE WHEN json_valid(outstanding) THEN CAST(outstanding AS JSON) END AS o,
             CASE WHEN json_valid(account_ids) THEN CAST(account_ids AS JSON) END AS a
      FROM facility_versions)
"""

ACCRUAL_HISTORY_SQL = """
SELECT id, version, _row_id, facility_id, idx, effective,
       CAST(p ->> '$.start' AS TIMESTAMPTZ) AS period_start,
       CAST(p ->> '$.end' AS TIMESTAMPTZ) AS period_end,
       p ->> '$.interval.type' AS accrual_cycle_interval,
       CAST(t ->> '$.annual_rate' AS DECIMAL(12,6)) AS annual_rate,
       CAST(amount / 100.0 AS DECIMAL(18,2)) AS accrued_interest_usd,
       CAST(total / 100.0 AS DECIMAL(18,2)) AS posted_interest_usd,
       is_interest_accruals_posted AS is_posted
FROM (SELECT DISTINCT *,
             CASE WHEN json_valid(period) THEN CAST(period AS JSON) END AS p,
             CASE WHEN json_valid(terms) THEN CAST(terms AS JSON) END AS t
      FROM accrual_versions)
"""

DISBURSAL_HISTORY_SQL = """
SELECT DISTINCT id, version, _row_id, facility_id, obligation_id, public_id,
       CAST(amount / 100.0 AS DECIMAL(18,2)) AS amount_usd,
       CAST(effective AS TIMESTAMPTZ) AS effective,
       due_date, overdue_date, approved, is_settled, is_cancelled, modified_at
FROM disbursal_versions
"""

OBLIGATION_AGING_SQL = f"""
WITH o AS (SELECT * FROM obligation_versions {_CURRENT}),
a AS (
  SELECT *, COALESCE(due_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
                     AND overdue_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
                     AND NOT COALESCE(is_completed, false)
                     AND NOT COALESCE(is_defaulted_recorded, false)
                     AND amount > 0, false) AS overdue
  FROM o)
SELECT id AS obligation_id, beneficiary_id AS facility_id, obligation_type,
       CAST(amount / 100.0 AS DECIMAL(18,2)) AS amount_usd,
       CAST(due_amount / 100.0 AS DECIMAL(18,2)) AS due_amount_usd,
       CAST(overdue_amount / 100.0 AS DECIMAL(18,2)) AS overdue_amount_usd,
       CAST(defaulted_amount / 100.0 AS DECIMAL(18,2)) AS defaulted_amount_usd,
       due_date, overdue_date, overdue,
       CASE WHEN overdue THEN greatest(CAST(floor((epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00')
                                                   - epoch(overdue_date)) / 86400) AS INTEGER), 0)
            ELSE 0 END AS overdue_days
FROM a
"""

FACILITY_DELINQUENCY_SQL = f"""
WITH aged AS ({OBLIGATION_AGING_SQL}),
g AS (
  SELECT facility_id,
         min(overdue_date) FILTER (WHERE obligation_type = 'Disbursal') AS principal_overdue_since,
         max(overdue_days) FILTER (WHERE obligation_type = 'Disbursal') AS principal_days,
         min(overdue_date) FILTER (WHERE obligation_type = 'Interest') AS interest_overdue_since,
         max(overdue_days) FILTER (WHERE obligation_type = 'Interest') AS interest_days
  FROM aged WHERE overdue_days > 0 GROUP BY facility_id)
SELECT *, greatest(COALESCE(principal_days, 0), COALESCE(interest_days, 0)) AS days_overdue FROM g
"""

_FACILITY_FIGURES = f"""
fac AS (
  SELECT id AS facility_id, customer_id, activated_at,
         CASE WHEN t ->> '$.duration.type' = 'months'
              THEN CAST(CAST(activated_at AS DATE) + to_months(CAST(t ->> '$.duration.value' AS INTEGER)) AS DATE)
         END AS maturity,
         CAST(t ->> '$.annual_rate' AS DECIMAL(12,6)) AS annual_rate,
         t ->> '$.accrual_cycle_interval.type' AS accrual_cycle_interval,
         collateral / 1e8 * price / 100.0 AS collateral_value
  FROM (SELECT *, CASE WHEN json_valid(terms) THEN CAST(terms AS JSON) END AS t
        FROM facility_versions {_CURRENT})),
alloc AS (
  SELECT beneficiary_id AS facility_id,
         sum(amount) FILTER (WHERE obligation_type = 'Interest') / 100.0 AS interest_paid,
         sum(amount) FILTER (WHERE obligation_type = 'Disbursal') / 100.0 AS principal_paid,
         max(effective) FILTER (WHERE obligation_type = 'Interest') AS last_interest_payment,
         max(effective) FILTER (WHERE obligation_type = 'Disbursal') AS last_principal_payment
  FROM (SELECT * FROM allocation_versions {_CURRENT}) GROUP BY 1),
posted AS (
  SELECT facility_id, sum(total) / 100.0 AS posted
  FROM (SELECT * FROM accrual_versions {_CURRENT}) WHERE is_interest_accruals_posted GROUP BY 1),
settled AS (
  SELECT facility_id, sum(amount) / 100.0 AS settled
  FROM (SELECT * FROM disbursal_versions {_CURRENT}) WHERE is_settled GROUP BY 1)
"""

FACILITY_SUMMARY_SQL = f"""
WITH {_FACILITY_FIGURES},
changes AS (
  SELECT id AS facility_id, max(modified_at) AS last_collateral_change
  FROM facility_versions WHERE event_type = 'collateralization_state_changed' GROUP BY 1)
SELECT f.facility_id, f.customer_id,
       CAST(COALESCE(s.settled, 0) AS DECIMAL(18,2)) AS total_disbursed_usd,
       CAST(COALESCE(p.posted, 0) AS DECIMAL(18,2)) AS interest_incurred_usd,
       CAST(COALESCE(a.interest_paid, 0) AS DECIMAL(18,2)) AS interest_paid_usd,
       CAST(COALESCE(a.principal_paid, 0) AS DECIMAL(18,2)) AS principal_paid_usd,
       a.last_interest_payment, a.last_principal_payment, c.last_collateral_change, f.maturity,
       f.maturity < DATE '2026-01-01' AS matured
FROM fac f
LEFT JOIN settled s USING (facility_id) LEFT JOIN posted p USING (facility_id)
LEFT JOIN alloc a USING (facility_id) LEFT JOIN changes c USING (facility_id)
WHERE f.activated_at IS NOT NULL
"""

LOAN_BOOK_SQL = f"""
WITH {_FACILITY_FIGURES},
touched AS (SELECT id AS facility_id, max(modified_at) AS collateral_updated_at FROM facility_versions GROUP BY 1),
loans AS (
  SELECT d.id AS disbursal_id, f.*, d.effective, d.amount / 100.0 AS disbursed
  FROM (SELECT * FROM disbursal_versions {_CURRENT}) d JOIN fac f ON d.facility_id = f.facility_id
  WHERE d.is_settled AND f.activated_at IS NOT NULL),
s AS (
  SELECT l.*, l.disbursed / NULLIF(sum(l.disbursed) OVER (PARTITION BY l.facility_id), 0) AS share,
         a.interest_paid, a.principal_paid, a.last_interest_payment, p.posted, t.collateral_updated_at
  FROM loans l LEFT JOIN alloc a USING (facility_id) LEFT JOIN posted p USING (facility_id)
  LEFT JOIN touched t USING (facility_id)),
w AS (SELECT *, share * date_diff('day', effective, last_interest_payment) AS weight FROM s),
i AS (SELECT *, weight / NULLIF(sum(weight) OVER (PARTITION BY facility_id), 0) AS interest_share FROM w)
SELECT disbursal_id, facility_id, customer_id, effective, maturity, annual_rate, accrual_cycle_interval,
       CAST(disbursed AS DECIMAL(18,2)) AS disbursed_usd, share,
       COALESCE(share * collateral_value, 0) AS collateral_usd,
       COALESCE(share * principal_paid, 0) AS principal_paid_usd,
       COALESCE(interest_share * posted, 0) AS interest_incurred_usd,
       COALESCE(interest_share * interest_paid, 0) AS interest_paid_usd,
       collateral_updated_at
FROM i
"""

LOAN_RESERVES_SQL = f"""
WITH book AS ({LOAN_BOOK_SQL}),
late AS ({FACILITY_DELINQUENCY_SQL}),
bands(category, rate, lo, hi) AS (VALUES
  ('A1', 0.00, 0, 7), ('A2', 1.00, 8, 30), ('B', 5.00, 31, 60), ('C1', 15.00, 61, 90),
  ('C2', 25.00, 91, 120), ('D1', 50.00, 121, 150), ('D2', 75.00, 151, 180), ('E', 100.00, 181, 50000)),
r AS (
  SELECT b.disbursal_id, b.facility_id,
         CAST(b.disbursed_usd AS DOUBLE) + b.interest_incurred_usd - b.interest_paid_usd - b.principal_paid_usd
           AS balance_usd,
         b.collateral_usd, COALESCE(l.days_overdue, 0) AS days_overdue
  FROM book b LEFT JOIN late l USING (facility_id)
  WHERE b.maturity IS NOT NULL AND b.maturity >= DATE '2026-01-01')
SELECT r.disbursal_id, r.facility_id, r.balance_usd, r.collateral_usd,
       r.balance_usd - r.collateral_usd AS net_risk_usd, r.days_overdue, bands.category,
       CAST(bands.rate AS DECIMAL(5,2)) AS reserve_rate,
       bands.rate / 100.0 * greatest(r.balance_usd - r.collateral_usd, 0) AS reserve_usd
FROM r LEFT JOIN bands ON r.days_overdue BETWEEN bands.lo AND bands.hi
"""

PROJECTED_CASH_FLOWS_SQL = f"""
WITH book AS ({LOAN_BOOK_SQL}),
steps AS (
  SELECT b.*, CAST(s AS DATE) AS step
  FROM book b,
       unnest(CASE WHEN b.effective IS NULL OR b.maturity IS NULL
                        OR date_trunc('month', b.effective) > date_trunc('month', b.maturity)
                   THEN []::DATE[]
                   WHEN b.accrual_cycle_interval IS NOT DISTINCT FROM 'end_of_day'
                   THEN generate_series(CAST(b.effective AS TIMESTAMP), CAST(last_day(b.maturity) AS TIMESTAMP),
                                        INTERVAL 1 DAY)::DATE[]
                   ELSE generate_series(CAST(date_trunc('month', b.effective) AS TIMESTAMP),
                                        CAST(date_trunc('month', b.maturity) AS TIMESTAMP), INTERVAL 1 MONTH)::DATE[]
              END) AS t(s)),
interest AS (
  SELECT disbursal_id, facility_id, 'projected_interest_cash_flow' AS flow_type,
         greatest(CAST(date_trunc('month', step) AS DATE), effective) AS period_start,
         least(last_day(step), maturity) AS period_end, disbursed_usd, annual_rate
  FROM steps)
SELECT disbursal_id, facility_id, flow_type, period_start, period_end,
       CAST(date_diff('day', period_start, period_end) + 1 AS INTEGER) AS days,
       CAST(disbursed_usd AS DOUBLE) * CAST(annual_rate AS DOUBLE) / 100 / 360
         * (date_diff('day', period_start, period_end) + 1) AS amount_usd
FROM interest
UNION ALL
SELECT disbursal_id, facility_id, 'projected_principal_cash_flow', effective, maturity,
       CAST(date_diff('day', effective, maturity) + 1 AS INTEGER), CAST(disbursed_usd AS DOUBLE)
FROM book
"""

PROJECTED_BALANCE_SQL = f"""
WITH flows AS ({PROJECTED_CASH_FLOWS_SQL})
SELECT 'TODO' AS label_a, 'TODO' AS label_b,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 1), 0) AS m01,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 2), 0) AS m02,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 3), 0) AS m03,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 4), 0) AS m04,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 5), 0) AS m05,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 6), 0) AS m06,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 7), 0) AS m07,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 8), 0) AS m08,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 9), 0) AS m09,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 10), 0) AS m10,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 11), 0) AS m11,
       COALESCE(sum(amount_usd) FILTER (WHERE year(period_end) = 2026 AND month(period_end) = 12), 0) AS m12
FROM flows
"""

RUNNING_DISBURSED_SQL = f"""
WITH d AS (
  SELECT id AS disbursal_id, facility_id, effective, CAST(amount / 100.0 AS DECIMAL(18,2)) AS amount_usd
  FROM (SELECT * FROM disbursal_versions {_CURRENT}) WHERE is_settled)
SELECT a.disbursal_id, a.facility_id, a.effective, a.amount_usd,
       (SELECT sum(b.amount_usd) FROM d b
        WHERE b.facility_id IS NOT DISTINCT FROM a.facility_id
          AND (b.effective <= a.effective OR b.effective IS NULL)
          AND NOT (a.effective IS NULL AND b.effective IS NOT NULL)) AS running_usd
FROM d a
"""

PAYMENT_SUMMARY_SQL = f"""
SELECT payment_id, min(beneficiary_id) AS facility_id,
       CAST(sum(amount) / 100.0 AS DECIMAL(18,2)) AS allocated_usd,
       max(effective) AS last_effective, min(created_at) AS first_created_at, max(modified_at) AS last_modified_at,
       list_sort(list_distinct(list(obligation_type))) AS obligation_types
FROM (SELECT * FROM allocation_versions {_CURRENT})
WHERE payment_id IS NOT NULL
GROUP BY payment_id
"""

PAYMENT_HISTORY_SQL = f"""
WITH p AS ({PAYMENT_SUMMARY_SQL}),
f AS (SELECT id, customer_id FROM facility_versions {_CURRENT})
SELECT p.payment_id, p.facility_id, f.customer_id, p.allocated_usd, p.last_effective, p.first_created_at,
       p.last_modified_at
FROM p LEFT JOIN f ON f.id = p.facility_id
"""

ACTIVE_LOANS_SQL = f"""
WITH f AS (SELECT * FROM facility_versions {_CURRENT}),
d AS (SELECT facility_id, count(*) AS n, sum(amount) / 100.0 AS usd
      FROM (SELECT * FROM disbursal_versions {_CURRENT}) GROUP BY 1)
SELECT f.id AS facility_id, f.customer_id, f.activated_at, d.n AS disbursal_count,
       CAST(d.usd AS DECIMAL(18,2)) AS disbursed_usd
FROM f LEFT JOIN d ON d.facility_id = f.id
WHERE f.is_matured = false
"""

COLLATERAL_AT_LATEST_PRICE_SQL = f"""
WITH price AS (
  SELECT price FROM facility_versions WHERE price IS NOT NULL
  ORDER BY modified_at DESC, _row_id DESC LIMIT 1),
f AS (SELECT * FROM facility_versions {_CURRENT})
SELECT f.id AS facility_id, CAST(f.collateral / 100000000.0 AS DECIMAL(18,8)) AS collateral_btc,
       CAST((SELECT price FROM price) / 100.0 AS DECIMAL(18,2)) AS latest_price_usd,
       f.collateral / 1e8 * ((SELECT price FROM price) / 100.0) AS value_usd
FROM f
"""

COLLATERAL_WATCHLIST_SQL = f"""
WITH price AS (SELECT price FROM facility_versions WHERE price IS NOT NULL
               ORDER BY modified_at DESC, _row_id DESC LIMIT 1),
f AS (SELECT *, CASE WHEN json_valid(terms) THEN CAST(terms AS JSON) END AS t
      FROM facility_versions {_CURRENT}),
v AS (SELECT id AS facility_id, customer_id, CAST(amount / 100.0 AS DECIMAL(18,2)) AS amount_usd,
             CAST(collateral / 100000000.0 AS DECIMAL(18,8)) AS collateral_btc,
             CAST((SELECT price FROM price) / 100.0 AS DECIMAL(18,2)) AS latest_price_usd,
             collateral / 1e8 * ((SELECT price FROM price) / 100.0) / NULLIF(amount / 100.0, 0) * 100 AS cvl,
             CAST(t ->> '$.initial_cvl' AS DOUBLE) AS initial_cvl,
             CAST(t ->> '$.margin_call_cvl' AS DOUBLE) AS margin_call_cvl,
             CAST(t ->> '$.liquidation_cvl' AS DOUBLE) AS liquidation_cvl
      FROM f WHERE activated_at IS NOT NULL)
SELECT *, CASE WHEN cvl IS NULL OR liquidation_cvl IS NULL THEN NULL
               WHEN cvl < liquidation_cvl THEN 'liquidation'
               WHEN cvl < margin_call_cvl THEN 'margin_call'
               WHEN cvl < initial_cvl THEN 'below_initial' ELSE 'ok' END AS state
FROM v
"""

LOAN_BOOK_HISTORY_SQL = """
WITH times AS (SELECT modified_at FROM facility_versions UNION ALL SELECT modified_at FROM disbursal_versions
  UNION ALL SELECT modified_at FROM accrual_versions UNION ALL SELECT modified_at FROM allocation_versions),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(modified_at)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(modified_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t FROM times),
fac AS (SELECT t, f.* FROM months JOIN facility_versions f ON modified_at < t
  QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY version DESC, modified_at DESC, _row_id DESC) = 1),
dis AS (SELECT t, d.* FROM months JOIN disbursal_versions d ON modified_at < t
  QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY version DESC, modified_at DESC, _row_id DESC) = 1),
acc AS (SELECT t, a.* FROM months JOIN accrual_versions a ON modified_at < t
  QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY version DESC, modified_at DESC, _row_id DESC) = 1),
alc AS (SELECT t, a.* FROM months JOIN allocation_versions a ON modified_at < t
  QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY version DESC, modified_at DESC, _row_id DESC) = 1),
paid AS (SELECT t, beneficiary_id AS facility_id,
    sum(amount) FILTER (obligation_type = 'Interest') / 100.0 AS interest,
    sum(amount) FILTER (obligation_type = 'Disbursal') / 100.0 AS principal,
    max(effective) FILTER (obligation_type = 'Interest') AS last_interest FROM alc GROUP BY ALL),
posted AS (SELECT t, facility_id, sum(total) / 100.0 AS incurred FROM acc WHERE is_interest_accruals_posted GROUP BY ALL),
loans AS (SELECT d.t, d.id AS disbursal_id, d.facility_id, f.customer_id, d.effective,
    CASE WHEN json_valid(f.terms) AND f.terms ->> '$.duration.type' = 'months' THEN
      CAST(CAST(f.activated_at AS DATE) + to_months(CAST(f.terms ->> '$.duration.value' AS INTEGER)) AS DATE) END AS maturity,
    f.collateral / 1e8 * f.price / 100.0 AS collateral, d.amount, p.interest, p.principal, o.incurred,
    date_diff('day', d.effective, p.last_interest) AS days
  FROM dis d JOIN fac f ON f.t = d.t AND f.id = d.facility_id AND f.activated_at IS NOT NULL
  LEFT JOIN paid p ON p.t = d.t AND p.facility_id = d.facility_id
  LEFT JOIN posted o ON o.t = d.t AND o.facility_id = d.facility_id WHERE d.is_settled),
shares AS (SELECT *, amount / NULLIF(sum(amount) OVER w, 0) AS share,
    amount * days / NULLIF(sum(amount * days) OVER w, 0)::DOUBLE AS interest_share FROM loans
  WINDOW w AS (PARTITION BY t, facility_id))
SELECT CAST(t AS DATE) AS month_start, disbursal_id, facility_id, customer_id, effective, maturity,
  CAST(amount / 100.0 AS DECIMAL(18,2)) AS disbursed_usd, share, COALESCE(share * collateral, 0) AS collateral_usd,
  COALESCE(share * principal, 0) AS principal_paid_usd,
  CASE WHEN share IS NULL THEN 0 ELSE COALESCE(interest_share * incurred, 0) END AS interest_incurred_usd,
  CASE WHEN share IS NULL THEN 0 ELSE COALESCE(interest_share * interest, 0) END AS interest_paid_usd
FROM shares
"""
