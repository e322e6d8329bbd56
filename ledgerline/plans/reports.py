"""Regulatory filings and lending reports over a folder of raw tables.

All reports read the published loan book, which is computed once for each state of
the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import credit, deposits, kyc, layout, reports
from ledgerline.operators.versioning import current_rows
from ledgerline.plans import customers as customer_jobs
from ledgerline.plans import lending, lookups
from ledgerline.plans.lending import DEFAULT_AS_OF, LOAN_BOOK_SQL, LOAN_RESERVES_SQL
from ledgerline.sources.tables import read_raw
from ledgerline.sources.warehouse import publish_and_read, publish_many


class _Inputs:
    """The raw tables a report reads, and the shared loan-book pieces built from them."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF):
        def r(name: str) -> DataFrame:
            return read_raw(spark, data_dir, name)

        self.spark, self.data_dir, self.as_of = spark, data_dir, as_of
        self.facilities, self.disbursals = r("facility_versions"), r("disbursal_versions")
        self.accruals, self.allocations = r("accrual_versions"), r("allocation_versions")
        self.obligations, self.customers = r("obligation_versions"), r("customer_versions")
        self.applicants, self.accounts = r("kyc_applicants"), r("deposit_account_versions")
        self.deposits, self.withdrawals = r("deposit_versions"), r("withdrawal_versions")

    def loans(self) -> DataFrame:
        return lending.loan_book(self.spark, self.data_dir)

    def delinquency(self) -> DataFrame:
        return credit.facility_delinquency(self.obligations, self.as_of)

    def positions(self) -> DataFrame:
        late = self.delinquency()
        reserved = credit.reserve_positions(self.loans(), late, self.as_of)
        return reports.loan_positions(reserved, late, self.facilities, self.disbursals, self.customers,
                                      self.allocations)

    def names(self) -> DataFrame:
        return reports.borrower_names(kyc.kyc_flatten(self.applicants))


def guarantee_links(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.guarantee_links(_Inputs(spark, data_dir, as_of).positions())


def pledged_collateral(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.pledged_collateral(_Inputs(spark, data_dir, as_of).positions())


def net_risk_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.net_risk_report(_Inputs(spark, data_dir, as_of).positions())


def credit_register(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """NRP-41 file 2, rendered in its 78-field layout."""
    frame = reports.credit_register_frame(_Inputs(spark, data_dir, as_of).positions())
    return layout.apply_layout(frame, reports.CREDIT_REGISTER_LAYOUT)


def loan_portfolio(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(spark, data_dir, as_of)
    return reports.loan_portfolio(i.loans(), i.delinquency(), i.names(), i.disbursals, i.customers,
                                  i.facilities, as_of)


def loan_status_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Status of every loan at ``as_of`` and at the start of the month before it."""
    before = (dt.date.fromisoformat(as_of).replace(day=1) - dt.timedelta(days=1)).replace(day=1).isoformat()
    known = read_raw(spark, data_dir, "obligation_versions").filter(F.col("modified_at") < F.lit(before).cast("timestamp"))
    return reports.loan_status_report(loan_portfolio(spark, data_dir, as_of), lending.loan_book_as_of(spark, data_dir, before),
                                      credit.facility_delinquency(known, before))


def loan_statement(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(spark, data_dir, as_of)
    return reports.loan_statement(i.loans(), i.allocations, i.disbursals, i.delinquency(), i.names())


def debtor_register(spark: SparkSession, data_dir: str, countries: DataFrame | None = None) -> DataFrame:
    """NRP-41 file 1: borrowers with usable identity documents."""
    i = _Inputs(spark, data_dir)
    return reports.debtor_register(i.customers, kyc.customer_profile(i.applicants), countries)


def insured_customers(spark: SparkSession, data_dir: str, countries: DataFrame | None = None) -> DataFrame:
    """NRSF-03 file 1, rendered in its 27-field layout."""
    i = _Inputs(spark, data_dir)
    frame = reports.insured_customers(i.customers, kyc.customer_profile(i.applicants), i.facilities, countries=countries)
    return layout.apply_layout(frame, reports.INSURED_CUSTOMERS_LAYOUT)


def regulator_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both customer files with the regulator's country codes, and list the codes of every customer in them."""
    i = _Inputs(spark, data_dir)
    countries = lookups.lookup(spark, data_dir, "countries")
    publish_many(spark, {"nrp_41_01_persona": debtor_register(spark, data_dir, countries),
                         "nrsf_03_01_cliente": insured_customers(spark, data_dir, countries)}, "filings_by_country")
    return reports.country_code_list(i.customers, kyc.kyc_flatten(i.applicants), countries)


def insured_deposits(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(spark, data_dir, as_of)
    balances = deposits.deposit_balances(i.deposits, i.withdrawals)
    return reports.insured_deposits(balances, i.accounts, i.customers, i.facilities, as_of)


def large_transaction_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _Inputs(spark, data_dir)
    large = deposits.large_movements(i.deposits, i.withdrawals, i.accounts, i.customers)
    return reports.large_transaction_filing(large, i.names())


def facility_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: initialization, pending facility, first activation event, outcome and times."""
    f = read_raw(spark, data_dir, "facility_versions")
    hist = f.groupBy("id").agg(
        F.min("created_at").alias("proposed_at"),
        F.min("pending_credit_facility_id").alias("pending_credit_facility_id"),
        F.min(F.when(F.col("event_type") == "activated", F.col("modified_at"))).alias("activation_recorded_at"),
        F.count_distinct("_row_id").alias("version_rows"),
        F.max("version").alias("latest_version"))
    cur = current_rows(f).select("id", "customer_id", "activated_at", "collateralization_state", "is_completed",
                                 "is_matured", "event_type")
    return (hist.join(cur, "id").select(
        F.col("id").alias("facility_id"), "customer_id", "pending_credit_facility_id", "proposed_at",
        "activation_recorded_at", "activated_at",
        F.col("activated_at").isNotNull().alias("approved"),
        F.when(F.col("activated_at").isNotNull(),
               F.timestamp_diff("HOUR", F.col("proposed_at"), F.col("activated_at"))).alias("hours_to_activation"),
        "collateralization_state", F.col("event_type").alias("latest_event"), "latest_version", "version_rows",
        "is_completed", "is_matured"))


def apply_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every filing in its export layout, publish each, and list them with their sizes."""
    # Three filings read the loan positions: store them once and read the stored copy.
    positions = publish_and_read(spark, _Inputs(spark, data_dir).positions(), "loan_positions")
    filings = {
        "nrp_41_01_persona": layout.apply_layout(debtor_register(spark, data_dir), reports.DEBTOR_REGISTER_LAYOUT),
        "nrp_41_02_referencia": layout.apply_layout(reports.credit_register_frame(positions),
                                                    reports.CREDIT_REGISTER_LAYOUT),
        "nrp_41_03_referencia_garantia": layout.apply_layout(
            reports.guarantee_links_frame(reports.guarantee_links(positions)), reports.GUARANTEE_LINKS_LAYOUT),
        "nrp_41_07_garantia_pignorada": layout.apply_layout(
            reports.pledged_collateral_frame(reports.pledged_collateral(positions)),
            reports.PLEDGED_COLLATERAL_LAYOUT),
        "nrsf_03_01_cliente": insured_customers(spark, data_dir),
        "nrsf_03_02_depositos": layout.apply_layout(insured_deposits(spark, data_dir), reports.INSURED_DEPOSITS_LAYOUT),
        "uif_07_otros_medios_electronicos": layout.apply_layout(large_transaction_filing(spark, data_dir),
                                                                reports.LARGE_TRANSACTION_LAYOUT),
    }
    published = publish_many(spark, filings, "filings")
    parts = [published[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("filing"), F.lit(len(filings[name].columns)).alias("field_count"), "row_count")
        for name in filings]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over the raw tables registered as views under their names (UTC session).

_CURRENT = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, modified_at DESC, _row_id DESC) = 1"

_PUBLIC_IDS = f"""
dpub AS (SELECT id, public_id FROM disbursal_versions {_CURRENT}),
fpub AS (SELECT id, public_id FROM facility_versions {_CURRENT}),
cpub AS (SELECT id, public_id FROM customer_versions {_CURRENT})
"""

GUARANTEE_LINKS_SQL = f"""
WITH book AS ({LOAN_BOOK_SQL}), {_PUBLIC_IDS},
g AS (SELECT b.disbursal_id, d.public_id AS loan_public_id, f.public_id AS facility_public_id,
             COALESCE(b.collateral_usd / NULLIF(CAST(b.disbursed_usd AS DOUBLE), 0) * 100, 1) AS coverage_pct
      FROM book b LEFT JOIN dpub d ON d.id = b.disbursal_id LEFT JOIN fpub f ON f.id = b.facility_id
      WHERE b.maturity IS NOT NULL AND b.maturity >= DATE '2026-01-01')
SELECT *, CAST(CAST(round(CAST(coverage_pct AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR) AS coverage_text
FROM g
"""

PLEDGED_COLLATERAL_SQL = f"""
WITH book AS ({LOAN_BOOK_SQL}), {_PUBLIC_IDS}
SELECT b.disbursal_id, c.public_id AS customer_public_id, d.public_id AS loan_public_id, b.collateral_usd,
       CAST(b.collateral_updated_at AS DATE) AS deposit_date, b.maturity
FROM book b LEFT JOIN dpub d ON d.id = b.disbursal_id LEFT JOIN cpub c ON c.id = b.customer_id
WHERE b.maturity IS NOT NULL AND b.maturity >= DATE '2026-01-01'
"""

NET_RISK_REPORT_SQL = f"""
WITH r AS ({LOAN_RESERVES_SQL}), book AS ({LOAN_BOOK_SQL}), {_PUBLIC_IDS}
SELECT r.disbursal_id, c.public_id AS customer_public_id, f.public_id AS facility_public_id,
       d.public_id AS loan_public_id, r.balance_usd AS principal_balance_usd, r.collateral_usd AS guarantee_usd,
       r.category, r.net_risk_usd, r.reserve_rate, r.reserve_usd
FROM r JOIN book b USING (disbursal_id)
LEFT JOIN dpub d ON d.id = r.disbursal_id LEFT JOIN fpub f ON f.id = r.facility_id
LEFT JOIN cpub c ON c.id = b.customer_id
"""

REGULATOR_COUNTRY_CODES_SQL = f"""
WITH codes AS (SELECT regexp_extract(line, '([^,]*)$', 1) AS iso,
                      CAST(min(CAST(split_part(line, ',', 1) AS BIGINT)) AS VARCHAR) AS code
               FROM lookup_lines WHERE file_name = 'countries' AND line_no > 0 GROUP BY 1 HAVING iso <> ''),
c AS (SELECT cu.id AS customer_id, cu.public_id AS customer_public_id, i.customer_id IS NOT NULL AS identified,
             i.residence_iso, r.code AS residence_code, n.code AS nationality_code
      FROM (SELECT * FROM customer_versions {_CURRENT}) cu
      LEFT JOIN ({customer_jobs.CUSTOMER_IDENTITIES_SQL}) i ON i.customer_id = cu.id
      LEFT JOIN codes r ON r.iso = i.residence_iso LEFT JOIN codes n ON n.iso = i.nationality_iso)
SELECT 'NRP-41' AS file, customer_id, customer_public_id, residence_code, nationality_code,
       CASE WHEN residence_iso = 'SLV' AND residence_code IS NOT NULL THEN 'Y' ELSE 'N' END AS resident
FROM c WHERE identified
UNION ALL
SELECT 'NRSF-03', customer_id, customer_public_id, residence_code, nationality_code, '0' FROM c
"""
