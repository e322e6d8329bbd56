"""The hourly rebuild: every model and report from the latest raw loads, as one run.

The loan book, the ledger closure and the chart balances are published first,
since most models read them. All others are independent and are built side by
side.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import customers, deposits, ledger, lending, lookups, reports, warehouse
from ledgerline.sources.warehouse import publish_many

SHARED = (lending.loan_book, ledger.chart_balances)
MODELS = (
    lending.facility_history, lending.accrual_history, lending.disbursal_history, lending.obligation_aging,
    lending.facility_summary, lending.facility_delinquency, lending.loan_reserves, lending.projected_cash_flows,
    lending.projected_balance, lending.payment_summary, lending.payment_history, lending.active_loans,
    lending.running_disbursed, lending.collateral_at_latest_price,
    deposits.deposit_history, deposits.withdrawal_history, deposits.deposit_balances, deposits.threshold_confirmations,
    deposits.large_transactions, deposits.account_holders,
    customers.kyc_flatten, customers.customer_identities, customers.customer_documents,
    ledger.hierarchy_paths, ledger.account_balances, ledger.member_balances, ledger.chart_of_accounts, ledger.trial_balance,
    ledger.balance_sheet, ledger.income_statement, ledger.cash_flow_statement, ledger.equity_changes, ledger.liquidity_reserve,
    warehouse.facility_accounts, warehouse.account_roles,
    reports.guarantee_links, reports.pledged_collateral, reports.net_risk_report, reports.credit_register,
    reports.loan_portfolio, reports.loan_status_report, reports.loan_statement, reports.facility_approvals,
)
#: These publish their own tables: current states, lookups and every filing in its export layout.
SELF_PUBLISHED = (warehouse.current_state, lookups.load_seed, reports.apply_layout)


def warehouse_refresh(spark: SparkSession, data_dir: str, schema: str = "models") -> DataFrame:
    """Rebuild and publish everything; returns (model, row_count) for each job."""
    built = {make.__name__: make(spark, data_dir) for make in SHARED}
    built |= publish_many(spark, {make.__name__: partial(make, spark, data_dir) for make in MODELS}, schema, parallel=8)
    built |= {make.__name__: make(spark, data_dir) for make in SELF_PUBLISHED}
    return reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model"), "row_count") for name, df in built.items()])
