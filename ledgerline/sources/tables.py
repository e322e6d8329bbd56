"""Declared schemas of the bank's raw tables and a typed reader.

Every raw table is read with its declared schema, never an inferred one,
so that a column that changes type upstream stops the job instead of
silently turning into NULLs. Money is in cents (USD) and collateral in
sats; JSON columns hold text and are parsed by the operators that need
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.session import table_path, use_utc

_VERSIONED_HEAD = "id string, version int, created_at timestamp, modified_at timestamp"
_LOAD_TAIL = "_load_id string, _row_id string"

RAW_SCHEMAS: dict[str, str] = {
    "customer_versions": (
        f"{_VERSIONED_HEAD}, activity string, applicant_id string, customer_type string, email string, "
        "kyc_verification string, level string, public_id string, telegram_handle string, "
        f"is_kyc_approved boolean, {_LOAD_TAIL}"
    ),
    "deposit_account_versions": (
        f"{_VERSIONED_HEAD}, account_holder_id string, account_ids string, public_id string, status string, {_LOAD_TAIL}"
    ),
    "facility_versions": (
        f"{_VERSIONED_HEAD}, event_type string, account_ids string, activated_at timestamp, amount bigint, "
        "collateral bigint, collateral_id string, collateralization_ratio string, collateralization_state string, "
        "customer_id string, customer_type string, disbursal_credit_account_id string, "
        "interest_accrual_cycle_idx int, interest_period string, maturity_date date, outstanding string, "
        "pending_credit_facility_id string, price bigint, public_id string, terms string, is_completed boolean, "
        f"is_matured boolean, {_LOAD_TAIL}"
    ),
    "disbursal_versions": (
        f"{_VERSIONED_HEAD}, account_ids string, amount bigint, approval_process_id string, approved boolean, "
        "disbursal_credit_account_id string, due_date timestamp, effective date, facility_id string, "
        "liquidation_date timestamp, obligation_id string, overdue_date timestamp, public_id string, "
        "ledger_tx_ids string, is_approval_process_concluded boolean, is_cancelled boolean, is_settled boolean, "
        f"{_LOAD_TAIL}"
    ),
    "accrual_versions": (
        f"{_VERSIONED_HEAD}, account_ids string, accrued_at timestamp, amount bigint, effective date, "
        "facility_id string, facility_maturity_date date, idx int, obligation_id string, period string, "
        f"terms string, total bigint, tx_ref string, is_interest_accruals_posted boolean, {_LOAD_TAIL}"
    ),
    "obligation_versions": (
        f"{_VERSIONED_HEAD}, amount bigint, beneficiary_id string, defaulted_account_id string, "
        "defaulted_amount bigint, defaulted_date timestamp, due_amount bigint, due_date timestamp, effective date, "
        "liquidation_date timestamp, payment_allocation_amount bigint, obligation_type string, "
        "overdue_amount bigint, overdue_date timestamp, payment_id string, reference string, ledger_tx_ids string, "
        "payment_allocation_ids string, is_completed boolean, is_defaulted_recorded boolean, "
        f"is_due_recorded boolean, is_overdue_recorded boolean, receivable_account_ids string, {_LOAD_TAIL}"
    ),
    "allocation_versions": (
        f"{_VERSIONED_HEAD}, payment_holding_account_id string, amount bigint, beneficiary_id string, "
        "effective date, ledger_tx_id string, obligation_id string, payment_allocation_idx int, "
        f"obligation_type string, payment_id string, receivable_account_id string, {_LOAD_TAIL}"
    ),
    "deposit_versions": (
        f"{_VERSIONED_HEAD}, amount bigint, deposit_account_id string, public_id string, reference string, "
        f"status string, ledger_tx_ids string, {_LOAD_TAIL}"
    ),
    "withdrawal_versions": (
        f"{_VERSIONED_HEAD}, amount bigint, approval_process_id string, approved boolean, "
        "deposit_account_id string, public_id string, reference string, status string, ledger_tx_ids string, "
        "is_approval_process_concluded boolean, is_cancelled boolean, is_confirmed boolean, "
        f"{_LOAD_TAIL}"
    ),
    "ledger_members": (
        "account_set_id string, member_id string, member_type string, member_code string, member_name string, "
        "normal_balance_type string, transitive boolean, created_at timestamp, _load_id string"
    ),
    "balance_history": (
        "journal_id string, account_id string, currency string, version int, recorded_at timestamp, "
        "values string, _load_id string, _row_id string"
    ),
    "kyc_applicants": (
        "customer_id string, recorded_at timestamp, content string, "
        "document_images array<struct<image_id:string,base64_image:string>>, _load_id string, _row_id string"
    ),
}

#: Landed replies and events of outside services. They are kept apart from the bank's own tables.
SERVICE_SCHEMAS = {
    "exchange_responses": ("response_id bigint, endpoint string, symbol string, requested_at timestamp, status int, "
                           "body string, _load_id string"),
    "kyc_inbox": "inbox_id bigint, recorded_at timestamp, event_type string, payload string, _load_id string",
    "kyc_replies": ("reply_id bigint, customer_id string, requested_at timestamp, status int, body string, "
                    "_load_id string"),
}

VERSIONED_TABLES = (
    "customer_versions",
    "deposit_account_versions",
    "facility_versions",
    "disbursal_versions",
    "accrual_versions",
    "obligation_versions",
    "allocation_versions",
    "deposit_versions",
    "withdrawal_versions",
)


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL((RAW_SCHEMAS | SERVICE_SCHEMAS)[name])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (UTC session)."""
    use_utc(spark)
    return spark.read.schema(raw_schema(name)).parquet(table_path(data_dir, name))


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Raise if the stored columns differ in name or type from the declared schema."""
    stored = spark.read.parquet(path).schema
    declared = raw_schema(name)
    got = {f.name: f.dataType.simpleString() for f in stored.fields}
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        changed = sorted(k for k in set(got) & set(want) if got[k] != want[k])
        raise ValueError(
            f"table {name} at {path} does not match its declared schema: "
            f"missing={missing} extra={extra} changed={[(k, got[k], want[k]) for k in changed]}"
        )
