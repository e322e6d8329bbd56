"""Schemas of the JSON text columns, parsed once per column with ``from_json``.

Only the paths that the jobs read are declared; unknown keys are ignored.
Parsing is permissive: text that is not valid JSON yields NULL fields for
that row and never fails the other rows. Timestamps inside JSON are read
as text and cast, which accepts ISO-8601 with a ``Z`` suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TERMS = (
    "annual_rate decimal(12,6), one_time_fee_rate decimal(12,6), initial_cvl decimal(12,6), "
    "margin_call_cvl decimal(12,6), liquidation_cvl decimal(12,6), "
    "duration struct<type:string, value:int>, accrual_interval struct<type:string>, "
    "accrual_cycle_interval struct<type:string>, "
    "interest_due_duration_from_accrual struct<type:string, value:int>, "
    "obligation_overdue_duration_from_due struct<type:string, value:int>, "
    "obligation_liquidation_duration_from_due struct<type:string, value:int>"
)

PERIOD = "start string, `end` string, `interval` struct<type:string>"

OUTSTANDING = "disbursed bigint, interest bigint"

# The twelve ledger roles a credit facility names in its account_ids JSON.
FACILITY_ACCOUNT_KEYS = (
    "facility_account_id",
    "collateral_account_id",
    "fee_income_account_id",
    "interest_income_account_id",
    "interest_defaulted_account_id",
    "disbursed_defaulted_account_id",
    "interest_receivable_due_account_id",
    "disbursed_receivable_due_account_id",
    "interest_receivable_overdue_account_id",
    "disbursed_receivable_overdue_account_id",
    "interest_receivable_not_yet_due_account_id",
    "disbursed_receivable_not_yet_due_account_id",
)

FACILITY_ACCOUNTS = ", ".join(f"{k} string" for k in FACILITY_ACCOUNT_KEYS)

BALANCE_VALUES = (
    "journal_id string, account_id string, currency string, version int, "
    "settled struct<dr_balance:string, cr_balance:string>, "
    "pending struct<dr_balance:string, cr_balance:string>"
)

KYC_CONTENT = (
    "id string, inspectionId string, createdAt string, errorCode string, "
    "info struct<firstName:string, lastName:string, dob:string, gender:string, country:string, "
    "nationality:string, addresses:array<struct<formattedAddress:string>>, "
    "idDocs:array<struct<country:string, idDocType:string, number:string>>>, "
    "questionnaires array<struct<id:string, sections:struct<personalInformation:struct<"
    "items:map<string, struct<value:string>>>>>>"
)


def parse(c: Column | str, schema: str) -> Column:
    """Permissive ``from_json``: bad or missing JSON gives a NULL struct."""
    col = F.col(c) if isinstance(c, str) else c
    return F.from_json(col, schema, {"mode": "PERMISSIVE"})


def json_timestamp(c: Column) -> Column:
    """ISO-8601 text (``...Z`` or offset) to a timestamp; unparseable text gives NULL."""
    return F.try_to_timestamp(c)
