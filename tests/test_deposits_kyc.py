"""Deposit thresholds, balances and KYC document rules on hand-built rows."""

import json

from builders import d, table, ts
from ledgerline.operators import deposits, kyc, layout, reports


def test_threshold_boundary_and_reversal(spark):
    dep = table(spark, "deposit_versions", [
        {"id": "below", "amount": 2_499_999, "status": "Confirmed", "deposit_account_id": "a"},
        {"id": "at", "amount": 2_500_000, "status": "Confirmed", "deposit_account_id": "a",
         "modified_at": ts("2024-02-01 00:00:00")},
        {"id": "at", "version": 2, "amount": 2_500_000, "status": "Reverted", "deposit_account_id": "a",
         "modified_at": ts("2024-03-01 00:00:00")},
        {"id": "never", "amount": 9_000_000, "status": "Reverted", "deposit_account_id": "a"},
    ])
    wd = table(spark, "withdrawal_versions", [])
    got = {(r.kind, r.id): r.first_confirmed_at for r in deposits.threshold_confirmations(dep, wd).collect()}
    assert got == {("deposit", "at"): ts("2024-02-01 00:00:00")}


def test_balances_count_cancelled_approved_withdrawals(spark):
    dep = table(spark, "deposit_versions", [{"id": "d", "amount": 10_000, "deposit_account_id": "a"}])
    wd = table(spark, "withdrawal_versions", [
        {"id": "w1", "amount": 2_500, "approved": True, "is_cancelled": True, "deposit_account_id": "a"},
        {"id": "w2", "amount": 1_000, "approved": None, "deposit_account_id": "a"},
    ])
    row = deposits.deposit_balances(dep, wd).first()
    assert float(row.balance_usd) == 75.0


# Identity documents below are made up for the test.
GOOD = json.dumps({"id": "app1", "info": {"firstName": "Ana María", "lastName": "Pérez", "country": "SLV",
                                          "idDocs": [{"country": "SLV", "idDocType": "ID_CARD", "number": "1-2"}]},
                   "questionnaires": [{"sections": {"personalInformation": {"items": {
                       "DUI": {"value": "1-2"}, "taxIdentificationNum": {"value": "T9"}}}}}]})
NO_ARRAYS = json.dumps({"id": "app2", "info": {"firstName": "Solo"}})
ERROR = json.dumps({"description": "Applicant not found", "code": 404, "errorCode": 1004})


def test_newest_unusable_document_drops_the_customer(spark):
    docs = table(spark, "kyc_applicants", [
        {"customer_id": "c1", "recorded_at": ts("2024-01-01 00:00:00"), "content": GOOD, "document_images": []},
        {"customer_id": "c1", "recorded_at": ts("2024-02-01 00:00:00"), "content": ERROR, "document_images": []},
        {"customer_id": "c2", "recorded_at": ts("2024-01-01 00:00:00"), "content": GOOD[:40],
         "document_images": []},
        {"customer_id": "c3", "recorded_at": ts("2024-01-01 00:00:00"), "content": NO_ARRAYS,
         "document_images": [("i1", "AAAA")]},
        {"customer_id": "c4", "recorded_at": ts("2024-01-01 00:00:00"), "content": GOOD, "document_images": []},
    ])
    latest = {r.customer_id: r for r in kyc.kyc_latest(docs).collect()}
    assert set(latest) == {"c3", "c4"} and latest["c3"].image_count == 1
    flat = {r.customer_id: r for r in kyc.kyc_flatten(docs).collect()}
    assert flat["c3"].id_docs == [] and flat["c3"].dui is None
    ids = {r.customer_id: r for r in kyc.customer_identities(kyc.kyc_flatten(docs)).collect()}
    assert ids["c4"].passport_number == "1-2" and ids["c4"].tax_id_number == "T9"


def test_enrich_cuts_off_at_first_hard_failure(spark):
    keys = spark.createDataFrame([("a", ts("2024-01-01 00:00:00")), ("b", ts("2024-01-02 00:00:00")),
                                  ("c", ts("2024-01-03 00:00:00")), ("d", ts("2024-01-04 00:00:00"))],
                                 "customer_id string, recorded_at timestamp")
    responses = spark.createDataFrame([("a", 200, GOOD), ("b", 404, None), ("c", 429, None), ("d", 200, GOOD)],
                                      "customer_id string, status int, body string")
    got = {r.customer_id: r.outcome for r in kyc.enrich_changed(keys, responses).collect()}
    assert got == {"a": "landed", "b": "skipped", "c": "deferred", "d": "deferred"}


def test_kyc_sync_resumes_after_a_rate_limit(spark):
    import tempfile

    from ledgerline.streaming import kyc as sync

    # Inbox events and provider replies are made up for the test.
    inbox = spark.createDataFrame(
        [('{"externalUserId": "a"}', ts("2024-01-01 00:00:00")), ('{"externalUserId": "b"}', ts("2024-01-02 00:00:00")),
         ('{"externalUserId": "c"}', ts("2024-01-03 00:00:00"))], "payload string, recorded_at timestamp")
    limited = spark.createDataFrame([("a", 200, GOOD), ("b", 429, None), ("c", 200, GOOD)],
                                    "customer_id string, status int, body string")
    healthy = spark.createDataFrame([("a", 200, GOOD), ("b", 200, GOOD), ("c", 200, GOOD)],
                                    "customer_id string, status int, body string")
    state = tempfile.mkdtemp(prefix="kyc-sync-")
    first = {r.customer_id for r in sync.kyc_sync(spark, inbox, limited, None, state).collect()}
    assert first == {"a"}
    second = {r.customer_id for r in sync.kyc_sync(spark, inbox, healthy, None, state).collect()}
    assert second == {"a", "b", "c"}
    landed = sync.landed_documents(spark, state)
    assert landed.count() == 3


def test_debtor_register_maps_repeated_iso_codes_once_and_caps_guarantees(spark):
    customers = table(spark, "customer_versions", [{"id": "c4", "public_id": "7"}, {"id": "c5", "public_id": "8"}])
    resident = json.loads(GOOD)
    resident["info"]["nationality"] = "SLV"
    resident["questionnaires"][0]["sections"]["personalInformation"]["items"]["countryOfResidence"] = {"value": "SLV"}
    docs = table(spark, "kyc_applicants", [
        {"customer_id": "c4", "recorded_at": ts("2024-01-01 00:00:00"), "content": json.dumps(resident),
         "document_images": []}])
    profile = kyc.customer_profile(docs)
    # a country list where the ISO code appears twice, as in the regulator's published list
    countries = spark.createDataFrame([("SLV", 9300), ("SLV", 9301)], "iso_alpha_3_code string, code long")
    rows = reports.debtor_register(customers, profile, countries).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.primer_nombre, r.segundo_nombre, r.primer_apellido, r.segundo_apellido) == ("ANA", "MARÍA", "PÉREZ", "")
    assert r.residente == "Y" and r.id_alterno == "1-2"
    assert (r.pais_residencia, r.nacionalidad) == ("9300", "9300")

    facilities = table(spark, "facility_versions", [{"id": "f", "customer_id": "c4", "collateral": 100_000_000,
                                                     "price": 2_000_000}])
    capped = {r.customer_id: r.saldo_garantizado for r in
              reports.insured_customers(customers, profile, facilities).collect()}
    assert capped == {"c4": 10289.0, "c5": 10289.0}
    zeroed = {r.customer_id: r.saldo_garantizado for r in
              reports.insured_customers(customers, profile, facilities, missing_as_zero=True).collect()}
    assert zeroed == {"c4": 10289.0, "c5": 0.0}


def test_deposit_filings_have_one_row_per_account_and_movement(spark):
    # Accounts, people and amounts below are made up for the test.
    dep = table(spark, "deposit_versions", [{"id": "d", "amount": 3_000_000, "status": "Confirmed", "public_id": "D1",
                                             "reference": "salary", "deposit_account_id": "a-1"}])
    wd = table(spark, "withdrawal_versions", [{"id": "w", "amount": 2_500_000, "status": "Confirmed", "public_id": "W1",
                                               "approved": True, "deposit_account_id": "a-1"}])
    accounts = table(spark, "deposit_account_versions", [{"id": "a-1", "public_id": "A1", "account_holder_id": "c"}])
    customers = table(spark, "customer_versions", [{"id": "c", "public_id": "C1"}])
    active = {"customer_id": "c", "activated_at": ts("2024-01-02 00:00:00"), "collateral": 100_000_000, "price": 5_000_000}
    facilities = table(spark, "facility_versions", [{"id": "f1", "maturity_date": d("2025-01-01"), **active},
                                                    {"id": "f2", "maturity_date": d("2026-01-01"), **active}])
    insured = reports.insured_deposits(deposits.deposit_balances(dep, wd), accounts, customers, facilities)
    (row,) = layout.apply_layout(insured, reports.INSURED_DEPOSITS_LAYOUT).collect()
    assert len(row) == 34
    assert (row.numero_cuenta, row.saldo_total, row.monto_minimo, row.fecha_vencimiento) == (
        "A1", "5000.00", "100000.00", "20260101")

    names = spark.createDataFrame([("c", "Ana Pérez")], "customer_id string, borrower_name string")
    filing = reports.large_transaction_filing(deposits.large_movements(dep, wd, accounts, customers), names)
    rows = {r.numeroregistrobancario: r for r in filing.collect()}
    assert len(filing.columns) == 16 and set(rows) == {"D1", "W1"}
    assert rows["D1"].numeroproductopb == rows["W1"].numerocuentapo == "A1"
    assert rows["D1"].numerocuentapo is None and rows["D1"].conceptotransaccionpo == "salary"
    assert "Ana Pérez" in rows["D1"].detallespersonab and rows["D1"].detallespersonaa is None
