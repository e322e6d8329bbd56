"""Regulatory filings and lending reports built from the loan book, reserves and identities.

Every report first builds a typed frame with internal ids (joins are on
internal facility and disbursal ids, never on public ids); public ids are
attached last with left joins on current rows. Filings are then rendered
with ``layout.apply_layout``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_schemas as js
from ledgerline.functions.money import USD, btc_value_usd, cents_to_usd, try_ratio, two_decimal_text
from ledgerline.operators.credit import (LOAN_STATUS_BANDS, allocation_totals, band_lookup, reserve_positions)
from ledgerline.operators.entities import as_of_date
from ledgerline.operators.relational import running_total
from ledgerline.operators.versioning import current_rows

# Regulator code values used by the credit register (NRP-41): portfolio type, risk asset type,
# risk category for normal debtors, reference state "current", payment forms annual and monthly,
# guarantee type "pledge", currency "US dollars", loan type "declining credit", own funds.
PORTFOLIO_CODE = "33"
ASSET_CODE = "PD"
NORMAL_DEBTOR_CATEGORY = "A1"
STATE_CURRENT = "1"
PAYMENT_ANNUAL = "A"
PAYMENT_MONTHLY = "M"
GUARANTEE_PLEDGE = "PI"
CURRENCY_USD = "1"
LOAN_TYPE_DECLINING = "CD"
FUNDING_OWN = "01"
DESTINATION_COUNTRY = 9300
DESTINATION_ACTIVITY = "010101"
LOAN_LEDGER_ACCOUNT = "114"
DISCOUNT_ORDER = "SO"

# Deposit guarantee cap per customer (NRSF-03), in USD.
INSURED_CAP_USD = "10289.00"

# The bank's own identity on financial-intelligence filings.
BANK_ADDRESS = {"full_address": "Avenida Barcelona 1, CP1101, San Salvador, El Salvador",
                "town_id": "06", "region_id": "0614"}

# Person type and account class on financial-intelligence filings.
NATURAL_PERSON = 1
ACCOUNT_CLASS = "Cuenta Corriente"

# Old and new ledger accounts shown on the loan status report.
STATUS_OLD_ACCOUNT = "114"
STATUS_NEW_ACCOUNT = "114"


def public_ids(df: DataFrame, id_column: str, alias: str) -> DataFrame:
    """(id, public id) from current rows of a versioned table."""
    return current_rows(df).select(F.col("id").alias(id_column), F.col("public_id").alias(alias))


def loan_positions(reserved: DataFrame, delinquency: DataFrame, facilities: DataFrame,
                   disbursals: DataFrame, customers: DataFrame, allocations: DataFrame) -> DataFrame:
    """Unmatured loans (``credit.reserve_positions``) with delinquency, payment dates and public ids."""
    fac = current_rows(facilities).select(F.col("id").alias("facility_id"), F.col("public_id").alias("facility_public_id"),
                                          js.parse("terms", js.TERMS).getField("duration").getField("value")
                                          .alias("duration_value"))
    pay = allocation_totals(allocations).select("facility_id", "last_interest_payment", "last_principal_payment")
    late = delinquency.select("facility_id", "principal_days", "interest_days", "principal_overdue_since",
                              "interest_overdue_since")
    return (reserved.join(fac, "facility_id", "left")
            .join(pay, "facility_id", "left")
            .join(late, "facility_id", "left")
            .join(public_ids(disbursals, "disbursal_id", "loan_public_id"), "disbursal_id", "left")
            .join(public_ids(customers, "customer_id", "customer_public_id"), "customer_id", "left"))


def credit_register_frame(pos: DataFrame) -> DataFrame:
    """NRP-41 file 2: the 78 typed fields per unmatured loan."""
    nul = F.lit(None)
    monthly = F.col("accrual_cycle_interval") == "end_of_month"
    capital = F.col("disbursed_usd").cast("double") - F.col("principal_paid_usd")
    interest = F.col("interest_incurred_usd") - F.col("interest_paid_usd")
    rate = F.col("annual_rate").cast("decimal(12,6)")
    return pos.select(
        F.col("customer_public_id").alias("nit_deudor"),
        F.lit(PORTFOLIO_CODE).alias("cod_cartera"),
        F.lit(ASSET_CODE).alias("cod_activo"),
        F.col("loan_public_id").alias("num_referencia"),
        F.col("disbursed_usd").alias("monto_referencia"),
        F.col("balance_usd").alias("saldo_referencia"),
        capital.alias("saldo_vigente_k"),
        nul.cast("double").alias("saldo_vencido_k"),
        interest.alias("saldo_vigente_i"),
        nul.cast("double").alias("saldo_vencido_i"),
        nul.cast("double").alias("abono_deposito"),
        F.col("effective").alias("fecha_otorgamiento"),
        F.col("maturity").alias("fecha_vencimiento"),
        nul.cast("date").alias("fecha_castigo"),
        F.lit(STATE_CURRENT).alias("estado_credito"),
        nul.cast("double").alias("saldo_mora_k"),
        nul.cast("double").alias("saldo_mora_i"),
        F.col("principal_days").alias("dias_mora_k"),
        F.col("interest_days").alias("dias_mora_i"),
        F.to_date("principal_overdue_since").alias("fecha_inicio_mora_k"),
        F.to_date("interest_overdue_since").alias("fecha_inicio_mora_i"),
        F.when(monthly, F.lit(PAYMENT_ANNUAL)).alias("pago_capital"),
        F.when(monthly, F.lit(PAYMENT_MONTHLY)).alias("pago_interes"),
        nul.cast("long").alias("periodo_gracia_k"),
        nul.cast("long").alias("periodo_gracia_i"),
        nul.cast("string").alias("garante"),
        nul.cast("string").alias("emisión"),
        F.lit(DESTINATION_COUNTRY).alias("pais_destino_credito"),
        F.lit(DESTINATION_ACTIVITY).alias("destino"),
        F.lit(CURRENCY_USD).alias("codigo_moneda"),
        rate.alias("tasa_interes"), rate.alias("tasa_contractual"), rate.alias("tasa_referencia"),
        rate.alias("tasa_efectiva"),
        F.lit("F").alias("tipo_tasa_interes"),
        F.lit(LOAN_TYPE_DECLINING).alias("tipo_prestamo"),
        F.lit(FUNDING_OWN).alias("codigo_recurso"),
        nul.cast("date").alias("ultima_fecha_venc"),
        nul.cast("double").alias("dias_prorroga"),
        nul.cast("double").alias("monto_desembolsado"),
        nul.cast("string").alias("tipo_credito"),
        F.col("last_principal_payment").alias("fecha_ultimo_pago_k"),
        F.col("last_interest_payment").alias("fecha_ultimo_pago_i"),
        F.dayofmonth("last_principal_payment").alias("dia_pago_k"),
        F.dayofmonth("last_interest_payment").alias("dia_pago_i"),
        nul.cast("long").alias("cuota_mora_k"),
        nul.cast("long").alias("cuota_mora_i"),
        nul.cast("double").alias("monto_cuota"),
        F.lit(LOAN_LEDGER_ACCOUNT).alias("cuenta_contable_k"),
        F.lit(LOAN_LEDGER_ACCOUNT).alias("cuenta_contable_i"),
        nul.cast("date").alias("fecha_cancelacion"),
        nul.cast("double").alias("adelanto_capital"),
        F.col("net_risk_usd").alias("riesgo_neto"),
        nul.cast("double").alias("saldo_seguro"),
        nul.cast("double").alias("saldo_costas_procesales"),
        nul.cast("string").alias("tipo_tarjeta_credito"),
        nul.cast("string").alias("clase_tarjeta_credito"),
        nul.cast("string").alias("producto_tarjeta_credito"),
        F.col("collateral_usd").alias("valor_garantia_cons"),
        nul.cast("string").alias("distrito_otorgamiento"),
        F.col("reserve_usd").alias("reserva_referencia"),
        nul.cast("string").alias("etapa_judicial"),
        nul.cast("date").alias("fecha_demanda"),
        F.col("duration_value").alias("plazo_credito"),
        F.lit(DISCOUNT_ORDER).alias("orden_descuento"),
        F.col("category").alias("categoria_riesgo_ref"),
        nul.cast("double").alias("reserva_constituir"),
        nul.cast("double").alias("porcentaje_reserva"),
        nul.cast("double").alias("pago_cuota"),
        nul.cast("date").alias("fecha_pago"),
        nul.cast("double").alias("porcenta_reserva_descon"),
        nul.cast("double").alias("porcenta_adiciona_descon"),
        nul.cast("string").alias("depto_destino_credito"),
        F.col("reserve_rate").alias("porc_reserva_referencia"),
        nul.cast("double").alias("calculo_brecha"),
        nul.cast("double").alias("ajuste_brecha"),
        nul.cast("string").alias("programa_asist_cafe"),
        nul.cast("date").alias("fecha_cump_cafe"),
    )


# NRP-41 file 2 field layout: (field, kind, width).
CREDIT_REGISTER_LAYOUT = (
    ("nit_deudor", "nodash", 14), ("cod_cartera", "text", 2), ("cod_activo", "text", 2),
    ("num_referencia", "text", 20), ("monto_referencia", "money", None), ("saldo_referencia", "money", None),
    ("saldo_vigente_k", "money", None), ("saldo_vencido_k", "money", None), ("saldo_vigente_i", "money", None),
    ("saldo_vencido_i", "money", None), ("abono_deposito", "money", None), ("fecha_otorgamiento", "date", None),
    ("fecha_vencimiento", "date", None), ("fecha_castigo", "date", None), ("estado_credito", "text", 1),
    ("saldo_mora_k", "money", None), ("saldo_mora_i", "money", None), ("dias_mora_k", "int", None),
    ("dias_mora_i", "int", None), ("fecha_inicio_mora_k", "date", None), ("fecha_inicio_mora_i", "date", None),
    ("pago_capital", "text", 1), ("pago_interes", "text", 1), ("periodo_gracia_k", "int", None),
    ("periodo_gracia_i", "int", None), ("garante", "text", 10), ("emisión", "text", 15),
    ("pais_destino_credito", "int", None), ("destino", "text", 6), ("codigo_moneda", "text", 1),
    ("tasa_interes", "money", None), ("tasa_contractual", "money", None), ("tasa_referencia", "money", None),
    ("tasa_efectiva", "money", None), ("tipo_tasa_interes", "text", 1), ("tipo_prestamo", "text", 2),
    ("codigo_recurso", "text", 2), ("ultima_fecha_venc", "date", None), ("dias_prorroga", "int", None),
    ("monto_desembolsado", "money", None), ("tipo_credito", "text", 2), ("fecha_ultimo_pago_k", "date", None),
    ("fecha_ultimo_pago_i", "date", None), ("dia_pago_k", "int", None), ("dia_pago_i", "int", None),
    ("cuota_mora_k", "int", None), ("cuota_mora_i", "int", None), ("monto_cuota", "money", None),
    ("cuenta_contable_k", "text", 12), ("cuenta_contable_i", "text", 12), ("fecha_cancelacion", "date", None),
    ("adelanto_capital", "money", None), ("riesgo_neto", "money", None), ("saldo_seguro", "money", None),
    ("saldo_costas_procesales", "money", None), ("tipo_tarjeta_credito", "text", 1),
    ("clase_tarjeta_credito", "text", 1), ("producto_tarjeta_credito", "text", 20),
    ("valor_garantia_cons", "money", None), ("distrito_otorgamiento", "text", 4),
    ("reserva_referencia", "money", None), ("etapa_judicial", "text", 1), ("fecha_demanda", "date", None),
    ("plazo_credito", "int", None), ("orden_descuento", "text", 2), ("categoria_riesgo_ref", "text", 2),
    ("reserva_constituir", "money", None), ("porcentaje_reserva", "money", None), ("pago_cuota", "money", None),
    ("fecha_pago", "date", None), ("porcenta_reserva_descon", "money", None),
    ("porcenta_adiciona_descon", "money", None), ("depto_destino_credito", "text", 2),
    ("porc_reserva_referencia", "money", None), ("calculo_brecha", "money", None),
    ("ajuste_brecha", "money", None), ("programa_asist_cafe", "text", 2), ("fecha_cump_cafe", "date", None),
)


def guarantee_links(pos: DataFrame) -> DataFrame:
    """NRP-41 file 3: collateral coverage percent of each unmatured loan (1 when undefined)."""
    pct = F.coalesce(try_ratio(F.col("collateral_usd"), F.col("disbursed_usd")) * 100, F.lit(1.0))
    return pos.select("disbursal_id", "loan_public_id", "facility_public_id", pct.alias("coverage_pct"),
                      two_decimal_text(pct).alias("coverage_text"))


def pledged_collateral(pos: DataFrame) -> DataFrame:
    """NRP-41 file 7: depositor, allocated collateral, deposit date and maturity per unmatured loan."""
    return pos.select("disbursal_id", "customer_public_id", "loan_public_id", "collateral_usd",
                      F.to_date("collateral_updated_at").alias("deposit_date"), "maturity")


def net_risk_report(pos: DataFrame) -> DataFrame:
    """Per unmatured loan: debt including interest, guarantee, risk category, net risk, reserve."""
    return pos.select("disbursal_id", "customer_public_id", "facility_public_id", "loan_public_id",
                      F.col("balance_usd").alias("principal_balance_usd"),
                      F.col("collateral_usd").alias("guarantee_usd"),
                      "category", "net_risk_usd", "reserve_rate", "reserve_usd")


def borrower_names(flat: DataFrame) -> DataFrame:
    """(customer_id, borrower_name): first and last name from the newest usable KYC document."""
    return flat.select("customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                       .alias("borrower_name"))


def loan_portfolio(loans: DataFrame, delinquency: DataFrame, names: DataFrame, disbursals: DataFrame,
                   customers: DataFrame, facilities: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Portfolio report for every loan in the book: borrower, amounts, instalments, status band, risk.

    Status bands come from days overdue (no band: ``Canceled``); instalments
    overdue are whole 30-day periods; percent guaranteed is NULL on a zero
    balance. Risk category, net risk and reserve are given for unmatured
    loans only, as the reserve figures are.
    """
    reserved = reserve_positions(loans, delinquency, as_of, unmatured_only=False)
    open_loan = F.col("maturity").isNotNull() & (F.col("maturity") >= as_of_date(as_of))
    (status,) = band_lookup("days_overdue", LOAN_STATUS_BANDS, "Canceled")
    base = (reserved.join(names, "customer_id", "left")
            .join(public_ids(disbursals, "disbursal_id", "loan_public_id"), "disbursal_id", "left")
            .join(public_ids(facilities, "facility_id", "facility_public_id"), "facility_id", "left")
            .join(public_ids(customers, "customer_id", "customer_public_id"), "customer_id", "left")
            .join(delinquency.select("facility_id", "principal_days", "interest_days"), "facility_id", "left"))
    return base.select(
        "disbursal_id", "facility_id", "customer_id", "loan_public_id", "facility_public_id", "customer_public_id",
        "borrower_name", "effective", "maturity", "annual_rate", "disbursed_usd",
        "principal_paid_usd", "interest_incurred_usd", "interest_paid_usd", "balance_usd", "collateral_usd",
        "days_overdue",
        F.expr("cast(days_overdue div 30 as int)").alias("instalments_overdue"),
        status.alias("status"),
        F.when(open_loan, F.col("category")).alias("category"),
        F.when(open_loan, F.col("net_risk_usd")).alias("net_risk_usd"),
        F.when(open_loan, F.col("reserve_usd")).alias("reserve_usd"),
        (try_ratio(F.col("collateral_usd"), F.col("balance_usd")) * 100).alias("percent_guaranteed"),
        F.lit(PRODUCT_CODE).alias("product_code"), F.lit(PRODUCT).alias("product"),
        F.col("annual_rate").alias("effective_rate"),
        (F.col("interest_incurred_usd") - F.col("interest_paid_usd")).alias("interest_balance_usd"),
        F.coalesce("principal_days", F.lit(0)).alias("principal_days_overdue"),
        F.coalesce("interest_days", F.lit(0)).alias("interest_days_overdue"),
        F.lit(CREDIT_TYPE).alias("credit_type"), F.lit(CATEGORY_ASSIGNMENT).alias("category_assignment"),
        F.lit(STATUS_OLD_ACCOUNT).alias("capital_account"), F.lit(PORTFOLIO_INTEREST_ACCOUNT).alias("interest_account"),
    )


# Fixed values of the portfolio and status reports.
PRODUCT_CODE = 1
PRODUCT = "PRESTAMOS GARANTIZADOS CON BITCOIN"
CREDIT_TYPE = "Privado"
CATEGORY_ASSIGNMENT = "Automática"
PORTFOLIO_INTEREST_ACCOUNT = "1141039901"
STATUS_INTEREST_ACCOUNT = "915000"


def loan_status_report(portfolio: DataFrame, earlier_loans: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each loan's status band with its status at an earlier date, ledger accounts and figures.

    ``earlier_loans`` is the loan book at that date and ``earlier`` is
    ``credit.facility_delinquency``, over the obligations as they were known
    then. A loan that was not in that book has no previous status.
    """
    (previous,) = band_lookup("_days_before", LOAN_STATUS_BANDS, "Canceled")
    before = earlier.select("facility_id", F.col("days_overdue").alias("_days_before"))
    held = earlier_loans.select("disbursal_id", F.lit(True).alias("_held"))
    return (portfolio.join(before, "facility_id", "left").join(held, "disbursal_id", "left")
            .withColumn("_days_before", F.coalesce("_days_before", F.lit(0)))).select(
        "disbursal_id", "facility_id", "customer_id", "product_code", "product", "borrower_name", "effective", "maturity",
        "annual_rate", "effective_rate", "disbursed_usd", "balance_usd", "interest_balance_usd", "collateral_usd",
        "days_overdue", "principal_days_overdue", "interest_days_overdue", "instalments_overdue", "status",
        F.when(F.col("_held"), previous).alias("previous_status"), "credit_type", "category_assignment",
        F.lit(STATUS_INTEREST_ACCOUNT).alias("new_interest_account"),
        F.lit(STATUS_OLD_ACCOUNT).alias("old_ledger_account"), F.lit(STATUS_NEW_ACCOUNT).alias("new_ledger_account"),
        "category", "net_risk_usd", "reserve_usd", "percent_guaranteed")


def loan_statement(loans: DataFrame, allocations: DataFrame, disbursals: DataFrame, delinquency: DataFrame,
                   names: DataFrame) -> DataFrame:
    """Dated disbursements and payments of each facility's loans, with the principal still owed after each date.

    Every payment appears once, split into principal and interest, and only
    its principal lowers the balance. ``disbursal_id`` is the loan that was
    paid out or repaid (the smallest id where a payment repays several, NULL
    for interest alone). Fees and VAT are not carried by the raw tables and
    stay NULL.
    """
    usd = cents_to_usd("amount")
    owed = (current_rows(disbursals).filter(F.col("obligation_id").isNotNull())
            .groupBy("obligation_id").agg(F.min("id").alias("disbursal_id")))
    pays = (current_rows(allocations).filter(F.col("payment_id").isNotNull()).join(owed, "obligation_id", "left")
            .groupBy(F.col("beneficiary_id").alias("facility_id"), "payment_id")
            .agg(F.min("disbursal_id").alias("disbursal_id"), F.max("effective").alias("entry_date"),
                 F.sum(F.when(F.col("obligation_type") == "Disbursal", usd)).cast(USD).alias("principal_usd"),
                 F.sum(F.when(F.col("obligation_type") == "Interest", usd)).cast(USD).alias("interest_usd"),
                 F.sum(usd).cast(USD).alias("amount_usd"))
            .withColumn("entry_type", F.lit("payment")))
    paid_out = loans.select("facility_id", "disbursal_id", F.col("effective").alias("entry_date"),
                            F.lit("disbursement").alias("entry_type"), F.lit(None).cast("string").alias("payment_id"),
                            F.col("disbursed_usd").alias("principal_usd"), F.lit(None).cast(USD).alias("interest_usd"),
                            F.col("disbursed_usd").alias("amount_usd"))
    change = F.coalesce("principal_usd", F.lit(0))
    entries = paid_out.unionByName(pays).withColumn(
        "_change", F.when(F.col("entry_type") == "payment", -change).otherwise(change))
    entries = running_total(entries, ["facility_id"], "entry_date", "_change", "principal_balance_usd")
    # Customer, rate and maturity belong to the facility: all its loans carry the same.
    lines = (loans.groupBy("facility_id").agg(*[F.min(c).alias(c) for c in ("customer_id", "annual_rate", "maturity")])
             .join(delinquency.select("facility_id", "days_overdue"), "facility_id", "left")
             .withColumn("days_overdue", F.coalesce("days_overdue", F.lit(0))))
    (status,) = band_lookup("days_overdue", LOAN_STATUS_BANDS, "Canceled")
    return entries.join(lines, "facility_id").join(names, "customer_id", "left").select(
        "facility_id", "disbursal_id", "customer_id", "borrower_name", "annual_rate", "maturity", status.alias("status"),
        "entry_date", "entry_type", "payment_id", "principal_usd", "interest_usd", F.lit(None).cast(USD).alias("fee_usd"),
        F.lit(None).cast(USD).alias("vat_usd"), "amount_usd",
        F.col("principal_balance_usd").cast("decimal(20,2)").alias("principal_balance_usd"))


def with_country_codes(profile: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Adds the regulator's codes of residence and nationality as ``residence_code`` and ``nationality_code``.

    ``countries`` holds ``code`` and ``iso_alpha_3_code``; an ISO code listed
    several times has its lowest code, an unlisted one has none. Without
    ``countries`` the ISO codes are reported as they are.
    """
    if countries is None:
        return profile.withColumns({"residence_code": F.col("country_of_residence"), "nationality_code": F.col("nationality")})
    codes = (countries.filter(F.col("iso_alpha_3_code").isNotNull()).groupBy("iso_alpha_3_code")
             .agg(F.min(F.col("code").try_cast("long")).cast("string").alias("_code")))
    for iso, code in (("country_of_residence", "residence_code"), ("nationality", "nationality_code")):
        profile = profile.join(codes.select(F.col("iso_alpha_3_code").alias(iso), F.col("_code").alias(code)), iso, "left")
    return profile


def is_resident() -> Column:
    """True for people who live in El Salvador, where that country is listed."""
    return F.coalesce((F.col("country_of_residence") == "SLV") & F.col("residence_code").isNotNull(), F.lit(False))


def country_code_list(customers: DataFrame, profile: DataFrame, countries: DataFrame) -> DataFrame:
    """The country codes that each customer has in the debtor file (NRP-41) and in the insured-customer file (NRSF-03)."""
    cust = current_rows(customers).select(F.col("id").alias("customer_id"), F.col("public_id").alias("customer_public_id"))
    coded = with_country_codes(profile, countries).select(
        "customer_id", "residence_code", "nationality_code", F.when(is_resident(), "Y").otherwise("N").alias("_resident"))
    # Customers without a usable identity document are in the second file only.
    files = F.when(F.col("_resident").isNull(), F.array(F.struct(F.lit("NRSF-03").alias("file"), F.lit("0").alias("resident")))
                   ).otherwise(F.array(F.struct(F.lit("NRP-41").alias("file"), F.col("_resident").alias("resident")),
                                       F.struct(F.lit("NRSF-03").alias("file"), F.lit("0").alias("resident"))))
    return cust.join(coded, "customer_id", "left").withColumn("_f", F.explode(files)).select(
        "_f.file", "customer_id", "customer_public_id", "residence_code", "nationality_code", "_f.resident")


def debtor_register(customers: DataFrame, profile: DataFrame, countries: DataFrame | None = None) -> DataFrame:
    """NRP-41 file 1: one row per customer with usable KYC: split names, ids and fixed codes.

    ``countries`` is described at ``with_country_codes``.
    """
    cust = current_rows(customers).select(F.col("id").alias("customer_id"), "public_id")
    p = cust.join(with_country_codes(profile, countries), "customer_id")

    def word(c: str, i: int) -> Column:
        return F.upper(F.split_part(F.col(c), F.lit(" "), F.lit(i)))

    return p.select(
        F.col("public_id").alias("nit_persona"), "dui",
        word("last_name", 1).alias("primer_apellido"), word("last_name", 2).alias("segundo_apellido"),
        word("first_name", 1).alias("primer_nombre"), word("first_name", 2).alias("segundo_nombre"),
        F.lit(None).cast("string").alias("apellido_casada"), F.lit(None).cast("string").alias("nombre_sociedad"),
        F.lit("1").alias("tipo_persona"), F.col("relationship_to_bank").alias("tipo_relacion"),
        F.lit("U").alias("tipo_identificador"), F.lit(None).cast("string").alias("nit_desactualizado"),
        F.when(is_resident(), F.lit("Y")).otherwise(F.lit("N")).alias("residente"),
        F.col("economic_activity").alias("giro_persona"),
        F.lit(None).cast("string").alias("tamano_empresa"), F.lit(None).cast("string").alias("tipo_empresa"),
        F.lit(0.0).alias("reserva"), F.lit(NORMAL_DEBTOR_CATEGORY).alias("categoria_riesgo"),
        F.col("public_id").alias("numero_cliente"), F.col("passport_number").alias("id_alterno"),
        F.lit("PS").alias("tipo_id_alterno"), F.col("dob").alias("fecha_nacimiento"),
        F.col("residence_code").alias("pais_residencia"), F.lit(0.0).alias("riesgo_consolidado"),
        F.col("gender").alias("sexo_persona"), F.col("occupation").alias("ocupación"),
        F.col("tax_id_number").alias("id_pais_origen"), F.col("nationality_code").alias("nacionalidad"),
        F.lit(None).cast("string").alias("nit_anterior"), F.lit(None).cast("string").alias("tipo_ident_anterior"),
        F.col("municipality").alias("distrito_residencia"),
    )


def insured_customers(customers: DataFrame, profile: DataFrame, facilities: DataFrame,
                      missing_as_zero: bool = False, countries: DataFrame | None = None) -> DataFrame:
    """NRSF-03 file 1: customer_id and the 27 typed fields of every current customer.

    The guaranteed balance is the lesser of the customer's total current
    collateral value and the cap. As established, a customer with no
    facility gets the full cap (NULL is skipped by ``least``);
    ``missing_as_zero=True`` gives 0 instead.
    """
    cust = current_rows(customers).select(F.col("id").alias("customer_id"), "public_id", "email")
    fac = current_rows(facilities)
    coll = fac.groupBy("customer_id").agg(F.sum(btc_value_usd("collateral", "price")).alias("_collateral_usd"))
    total = F.coalesce(F.col("_collateral_usd"), F.lit(0.0)) if missing_as_zero else F.col("_collateral_usd")
    cap = F.lit(INSURED_CAP_USD).cast("double")
    out = cust.join(with_country_codes(profile, countries), "customer_id", "left").join(coll, "customer_id", "left")
    nul = F.lit(None).cast("string")

    def word(c: str, i: int) -> Column:
        return F.upper(F.split_part(F.col(c), F.lit(" "), F.lit(i)))

    return out.select(
        "customer_id", F.col("public_id").alias("niu"),
        word("first_name", 1).alias("primer_nombre"), word("first_name", 2).alias("segundo_nombre"),
        nul.alias("tercer_nombre"),
        word("last_name", 1).alias("primer_apellido"), word("last_name", 2).alias("segundo_apellido"),
        nul.alias("apellido_casada"), nul.alias("razon_social"), F.lit("1").alias("tipo_persona"),
        F.col("nationality_code").alias("nacionalidad"), F.col("economic_activity").alias("actividad_economica"),
        F.col("residence_code").alias("pais_residencia"), F.lit("15").alias("departamento"), F.lit("00").alias("distrito"),
        F.col("address").alias("direccion"), F.col("phone_number").alias("telefono_fijo"),
        F.col("phone_number").alias("celular"), F.col("email").alias("correo"), F.lit("0").alias("es_residente"),
        F.lit("1").alias("tipo_sector"), F.col("dob").alias("fecha_nacimiento"), F.col("gender").alias("genero"),
        F.col("marital_status").alias("estado_civil"), F.lit(NORMAL_DEBTOR_CATEGORY).alias("clasificacion_riesgo"),
        F.col("relationship_to_bank").alias("tipo_relacion"), nul.alias("agencia"),
        F.round(F.least(total, cap), 2).alias("saldo_garantizado"),
    )


# NRSF-03 file 1 field layout: (field, kind, width).
INSURED_CUSTOMERS_LAYOUT = (
    ("niu", "text", 25), ("primer_nombre", "text", 30), ("segundo_nombre", "text", 30), ("tercer_nombre", "text", 30),
    ("primer_apellido", "text", 30), ("segundo_apellido", "text", 30), ("apellido_casada", "text", 30),
    ("razon_social", "text", 80), ("tipo_persona", "text", 1), ("nacionalidad", "text", 4),
    ("actividad_economica", "text", 6), ("pais_residencia", "text", 6), ("departamento", "text", 2),
    ("distrito", "text", 2), ("direccion", "text", 100), ("telefono_fijo", "text", 30), ("celular", "text", 30),
    ("correo", "text", 50), ("es_residente", "text", 1), ("tipo_sector", "text", 1), ("fecha_nacimiento", "text", 10),
    ("genero", "text", 1), ("estado_civil", "text", 1), ("clasificacion_riesgo", "text", 2),
    ("tipo_relacion", "text", 1), ("agencia", "text", 7), ("saldo_garantizado", "money", None),
)


def insured_deposits(balances: DataFrame, accounts: DataFrame, customers: DataFrame, facilities: DataFrame,
                     as_of: str = "2026-01-01") -> DataFrame:
    """NRSF-03 file 2: ids and the 34 typed fields of each deposit account with movements, one row per account.

    The holder's activated facilities are summed up: ``monto_minimo`` is the
    value of all their collateral and ``fecha_vencimiento`` the last maturity.
    Balances are the account's own, in dollars. The bank pays no interest on
    deposits. The ledger account has no code in the raw tables and stays NULL.
    """
    acc = current_rows(accounts).select(F.col("id").alias("deposit_account_id"),
                                        F.col("public_id").alias("account_public_id"),
                                        F.col("account_holder_id").alias("customer_id"))
    cust = public_ids(customers, "customer_id", "customer_public_id")
    pledged = (current_rows(facilities).filter(F.col("activated_at").isNotNull()).groupBy("customer_id")
               .agg(F.sum(btc_value_usd("collateral", "price")).alias("_collateral_usd"),
                    F.max("maturity_date").alias("_maturity")))
    out = (balances.join(acc, "deposit_account_id", "left").join(cust, "customer_id", "left")
           .join(pledged, "customer_id", "left"))
    nul, none, balance = F.lit(None).cast("string"), F.lit(0.0), F.col("balance_usd")
    return out.select(
        "deposit_account_id", "account_public_id", "customer_public_id",
        F.lit("BTCL").alias("codigo_producto"), nul.alias("agencia"), F.lit("O").alias("tipo_periodicidad"),
        none.alias("tasa_vigente"), none.alias("tasa_inicial"),
        F.to_date("first_modified_at").alias("fecha_inicial_tasa"), F.lit(None).cast("date").alias("fecha_fin_tasa"),
        F.lit("FI").alias("tipo_tasa"), F.lit("OT").alias("forma_pago_interes"), none.alias("tasa_referencia"),
        none.alias("porcentaje_intereses"), none.alias("porcentaje_comision"),
        F.lit("1").alias("tipo_titularidad"), F.lit(1).alias("numero_titulares"), F.lit("NA").alias("plazo_cuenta"),
        F.lit("1").alias("condiciones_especiales"), F.lit("").alias("explicacion_condiciones"),
        F.to_date("first_modified_at").alias("fecha_apertura"), F.col("_maturity").alias("fecha_vencimiento"),
        F.col("_collateral_usd").alias("monto_minimo"), nul.alias("codigo_cuenta_contable"),
        none.alias("fondos_compensacion"), balance.alias("fondos_restringidos"), none.alias("transacciones_pendientes"),
        F.lit("0").alias("negociabilidad"), F.lit("USD").alias("moneda"), balance.alias("saldo_moneda_original"),
        F.to_date("last_modified_at").alias("fecha_ultima_transaccion"), none.alias("saldo_intereses"),
        balance.alias("saldo_total"), F.lit("1").alias("estado"),
        F.upper(F.replace(F.col("deposit_account_id"), F.lit("-"), F.lit(""))).alias("numero_cuenta"),
        F.last_day(F.add_months(as_of_date(as_of), -1)).alias("dia_corte"), balance.alias("saldo_capital"),
    )


# NRSF-03 file 2 field layout: (field, kind, width).
INSURED_DEPOSITS_LAYOUT = (
    ("codigo_producto", "text", 4), ("agencia", "text", 7), ("tipo_periodicidad", "text", 1),
    ("tasa_vigente", "money", None), ("tasa_inicial", "money", None), ("fecha_inicial_tasa", "compact", None),
    ("fecha_fin_tasa", "date", None), ("tipo_tasa", "text", 2), ("forma_pago_interes", "text", 2),
    ("tasa_referencia", "money", None), ("porcentaje_intereses", "money", None), ("porcentaje_comision", "money", None),
    ("tipo_titularidad", "text", 1), ("numero_titulares", "int", None), ("plazo_cuenta", "text", 8),
    ("condiciones_especiales", "text", 1), ("explicacion_condiciones", "text", 100), ("fecha_apertura", "date", None),
    ("fecha_vencimiento", "compact", None), ("monto_minimo", "money", None), ("codigo_cuenta_contable", "text", 20),
    ("fondos_compensacion", "money", None), ("fondos_restringidos", "money", None),
    ("transacciones_pendientes", "money", None), ("negociabilidad", "text", 1), ("moneda", "text", 3),
    ("saldo_moneda_original", "money", None), ("fecha_ultima_transaccion", "compact", None),
    ("saldo_intereses", "money", None), ("saldo_total", "money", None), ("estado", "text", 1),
    ("numero_cuenta", "text", 20), ("dia_corte", "date", None), ("saldo_capital", "money", None),
)


def large_transaction_filing(movements: DataFrame, names: DataFrame) -> DataFrame:
    """UIF-07: the 16 fields of each large movement (``deposits.large_movements``).

    Person A sends and person B receives: the holder is person A of a
    withdrawal and person B of a deposit, and the other person's fields stay
    NULL, as the bank's records don't name them.
    """
    sent = F.col("kind") == "withdrawal"
    station = F.to_json(F.struct(F.lit(BANK_ADDRESS["full_address"]).alias("direccionAgencia"),
                                 F.lit(BANK_ADDRESS["region_id"]).alias("idDepartamento"),
                                 F.lit(BANK_ADDRESS["town_id"]).alias("idMunicipio")))
    known = F.col("customer_public_id").isNotNull()
    person = F.when(known, F.to_json(F.struct(F.col("customer_public_id").alias("numeroCliente"),
                                              F.col("borrower_name").alias("nombre"))))
    kind_of_person, account_class = F.when(known, F.lit(NATURAL_PERSON)), F.lit(ACCOUNT_CLASS)
    return movements.join(names, "customer_id", "left").select(
        F.col("public_id").alias("numeroregistrobancario"), station.alias("estacionservicio"),
        F.col("first_confirmed_at").alias("fechatransaccion"),
        F.when(sent, kind_of_person).alias("tipopersonaa"), F.when(sent, person).alias("detallespersonaa"),
        F.when(~sent, kind_of_person).alias("tipopersonab"), F.when(~sent, person).alias("detallespersonab"),
        F.when(sent, F.col("account_public_id")).alias("numerocuentapo"), F.when(sent, account_class).alias("clasecuentapo"),
        F.col("reference").alias("conceptotransaccionpo"), F.col("amount_usd").alias("valorotrosmedioselectronicospo"),
        F.when(~sent, F.col("account_public_id")).alias("numeroproductopb"),
        F.when(~sent, account_class).alias("clasecuentapb"), F.col("amount_usd").alias("montotransaccionpb"),
        F.col("amount_usd").alias("valormedioelectronicopb"), F.lit(None).cast("string").alias("bancocuentadestinatariapb"))


# NRP-41 file 1 field layout.
DEBTOR_REGISTER_LAYOUT = (
    ("pais_residencia", "text", None), ("nacionalidad", "text", None), ("nit_persona", "text", 14), ("dui", "text", 9),
    ("primer_apellido", "text", 25), ("segundo_apellido", "text", 25), ("apellido_casada", "text", 25),
    ("primer_nombre", "text", 25), ("segundo_nombre", "text", 25), ("nombre_sociedad", "text", 100),
    ("tipo_persona", "text", 1), ("tipo_relacion", "text", 1), ("tipo_identificador", "text", 1),
    ("nit_desactualizado", "text", 14), ("residente", "text", 1), ("giro_persona", "text", 6),
    ("tamano_empresa", "text", 2), ("tipo_empresa", "text", 1), ("reserva", "money", None), ("categoria_riesgo", "text", 2),
    ("numero_cliente", "text", 17), ("id_alterno", "text", 20), ("tipo_id_alterno", "text", 2),
    ("fecha_nacimiento", "text", 10), ("riesgo_consolidado", "money", None), ("sexo_persona", "text", 1),
    ("ocupación", "text", 3), ("id_pais_origen", "text", 20), ("nit_anterior", "text", 14),
    ("tipo_ident_anterior", "text", 1), ("distrito_residencia", "text", 4),
)

# UIF-07 field layout.
LARGE_TRANSACTION_LAYOUT = (
    ("numeroregistrobancario", "text", None), ("estacionservicio", "text", None), ("fechatransaccion", "date", None),
    ("tipopersonaa", "text", None), ("detallespersonaa", "text", None), ("tipopersonab", "text", None),
    ("detallespersonab", "text", None), ("numerocuentapo", "text", None), ("clasecuentapo", "text", None),
    ("conceptotransaccionpo", "text", None), ("valorotrosmedioselectronicospo", "money", None),
    ("numeroproductopb", "text", None), ("clasecuentapb", "text", None), ("montotransaccionpb", "money", None),
    ("valormedioelectronicopb", "money", None), ("bancocuentadestinatariapb", "text", None),
)

# Deposit type code for cash deposits pledged as collateral.
DEPOSIT_TYPE_CASH = "DE"

# NRP-41 file 3 field layout.
GUARANTEE_LINKS_LAYOUT = (
    ("num_referencia", "text", 20), ("cod_cartera", "text", 2), ("cod_activo", "text", 2),
    ("identificacion_garantia", "text", 20), ("tipo_garantia", "text", 2),
    ("valor_garantia_proporcional", "money", None),
)

# NRP-41 file 7 field layout.
PLEDGED_COLLATERAL_LAYOUT = (
    ("tipo_deposito", "text", None), ("cod_banco", "text", None), ("identificacion_garantia", "text", 20),
    ("nit_depositante", "nodash", 14), ("fecha_deposito", "date", None), ("fecha_vencimiento", "date", None),
    ("valor_deposito", "money", None),
)


def guarantee_links_frame(links: DataFrame) -> DataFrame:
    """NRP-41 file 3 typed fields: each unmatured loan pledged by its own collateral."""
    return links.select(
        F.col("loan_public_id").alias("num_referencia"), F.lit(PORTFOLIO_CODE).alias("cod_cartera"),
        F.lit(ASSET_CODE).alias("cod_activo"), F.col("loan_public_id").alias("identificacion_garantia"),
        F.lit(GUARANTEE_PLEDGE).alias("tipo_garantia"), F.col("coverage_pct").alias("valor_garantia_proporcional"))


def pledged_collateral_frame(pledged: DataFrame) -> DataFrame:
    """NRP-41 file 7 typed fields: the pledged cash deposit behind each unmatured loan."""
    return pledged.select(
        F.lit(DEPOSIT_TYPE_CASH).alias("tipo_deposito"), F.lit(None).cast("string").alias("cod_banco"),
        F.col("loan_public_id").alias("identificacion_garantia"),
        F.col("customer_public_id").alias("nit_depositante"), F.col("deposit_date").alias("fecha_deposito"),
        F.col("maturity").alias("fecha_vencimiento"), F.col("collateral_usd").alias("valor_deposito"))
