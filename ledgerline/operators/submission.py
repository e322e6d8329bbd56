"""The regulator's file rules, checked on finished filings before they are sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.versioning import current_rows


def _failures(records: DataFrame, file: str, record_id: str, rules: dict[str, Column],
              warnings: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and rule whose condition is true; the records are read once for all rules."""
    found = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in rules.items()]))
    return records.select(F.col(record_id).alias("record_id"), F.explode(found).alias("rule")).select(
        F.lit(file).alias("file"), "rule", "record_id",
        F.when(F.col("rule").isin(*warnings), F.lit("warn")).otherwise(F.lit("error")).alias("severity"))


def _with_repeats(records: DataFrame, column: str) -> DataFrame:
    """Adds ``_repeated``: true where another record has the same value."""
    repeated = (records.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1").select(column, F.lit(True).alias("_repeated")))
    return records.join(repeated, column, "left")


def credit_register_failures(net_risk: DataFrame, customers: DataFrame, identities: DataFrame) -> DataFrame:
    """Loans without a reference or with one used twice, and loans whose debtor is missing or has no identity."""
    debtors = (current_rows(customers).join(identities, F.col("id") == identities.customer_id, "left_semi")
               .select(F.col("public_id").alias("customer_public_id")).filter("customer_public_id IS NOT NULL").distinct()
               .withColumn("_known", F.lit(True)))
    loans = _with_repeats(net_risk, "loan_public_id").join(debtors, "customer_public_id", "left")
    debtor = F.col("customer_public_id")
    return _failures(loans, "credit_register", "disbursal_id", {
        "reference_missing": F.col("loan_public_id").isNull(),
        "reference_repeated": F.col("_repeated"),
        "debtor_missing": debtor.isNull(),
        "debtor_unknown": debtor.isNotNull() & F.col("_known").isNull(),
    }, warnings=("debtor_unknown",))


def trial_balance_failures(trial: DataFrame) -> DataFrame:
    """Chart nodes whose code, name or value breaks the file format, and codes used twice."""
    value = F.round("balance", 2)
    return _failures(_with_repeats(trial, "code_10"), "trial_balance", "set_id", {
        "code_format": ~F.coalesce(F.col("code_10").rlike(r"\A[0-9]{1,10}\z"), F.lit(False)),
        "code_repeated": F.col("_repeated"),
        "name_length": F.coalesce(F.col("name_80"), F.lit("")) == "",
        "value_format": (value < 0) | (value >= 10 ** 15),
    })
