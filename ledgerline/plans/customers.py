"""Customer identity jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import kyc
from ledgerline.sources.tables import read_raw


def kyc_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return kyc.kyc_latest(read_raw(spark, data_dir, "kyc_applicants"))


def kyc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return kyc.kyc_flatten(read_raw(spark, data_dir, "kyc_applicants"))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return kyc.customer_identities(kyc_flatten(spark, data_dir))


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return kyc.customer_documents(read_raw(spark, data_dir, "customer_versions"),
                                  customer_identities(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables registered as views under their names (UTC session).

_NEWEST_USABLE = """
newest AS (
  SELECT *, CASE WHEN json_valid(content) THEN CAST(content AS JSON) END AS j
  FROM kyc_applicants
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY recorded_at DESC, _row_id DESC) = 1),
usable AS (
  SELECT * FROM newest
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND NOT json_exists(j, '$.errorCode'))
"""

KYC_LATEST_SQL = f"""
WITH {_NEWEST_USABLE}
SELECT customer_id, recorded_at, j ->> '$.id' AS applicant_id,
       CAST(COALESCE(len(document_images), 0) AS INTEGER) AS image_count
FROM usable
"""

KYC_FLATTEN_SQL = f"""
WITH {_NEWEST_USABLE}
SELECT customer_id,
       j ->> '$.info.firstName' AS first_name, j ->> '$.info.lastName' AS last_name,
       j ->> '$.info.dob' AS dob, j ->> '$.info.gender' AS gender,
       j ->> '$.info.country' AS country, j ->> '$.info.nationality' AS nationality,
       j ->> '$.info.addresses[0].formattedAddress' AS address,
       COALESCE(list_transform(CAST(j -> '$.info.idDocs' AS JSON[]),
                               lambda d: {{'country': d ->> '$.country', 'id_doc_type': d ->> '$.idDocType',
                                     'number': d ->> '$.number'}}),
                CAST([] AS STRUCT(country VARCHAR, id_doc_type VARCHAR, number VARCHAR)[])) AS id_docs,
       j ->> '$.questionnaires[0].sections.personalInformation.items.occupation.value' AS occupation,
       j ->> '$.questionnaires[0].sections.personalInformation.items.nit.value' AS nit,
       j ->> '$.questionnaires[0].sections.personalInformation.items.DUI.value' AS dui,
       j ->> '$.questionnaires[0].sections.personalInformation.items.taxIdentificationNum.value' AS tax_id_number,
       j ->> '$.questionnaires[0].sections.personalInformation.items.countryOfResidence.value'
         AS country_of_residence,
       j ->> '$.questionnaires[0].sections.personalInformation.items.phoneNumber.value' AS phone_number
FROM usable
"""

CUSTOMER_IDENTITIES_SQL = f"""
WITH flat AS ({KYC_FLATTEN_SQL})
SELECT customer_id, id_docs[1].number AS passport_number, dui, nit, tax_id_number,
       country_of_residence AS residence_iso, nationality AS nationality_iso
FROM flat
"""

CUSTOMER_DOCUMENTS_SQL = f"""
WITH ids AS ({CUSTOMER_IDENTITIES_SQL}),
cust AS (SELECT id, public_id FROM customer_versions
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, modified_at DESC, _row_id DESC) = 1),
both_ AS (SELECT i.*, c.public_id AS customer_public_id FROM ids i JOIN cust c ON c.id = i.customer_id)
SELECT customer_id, customer_public_id, 'NIT' AS doc_code, tax_id_number AS doc_number
FROM both_ WHERE tax_id_number IS NOT NULL
UNION ALL
SELECT customer_id, customer_public_id, 'DUI', dui FROM both_ WHERE dui IS NOT NULL
UNION ALL
SELECT customer_id, customer_public_id, 'PASAP', passport_number FROM both_ WHERE passport_number IS NOT NULL
"""
