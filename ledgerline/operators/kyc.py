"""Identity (KYC) documents: newest usable document, flattening, identities, sync steps.

Documents are JSON text parsed once with a declared schema; questionnaire
answers and identity documents are reshaped with array and map functions
in place, with no explode-and-regroup. Image payloads stay in their array
and are only counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json_schemas as js
from ledgerline.operators.versioning import current_rows, latest_per_key

# Questionnaire item keys read into the flattened profile: (output column, item key).
QUESTIONNAIRE_FIELDS: tuple[tuple[str, str], ...] = (
    ("occupation", "occupation"),
    ("nit", "nit"),
    ("dui", "DUI"),
    ("tax_id_number", "taxIdentificationNum"),
    ("country_of_residence", "countryOfResidence"),
    ("phone_number", "phoneNumber"),
)

# Regulator document type codes for the customer identity numbers: (code, identity column).
DOCUMENT_CODES: tuple[tuple[str, str], ...] = (
    ("NIT", "tax_id_number"),
    ("DUI", "dui"),
    ("PASAP", "passport_number"),
)


def usable(content: F.Column) -> F.Column:
    """True for valid JSON content without a top-level ``errorCode``."""
    parsed = F.try_parse_json(content)
    return (content.isNotNull() & parsed.isNotNull()
            & F.try_variant_get(parsed, "$.errorCode", "variant").isNull())


def kyc_latest_documents(applicants: DataFrame) -> DataFrame:
    """The newest document per customer (latest recorded_at, ties to larger _row_id), if usable.

    A newest document that is unusable (NULL, not JSON, an error reply)
    leaves the customer without a row; an older good one does not replace it.
    """
    newest = latest_per_key(applicants, ["customer_id"], [F.col("recorded_at").desc_nulls_last(),
                                                          F.col("_row_id").desc_nulls_last()])
    return newest.filter(usable(F.col("content")))


def kyc_latest(applicants: DataFrame) -> DataFrame:
    """Newest usable document per customer with its applicant id and number of images.

    Images are counted before the ranking, so the image payloads are pruned
    from the scan and never shuffled.
    """
    counted = applicants.select("customer_id", "recorded_at", "_row_id", "content",
                                F.coalesce(F.size("document_images"), F.lit(0)).cast("int").alias("image_count"))
    docs = kyc_latest_documents(counted).withColumn("_c", js.parse("content", js.KYC_CONTENT))
    return docs.select("customer_id", "recorded_at", F.col("_c.id").alias("applicant_id"), "image_count")


def flatten_documents(docs: DataFrame, answers: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """Profile fields, identity documents and first-questionnaire answers (output column, item key) of usable documents."""
    c = docs.withColumn("_c", js.parse("content", js.KYC_CONTENT))
    info = "_c.info"
    items = F.get(F.col("_c.questionnaires"), 0).getField("sections").getField("personalInformation").getField(
        "items")
    id_docs = F.coalesce(
        F.transform(F.col(f"{info}.idDocs"), lambda d: F.struct(d["country"].alias("country"),
                                                                d["idDocType"].alias("id_doc_type"),
                                                                d["number"].alias("number"))),
        F.array().cast("array<struct<country:string,id_doc_type:string,number:string>>"))
    return c.select(
        "customer_id",
        F.col(f"{info}.firstName").alias("first_name"), F.col(f"{info}.lastName").alias("last_name"),
        F.col(f"{info}.dob").alias("dob"), F.col(f"{info}.gender").alias("gender"),
        F.col(f"{info}.country").alias("country"), F.col(f"{info}.nationality").alias("nationality"),
        F.get(F.col(f"{info}.addresses"), 0).getField("formattedAddress").alias("address"),
        id_docs.alias("id_docs"),
        *[F.element_at(items, F.lit(key)).getField("value").alias(name) for name, key in answers or QUESTIONNAIRE_FIELDS],
    )


# Further questionnaire answers used by the regulatory customer files: (output column, item key).
PROFILE_FIELDS: tuple[tuple[str, str], ...] = (
    ("relationship_to_bank", "relationshipToBank"),
    ("economic_activity", "economicActivity"),
    ("municipality", "municipality"),
    ("source_of_funds", "sourceOfFunds"),
    ("marital_status", "maritalStatus"),
)


def customer_profile(applicants: DataFrame) -> DataFrame:
    """The flattened document plus passport number and the further answers the filings use."""
    flat = flatten_documents(kyc_latest_documents(applicants), QUESTIONNAIRE_FIELDS + PROFILE_FIELDS)
    return flat.withColumn("passport_number", F.get(F.col("id_docs"), 0).getField("number"))


def kyc_flatten(applicants: DataFrame) -> DataFrame:
    return flatten_documents(kyc_latest_documents(applicants))


def customer_identities(flat: DataFrame) -> DataFrame:
    """First identity document as passport (whatever its type), identity numbers, ISO codes."""
    return flat.select(
        "customer_id",
        F.get(F.col("id_docs"), 0).getField("number").alias("passport_number"),
        "dui", "nit", "tax_id_number",
        F.col("country_of_residence").alias("residence_iso"),
        F.col("nationality").alias("nationality_iso"))


def customer_documents(customers: DataFrame, identities: DataFrame) -> DataFrame:
    """One row per non-null identity number of each current customer, typed NIT, DUI or PASAP."""
    cust = current_rows(customers).select(F.col("id").alias("customer_id"),
                                          F.col("public_id").alias("customer_public_id"))
    docs = F.array(*[F.struct(F.lit(code).alias("doc_code"), F.col(col).alias("doc_number"))
                     for code, col in DOCUMENT_CODES])
    return (cust.join(identities, "customer_id")
            .select("customer_id", "customer_public_id", F.explode(docs).alias("_d"))
            .select("customer_id", "customer_public_id", "_d.doc_code", "_d.doc_number")
            .filter(F.col("doc_number").isNotNull()))


def changed_keys(inbox: DataFrame, since: str | None = None) -> DataFrame:
    """Customers with inbox events strictly after ``since``, each with its newest event time.

    ``inbox`` holds (payload JSON text, recorded_at); the customer is the
    payload's ``externalUserId``; events without one are ignored.
    """
    ev = inbox.withColumn("customer_id", F.get_json_object("payload", "$.externalUserId"))
    if since is not None:
        ev = ev.filter(F.col("recorded_at") > F.lit(since).cast("timestamp"))
    return (ev.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("recorded_at").alias("recorded_at")))


def enrich_changed(keys: DataFrame, responses: DataFrame, images: DataFrame | None = None) -> DataFrame:
    """Attach each changed customer's provider document (and images), with the sync's failure rules.

    ``responses`` holds (customer_id, status, body). Keys are taken in event
    time order: a 404 or a body that is not valid JSON skips only that key;
    any other failure (rate limit, server error, no response) ends the run
    there, so that key and every later key are left for the next run. The
    cut-off is the earliest such failure time, one row, broadcast.

    Returns (customer_id, recorded_at, content, document_images, outcome)
    where outcome is ``landed``, ``skipped`` or ``deferred``.
    """
    joined = keys.join(responses.select("customer_id", "status", "body"), "customer_id", "left")
    ok = (F.col("status") == 200) & F.try_parse_json(F.col("body")).isNotNull()
    skip = (F.col("status") == 404) | ((F.col("status") == 200) & ~ok)
    hard = ~F.coalesce(ok | skip, F.lit(False))
    cutoff = F.broadcast(joined.agg(F.min(F.when(hard, F.col("recorded_at"))).alias("_cutoff")))
    tagged = joined.crossJoin(cutoff).withColumn(
        "outcome",
        F.when(F.col("_cutoff").isNotNull() & (F.col("recorded_at") >= F.col("_cutoff")), F.lit("deferred"))
        .when(skip, F.lit("skipped")).otherwise(F.lit("landed")))
    if images is not None:
        imgs = images.groupBy("customer_id").agg(
            F.array_sort(F.collect_list(F.struct("image_id", "base64_image"))).alias("document_images"))
        tagged = tagged.join(imgs, "customer_id", "left")
    else:
        tagged = tagged.withColumn("document_images", F.lit(None).cast(
            "array<struct<image_id:string,base64_image:string>>"))
    return tagged.select(
        "customer_id", "recorded_at",
        F.when(F.col("outcome") == "landed", F.col("body")).alias("content"),
        F.when(F.col("outcome") == "landed",
               F.coalesce("document_images", F.array().cast("array<struct<image_id:string,base64_image:string>>")))
        .alias("document_images"),
        "outcome")


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed upsert: keys in ``updates`` take the update row, other keys keep the target row.

    Among several rows for one key on either side, the larger ``_row_id``
    wins. Written as one union and one ranking on the key; applying the
    same updates twice gives the same table.
    """
    both = (target.withColumn("_side", F.lit(0)).unionByName(updates.withColumn("_side", F.lit(1))))
    w = Window.partitionBy(*keys).orderBy(F.col("_side").desc(), F.col("_row_id").desc_nulls_last())
    return both.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank", "_side")
