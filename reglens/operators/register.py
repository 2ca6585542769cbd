"""Register entities: de-duplicate landed documents and flatten them to typed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglens import DEFAULT_NOW
from reglens.functions.lenient import lenient_bool, lenient_int, strict_date
from reglens.schemas import ENTITY_DOC


def keyed_documents(register_raw: DataFrame) -> DataFrame:
    """Every landed document text with its organisation number, ``(org_id, raw)``."""
    return register_raw.select(F.get_json_object("raw", "$.organisasjonsnummer").alias("org_id"), "raw")


def distinct_documents(register_raw: DataFrame) -> DataFrame:
    """One row per distinct document text, keyed by its organisation number.

    Dump chunks may be landed twice, so identical texts count once.  The rows
    are hash-partitioned on ``org_id`` once; the de-duplication and any later
    per-id check reuse that partitioning instead of shuffling again.
    """
    return keyed_documents(register_raw).repartition("org_id").dropDuplicates(["org_id", "raw"])


def flatten_entities(docs: DataFrame, now: datetime = DEFAULT_NOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed entity rows from register documents (column ``raw``).

    Each document is parsed once with an explicit schema.  Casts are lenient:
    employees and the last accounts year accept a number or numeric text,
    rounded half away from zero; booleans accept JSON booleans or true/false
    text in any case; dates need a full ``yyyy-mm-dd``.  ``has_website`` tests
    that the key exists, so a JSON null or an empty string still counts.
    Columns named in ``keep`` are passed through.
    """
    j = F.from_json("raw", ENTITY_DOC)
    parsed = docs.select(
        j.alias("j"),
        F.array_contains(F.json_object_keys("raw"), "hjemmeside").alias("_site_key"),
        "raw",
        *keep,
    )
    return parsed.select(
        F.col("j.organisasjonsnummer").alias("org_id"),
        F.col("j.navn").alias("name"),
        F.col("j.organisasjonsform.kode").alias("legal_form"),
        F.col("j.naeringskode1.kode").alias("industry_code"),
        F.col("j.naeringskode1.beskrivelse").alias("industry_desc"),
        F.col("j.institusjonellSektorkode.kode").alias("sector_code"),
        F.col("j.forretningsadresse.kommunenummer").alias("municipality_no"),
        F.col("j.forretningsadresse.kommune").alias("municipality"),
        lenient_int("j.antallAnsatte").alias("employees"),
        lenient_bool("j.harRegistrertAntallAnsatte").alias("has_employee_record"),
        strict_date("j.stiftelsesdato").alias("founded_on"),
        strict_date("j.registreringsdatoEnhetsregisteret").alias("registered_on"),
        lenient_int("j.sisteInnsendteAarsregnskap", "smallint").alias("last_accounts_year"),
        lenient_bool("j.konkurs").alias("bankrupt"),
        lenient_bool("j.underAvvikling").alias("in_liquidation"),
        lenient_bool("j.underTvangsavviklingEllerTvangsopplosning").alias("in_forced_liquidation"),
        lenient_bool("j.registrertIMvaregisteret").alias("in_vat_register"),
        lenient_bool("j.registrertIForetaksregisteret").alias("in_business_register"),
        lenient_bool("j.erIKonsern").alias("in_group"),
        F.coalesce(F.col("_site_key"), F.lit(False)).alias("has_website"),
        F.col("raw"),
        F.lit(now).cast("timestamp").alias("fetched_at"),
        *keep,
    )


def entities_from_dump(register_raw: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The entities table a load of ``register_raw`` produces (without the load checks).

    Documents are parsed where they are read and de-duplicated on (org_id,
    SHA-256 of the text) afterwards, so the shuffle carries only the
    columns a report uses: a report that never selects ``raw`` does not move
    the document text across the network.
    """
    docs = register_raw.select("raw", F.sha2("raw", 256).alias("_doc"))
    return flatten_entities(docs, now, keep=("_doc",)).dropDuplicates(["org_id", "_doc"]).drop("_doc")


def with_county(entities: DataFrame, counties: DataFrame, fallback: str = "Ukjent") -> DataFrame:
    """Attach the county named by the first two characters of the municipality number.

    The county dimension is a small fixed table, so the optimizer broadcasts it
    by its measured size; one dominant municipality then cannot skew a
    shuffle.  No match, a NULL or a too-short number gives ``fallback``.
    """
    dim = counties.select(F.col("county_no").alias("_county_no"), F.col("name").alias("_county"))
    prefix = F.when(F.length("municipality_no") >= 2, F.substring("municipality_no", 1, 2))
    keyed = entities.withColumn("_prefix", prefix)
    joined = keyed.join(dim, keyed["_prefix"] == dim["_county_no"], "left")
    return joined.withColumn("county", F.coalesce(F.col("_county"), F.lit(fallback))).drop(
        "_prefix", "_county_no", "_county"
    )


#: Reference SQL (DuckDB dialect) for the entities table over a ``register_raw``
#: view, written as a WITH clause that report SQL continues from.
ENTITIES_SQL = r"""
WITH docs AS (SELECT DISTINCT raw FROM register_raw),
entities AS (
  SELECT
    raw->>'$.organisasjonsnummer' AS org_id,
    raw->>'$.navn' AS name,
    raw->>'$.organisasjonsform.kode' AS legal_form,
    raw->>'$.naeringskode1.kode' AS industry_code,
    raw->>'$.naeringskode1.beskrivelse' AS industry_desc,
    raw->>'$.institusjonellSektorkode.kode' AS sector_code,
    raw->>'$.forretningsadresse.kommunenummer' AS municipality_no,
    raw->>'$.forretningsadresse.kommune' AS municipality,
    TRY_CAST(round(TRY_CAST(raw->>'$.antallAnsatte' AS DOUBLE)) AS INTEGER) AS employees,
    CASE lower(raw->>'$.harRegistrertAntallAnsatte') WHEN 'true' THEN true WHEN 'false' THEN false END
      AS has_employee_record,
    CASE WHEN regexp_full_match(raw->>'$.stiftelsesdato', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN TRY_CAST(raw->>'$.stiftelsesdato' AS DATE) END AS founded_on,
    CASE WHEN regexp_full_match(raw->>'$.registreringsdatoEnhetsregisteret', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN TRY_CAST(raw->>'$.registreringsdatoEnhetsregisteret' AS DATE) END AS registered_on,
    TRY_CAST(round(TRY_CAST(raw->>'$.sisteInnsendteAarsregnskap' AS DOUBLE)) AS SMALLINT) AS last_accounts_year,
    CASE lower(raw->>'$.konkurs') WHEN 'true' THEN true WHEN 'false' THEN false END AS bankrupt,
    CASE lower(raw->>'$.underAvvikling') WHEN 'true' THEN true WHEN 'false' THEN false END AS in_liquidation,
    CASE lower(raw->>'$.underTvangsavviklingEllerTvangsopplosning') WHEN 'true' THEN true WHEN 'false' THEN false END
      AS in_forced_liquidation,
    CASE lower(raw->>'$.registrertIMvaregisteret') WHEN 'true' THEN true WHEN 'false' THEN false END AS in_vat_register,
    CASE lower(raw->>'$.registrertIForetaksregisteret') WHEN 'true' THEN true WHEN 'false' THEN false END
      AS in_business_register,
    CASE lower(raw->>'$.erIKonsern') WHEN 'true' THEN true WHEN 'false' THEN false END AS in_group,
    (raw->'$.hjemmeside') IS NOT NULL AS has_website,
    raw
  FROM docs
)
"""
