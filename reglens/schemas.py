"""Schemas of the landed JSON documents and of the stored tables.

Documents are parsed with explicit schemas, never inferred, so every document
is parsed once with a known shape.  Register leaves are strings on purpose:
the dump carries numbers as text, booleans as text and other drift, and each
field is cast leniently on its own (see ``reglens.functions.lenient``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])


def _code() -> T.StructType:
    return _struct(kode=S)


#: One register entity document (string leaves; cast later).
ENTITY_DOC = _struct(
    organisasjonsnummer=S,
    navn=S,
    organisasjonsform=_code(),
    naeringskode1=_struct(kode=S, beskrivelse=S),
    institusjonellSektorkode=_code(),
    forretningsadresse=_struct(kommunenummer=S, kommune=S),
    antallAnsatte=S,
    harRegistrertAntallAnsatte=S,
    stiftelsesdato=S,
    registreringsdatoEnhetsregisteret=S,
    sisteInnsendteAarsregnskap=S,
    konkurs=S,
    underAvvikling=S,
    underTvangsavviklingEllerTvangsopplosning=S,
    registrertIMvaregisteret=S,
    registrertIForetaksregisteret=S,
    erIKonsern=S,
    hjemmeside=S,
)

D = T.DoubleType()
B = T.BooleanType()

#: One annual accounts statement.  The keys ``regnkapsprinsipper`` and
#: ``sumInnskuttEgenkaptial`` are spelt as the source spells them.
STATEMENT = _struct(
    id=T.LongType(),
    journalnr=S,
    regnskapstype=S,
    valuta=S,
    oppstillingsplan=S,
    avviklingsregnskap=B,
    virksomhet=_struct(organisasjonsnummer=S, morselskap=B),
    regnskapsperiode=_struct(fraDato=S, tilDato=S),
    revisjon=_struct(ikkeRevidertAarsregnskap=B, fravalgRevisjon=B),
    regnkapsprinsipper=_struct(smaaForetak=B, regnskapsregler=S),
    eiendeler=_struct(
        sumEiendeler=D,
        anleggsmidler=_struct(sumAnleggsmidler=D),
        omloepsmidler=_struct(sumOmloepsmidler=D),
    ),
    egenkapitalGjeld=_struct(
        sumEgenkapitalGjeld=D,
        egenkapital=_struct(
            sumEgenkapital=D,
            innskuttEgenkapital=_struct(sumInnskuttEgenkaptial=D),
            opptjentEgenkapital=_struct(sumOpptjentEgenkapital=D),
        ),
        gjeldOversikt=_struct(
            sumGjeld=D,
            kortsiktigGjeld=_struct(sumKortsiktigGjeld=D),
            langsiktigGjeld=_struct(sumLangsiktigGjeld=D),
        ),
    ),
    resultatregnskapResultat=_struct(
        aarsresultat=D,
        ordinaertResultatFoerSkattekostnad=D,
        driftsresultat=_struct(
            driftsresultat=D,
            driftsinntekter=_struct(sumDriftsinntekter=D),
            driftskostnad=_struct(sumDriftskostnad=D),
        ),
    ),
)

#: The roles answer: groups of roles held by persons or other entities.
ROLE = _struct(
    type=_code(),
    person=_struct(
        navn=_struct(fornavn=S, mellomnavn=S, etternavn=S),
        fodselsdato=S,
        erDoed=B,
    ),
    enhet=_struct(organisasjonsnummer=S, navn=T.ArrayType(S), erSlettet=B),
    fratraadt=B,
    rekkefolge=T.IntegerType(),
)
ROLES_DOC = _struct(rollegrupper=T.ArrayType(_struct(type=_code(), roller=T.ArrayType(ROLE))))

#: The same answer with each role kept as a key -> JSON-text map, so that the
#: presence of a key can be told apart from a JSON null.
ROLES_DOC_KEYED = _struct(
    rollegrupper=T.ArrayType(_struct(type=_code(), roller=T.ArrayType(T.MapType(S, S))))
)

#: One page of the register change feed.
CHANGE_PAGE = _struct(
    _embedded=_struct(
        oppdaterteEnheter=T.ArrayType(
            _struct(oppdateringsid=T.LongType(), dato=S, organisasjonsnummer=S, endringstype=S)
        )
    )
)

# ---------------------------------------------------------------- stored tables

TS = T.TimestampType()


def _table(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ENTITIES = _table(
    ("org_id", S), ("name", S), ("legal_form", S), ("industry_code", S), ("industry_desc", S),
    ("sector_code", S), ("municipality_no", S), ("municipality", S), ("employees", T.IntegerType()),
    ("has_employee_record", B), ("founded_on", T.DateType()), ("registered_on", T.DateType()),
    ("last_accounts_year", T.ShortType()), ("bankrupt", B), ("in_liquidation", B),
    ("in_forced_liquidation", B), ("in_vat_register", B), ("in_business_register", B),
    ("in_group", B), ("has_website", B), ("raw", S), ("fetched_at", TS),
)

SAMPLE = _table(("org_id", S), ("stratum", S), ("rule", S), ("selected_at", TS))

LEDGER = _table(
    ("source", S), ("org_id", S), ("status", S), ("http_status", T.IntegerType()),
    ("failures", T.IntegerType()), ("permanent", B), ("error", S), ("last_attempt", TS),
    ("last_ok", TS),
)

ACCOUNTS = _table(
    ("org_id", S), ("fiscal_year", T.ShortType()), ("accounts_type", S), ("accounts_id", T.LongType()),
    ("journal_no", S), ("period_start", T.DateType()), ("period_end", T.DateType()), ("currency", S),
    ("layout", S), ("is_liquidation", B), ("is_small", B), ("accounting_rules", S), ("unaudited", B),
    ("is_parent", B), ("revenue", D), ("operating_result", D), ("pretax_result", D), ("net_result", D),
    ("assets", D), ("fixed_assets", D), ("current_assets", D), ("equity", D), ("paid_in_equity", D),
    ("retained_equity", D), ("debt", D), ("short_term_debt", D), ("long_term_debt", D),
    ("equity_and_debt", D), ("balance_gap", D), ("balance_flag", B), ("raw", S), ("fetched_at", TS),
)

ROLES_RAW = _table(("org_id", S), ("snapshot_date", T.DateType()), ("raw", S), ("fetched_at", TS))

ROLES = _table(
    ("org_id", S), ("snapshot_date", T.DateType()), ("role_group", S), ("role_type", S),
    ("position", T.IntegerType()), ("is_person", B), ("person_name", S), ("birth_date", T.DateType()),
    ("is_deceased", B), ("holder_org_id", S), ("holder_name", S), ("resigned", B), ("fetched_at", TS),
)

FILING_YEARS = _table(("org_id", S), ("fiscal_year", T.ShortType()), ("fetched_at", TS))

FX_RATES = _table(("currency", S), ("date", T.DateType()), ("rate_nok", D), ("fetched_at", TS))

RUNS = _table(
    ("run_id", T.LongType()), ("source", S), ("started_at", TS), ("finished_at", TS), ("status", S),
    ("rows_written", T.LongType()), ("error_count", T.LongType()), ("min_date", T.DateType()),
    ("max_date", T.DateType()), ("details", S),
)

SOURCES = _table(("source", S), ("name", S), ("description", S), ("license", S), ("url", S))

COUNTIES = _table(("county_no", S), ("name", S))

CLASSIFIED = _table(
    ("attempt_id", T.LongType()), ("source", S), ("org_id", S), ("fetched_at", TS), ("status", S),
    ("http_status", T.IntegerType()), ("error", S), ("n_rows", T.IntegerType()),
)
