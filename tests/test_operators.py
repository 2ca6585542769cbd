"""Operator rules on small rows built here, odd cases included.

Company ids, names, birth dates and the malformed response bodies below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from reglens import DEFAULT_NOW, schemas
from reglens.functions.key_paths import leaf_paths
from reglens.operators import harvest as hv
from reglens.operators.maintenance import empty_table, upsert
from reglens.operators.register import entities_from_dump
from reglens.operators.responses import classify_responses
from reglens.operators.sampling import Rule, stratified_sample
from reglens.plans.schema_reports import register_key_paths

NOW = DEFAULT_NOW.replace(tzinfo=None)
ORG = "999999999"


def statement(end="2021-06-30", assets=8_000.0, equity=3_000.0, debt=5_000.0, kind="KONSERN", **more):
    """A made-up statement of a company whose year ends in June."""
    sides = {"egenkapital": {"sumEgenkapital": equity, "innskuttEgenkapital": {"sumInnskuttEgenkaptial": 750.0}}}
    if debt is not None:
        sides["gjeldOversikt"] = {"sumGjeld": debt}
    return {"journalnr": "made-up-7", "valuta": "EUR", "regnskapstype": kind, "regnskapsperiode": {"tilDato": end},
            "eiendeler": {"sumEiendeler": assets}, "egenkapitalGjeld": sides,
            "regnkapsprinsipper": {"regnskapsregler": "IFRS"},
            "resultatregnskapResultat": {"driftsresultat": {"driftsinntekter": {"sumDriftsinntekter": 12_345.5}}}} | more


RESPONSES = ("attempt_id long, source string, org_id string, fetched_at timestamp, http_status int, "
             "transport_error string, body string")


def responses(spark, rows):
    """Landed responses from (attempt_id, source, org_id, fetched_at, http_status, transport_error, body)."""
    return spark.createDataFrame(rows, RESPONSES)


def accounts_of(spark, *bodies):
    rows = [(i + 1, "regnskap", ORG, NOW + timedelta(minutes=i), 200, None, json.dumps(b))
            for i, b in enumerate(bodies)]
    return hv.apply_accounts(empty_table(spark, schemas.ACCOUNTS), responses(spark, rows))


# ------------------------------------------------------------------ accounts and balance


def test_statement_fields_come_from_their_places(spark):
    row = accounts_of(spark, [statement()]).first().asDict()
    want = {"org_id": ORG, "fiscal_year": 2021, "accounts_type": "KONSERN", "currency": "EUR", "assets": 8_000.0,
            "equity": 3_000.0, "debt": 5_000.0, "paid_in_equity": 750.0, "revenue": 12_345.5,
            "accounting_rules": "IFRS", "period_end": date(2021, 6, 30), "balance_gap": 0.0, "balance_flag": False}
    assert {k: row[k] for k in want} == want
    assert json.loads(row["raw"]) == statement()


def test_balance_is_flagged_beyond_a_thousandth_of_the_assets(spark):
    debts = {2010: 4_900.0, 2011: 5_020.0, 2012: 4_992.0, 2013: 4_993.5, 2014: None}
    got = accounts_of(spark, [statement(end=f"{year}-12-31", debt=debt) for year, debt in debts.items()])
    assert {r["fiscal_year"]: (r["balance_gap"], r["balance_flag"]) for r in got.collect()} == {
        2010: (100.0, True), 2011: (-20.0, True), 2012: (8.0, False), 2013: (6.5, False), 2014: (None, False)}


def test_later_answers_replace_a_year_and_keep_the_others(spark):
    got = accounts_of(spark, [statement(end="2018-12-31"), statement(end="2019-12-31")],
                      statement(end="2019-12-31", assets=1.5), statement(end="2020-12-31", kind=""))
    assert {(r["fiscal_year"], r["accounts_type"]): r["assets"] for r in got.collect()} == {
        (2018, "KONSERN"): 8_000.0, (2019, "KONSERN"): 1.5, (2020, "SELSKAP"): 8_000.0}


def test_statement_without_an_end_is_not_stored(spark):
    assert accounts_of(spark, [statement(regnskapsperiode={}), statement()]).count() == 1


def test_upsert_replay_changes_nothing(spark):
    rows = [(1, "regnskap", ORG, NOW, 200, None, json.dumps(statement()))]
    batch = responses(spark, rows)
    once = hv.apply_accounts(empty_table(spark, schemas.ACCOUNTS), batch)
    twice = hv.apply_accounts(once, batch)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


# ------------------------------------------------------------------ roles


#: Made up: an auditing firm, two accountants' offices and a contact without a surname.
ROLES_BODY = {"rollegrupper": [
    {"type": {"kode": "REVI"}, "roller": [
        {"type": {"kode": "REVI"}, "enhet": {"organisasjonsnummer": "811111111", "navn": ["Tall", "og", "Tegn"]},
         "fratraadt": True, "rekkefolge": 4}]},
    {"type": {"kode": "KONT"}, "roller": [
        {"type": {"kode": "KONT"}, "person": {"navn": {"fornavn": "Testperson"}, "fodselsdato": "2001-12-31"}}]},
]}


def roles_of(spark, rows):
    batch = responses(spark, rows)
    return hv.apply_roles(empty_table(spark, schemas.ROLES), empty_table(spark, schemas.ROLES_RAW), batch)


def test_role_holders_are_persons_or_companies(spark):
    roles, raw = roles_of(spark, [(1, "roller", ORG, NOW, 200, None, json.dumps(ROLES_BODY))])
    columns = ["role_group", "role_type", "is_person", "person_name", "holder_org_id", "holder_name", "position", "resigned"]
    assert sorted(map(tuple, roles.select(columns).collect())) == [
        ("KONT", "KONT", True, "Testperson", None, None, None, None),
        ("REVI", "REVI", False, None, "811111111", "Tall og Tegn", 4, True)]
    assert raw.count() == 1


def test_missing_codes_and_parts_of_names(spark):
    names = [None, {}, {"etternavn": "Alene"}, {"fornavn": "", "mellomnavn": "Midt", "etternavn": "Sist"}]
    people = [{"person": {} if n is None else {"navn": n}, "rekkefolge": k} for k, n in enumerate(names)]
    roles, _ = roles_of(spark, [(1, "roller", ORG, NOW, 200, None, json.dumps({"rollegrupper": [{"roller": people}]}))])
    assert sorted((r["position"], r["role_group"], r["role_type"], r["is_person"], r["person_name"])
                  for r in roles.collect()) == [
        (0, "?", "?", True, None), (1, "?", "?", True, None), (2, "?", "?", True, "Alene"), (3, "?", "?", True, "Midt Sist")]


def test_empty_answer_gives_no_rows_and_reload_replaces(spark):
    roles, _ = roles_of(spark, [(1, "roller", ORG, NOW, 200, None, "{}")])
    assert roles.count() == 0
    body = json.dumps(ROLES_BODY)
    batch = responses(spark, [(1, "roller", ORG, NOW, 200, None, body)])
    roles, raw = hv.apply_roles(empty_table(spark, schemas.ROLES), empty_table(spark, schemas.ROLES_RAW), batch)
    again = responses(spark, [(2, "roller", ORG, NOW + timedelta(hours=1), 200, None, body)])
    roles2, raw2 = hv.apply_roles(roles, raw, again)
    assert roles2.count() == 2 and raw2.count() == 1


def test_groups_without_roles_clear_that_day_only(spark):
    yesterday = NOW - timedelta(days=1)
    batch = responses(spark, [(1, "roller", ORG, yesterday, 200, None, json.dumps(ROLES_BODY)),
                              (2, "roller", ORG, NOW, 200, None, json.dumps(ROLES_BODY))])
    roles, raw = hv.apply_roles(empty_table(spark, schemas.ROLES), empty_table(spark, schemas.ROLES_RAW), batch)
    cleared = responses(spark, [(3, "roller", ORG, NOW + timedelta(minutes=5), 200, None,
                                 json.dumps({"rollegrupper": [{"type": {"kode": "REVI"}}]}))])
    failed = responses(spark, [(4, "roller", ORG, NOW + timedelta(minutes=9), 503, None, None)])
    roles2, _ = hv.apply_roles(roles, raw, cleared.unionByName(failed))
    days = sorted({r["snapshot_date"] for r in roles2.collect()})
    assert days == [yesterday.date()]


# ------------------------------------------------------------------ filing years


def test_filing_years_dedupe_and_empty_list_deletes_nothing(spark):
    first = responses(spark, [(1, "aarsregnskap_aar", ORG, NOW, 200, None, '["2023","x","2023","", "20 24"]')])
    table = hv.apply_filing_years(empty_table(spark, schemas.FILING_YEARS), first)
    assert [r["fiscal_year"] for r in table.collect()] == [2023]
    empty = responses(spark, [(2, "aarsregnskap_aar", ORG, NOW + timedelta(hours=1), 200, None, "[]")])
    assert [r["fiscal_year"] for r in hv.apply_filing_years(table, empty).collect()] == [2023]


# ------------------------------------------------------------------ classification and ledger


def outcome_rows(spark, events, source="regnskap", org=ORG):
    rows = []
    for i, (code, body) in enumerate(events):
        rows.append((i + 1, source, org, NOW + timedelta(minutes=i), code, None, body))
    return responses(spark, rows)


# ------------------------------------------------------------------ register, sample, buckets


def test_register_lenient_casts(spark):
    doc = {"organisasjonsnummer": ORG, "navn": "Test AS", "organisasjonsform": {"kode": "AS"},
           "antallAnsatte": "mange", "stiftelsesdato": "2020", "hjemmeside": None, "konkurs": "TRUE",
           "sisteInnsendteAarsregnskap": "2024", "registreringsdatoEnhetsregisteret": "2021-02-30"}
    other = {"organisasjonsnummer": "999999998", "navn": "B", "organisasjonsform": {"kode": "AS"},
             "antallAnsatte": "7.5", "harRegistrertAntallAnsatte": "yes"}
    raw = spark.createDataFrame([(json.dumps(doc),), (json.dumps(doc),), (json.dumps(other),)], "raw string")
    got = {r["org_id"]: r for r in entities_from_dump(raw).collect()}
    a, b = got[ORG], got["999999998"]
    assert len(got) == 2
    assert a["employees"] is None and a["founded_on"] is None and a["has_website"] is True
    assert a["bankrupt"] is True and a["last_accounts_year"] == 2024 and a["registered_on"] is None
    assert b["employees"] == 8 and b["has_employee_record"] is None and b["has_website"] is False


def test_sample_first_rule_wins_and_quota_is_not_refilled(spark):
    ents = spark.createDataFrame([(f"{i:09d}", "AS", 5) for i in range(20)],
                                 "org_id string, legal_form string, employees int")
    rules = (Rule("a", "AS", 1, 9, 5), Rule("b", "AS", 1, 9, 5))
    got = stratified_sample(ents, rules).collect()
    assert len(got) == 5 and {r["rule"] for r in got} == {"a"}
    bigger = stratified_sample(ents, (Rule("a", "AS", 1, 9, 7),)).collect()
    assert {r["org_id"] for r in got} <= {r["org_id"] for r in bigger}
    again = stratified_sample(ents.repartition(7), rules).collect()
    assert sorted(r["org_id"] for r in again) == sorted(r["org_id"] for r in got)


def test_key_paths():
    import duckdb

    from reglens.plans.schema_reports import REGISTER_KEY_PATHS_SQL

    doc = {"organisasjonsnummer": "1", "a": {}, "b": [], "c": [{}], "d": [{"k": None}], "e": [1, 2], "f": {"g": 1},
           "i": [{}, {"j": [3]}]}
    want = ["a", "b[]", "c", "d[].k", "e[]", "f.g", "i[].j[]", "organisasjonsnummer"]
    assert leaf_paths(json.dumps(doc)) == want
    con = duckdb.connect()
    con.execute("CREATE TABLE register_raw AS SELECT ? AS raw", [json.dumps(doc)])
    assert [r[1] for r in con.execute(REGISTER_KEY_PATHS_SQL).fetchall()] == want
    assert leaf_paths('{"h": [[{}]], "k": [[], [{"m": 1}]]}') == ["h", "k[][]", "k[][].m"]
    assert leaf_paths("{}") == [] and leaf_paths("5") == [] and leaf_paths("{bad") is None


def test_key_paths_follow_from_sorted_documents(spark):
    """Only documents are held for sorting: their paths, many times as many rows, are never aggregated."""
    rows = [("2", '{"b": 1, "a": {"x": 1}}'), (None, '{"z": []}'), ("1", '{"k": 1}'), ("2", '{"a": {"y": 2}, "b": 3}'),
            ("2", '{"b": 1, "a": {"x": 1}}'), ("3", "{bad"), (None, '{"c": null}')]
    found = register_key_paths(spark.createDataFrame(rows, "org_id string, raw string").repartition(3))
    assert [tuple(r) for r in found.collect()] == [
        (None, "c"), (None, "z[]"), ("1", "k"), ("2", "a.x"), ("2", "a.y"), ("2", "b")]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_upsert_keeps_other_keys(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    upd = spark.createDataFrame([("b", 3, 1), ("b", 4, 2), ("c", 5, 1)], "k string, v int, o int")
    got = sorted((r["k"], r["v"]) for r in upsert(cur, upd, ["k"], ["o"]).collect())
    assert got == [("a", 1), ("b", 4), ("c", 5)]


def test_fx_normalisation(spark):
    from reglens.sources.fx_csv import apply_fx
    content = ("freq;base_cur;quote_cur;unit_mult;time_period;obs_value\n"
               "B;SEK;NOK;2;2024-01-02;95.5\nB;USD;NOK;;2024-01-02;10.5\nB;USD;NOK;0;2024-01-03;NaN\n"
               "B;JPY;NOK;2;2024-01-02;7.1\nB;USD;NOK;0;2013-12-31;9.0\n")
    newer = "BASE_CUR,TIME_PERIOD,OBS_VALUE,UNIT_MULT\nUSD,2024-01-02,10.6,0\n"
    files = spark.createDataFrame([(1, "a.csv", NOW, content), (2, "b.csv", NOW + timedelta(days=1), newer)],
                                  "file_id long, file_name string, fetched_at timestamp, content string")
    got = {(r["currency"], r["date"]): r["rate_nok"]
           for r in apply_fx(empty_table(spark, schemas.FX_RATES), files).collect()}
    assert got == {("SEK", date(2024, 1, 2)): pytest.approx(0.955), ("USD", date(2024, 1, 2)): 10.6}


def test_fx_files_are_read_as_csv(spark):
    from reglens.sources.fx_csv import apply_fx
    content = ('"BASE_CUR","NOTE","UNIT_MULT","TIME_PERIOD","OBS_VALUE"\n'
               'DKK,"hundreds, rounded",2.0,2020-05-04,"150.5"\r\nGBP,"says ""none""",,2020-05-04,12.25\n')
    files = spark.createDataFrame([(1, "q.csv", NOW, content)],
                                  "file_id long, file_name string, fetched_at timestamp, content string")
    got = {r["currency"]: r["rate_nok"] for r in apply_fx(empty_table(spark, schemas.FX_RATES), files).collect()}
    assert got == {"DKK": pytest.approx(1.505), "GBP": 12.25}


def test_a_body_is_one_json_document(spark):
    good = json.dumps(statement())
    bodies = {f"\n\t {good}": "ok", good.replace("{", '{"valuta": "SEK", ', 1): "ok", f"{good}<html>oops": "failed",
              f"{good}] x": "failed", f"{good}}}": "failed", f"{good}, {good}": "failed", "": "failed", "{}": "empty"}
    batch = responses(spark, [(k, "regnskap", ORG, NOW, 200, None, body) for k, body in enumerate(bodies)])
    got = {r["attempt_id"]: r["status"] for r in classify_responses(batch).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_coverage_counts_documents_without_an_id(spark):
    from reglens.plans.schema_reports import field_coverage
    docs = spark.createDataFrame([(None, '{"a": 1}'), (None, '{"a": 2, "b": 3}')], "org_id string, raw string")
    assert [tuple(r) for r in field_coverage(docs).collect()] == [("a", 2, 1.0), ("b", 1, 0.5)]


def test_accounts_coverage_reads_the_latest_answer(spark):
    from reglens.plans.schema_reports import accounts_field_coverage
    bodies = ['{"old": 1}', '[{"a": {"b": 1}}, {"a": [[{}]]}, {}]', "[]", "{broken"]
    batch = responses(spark, [(k, "regnskap", ORG, NOW + timedelta(hours=k), 200, None, b) for k, b in enumerate(bodies)])
    assert [tuple(r) for r in accounts_field_coverage(batch).collect()] == [
        ("a", 1, pytest.approx(1 / 3)), ("a.b", 1, pytest.approx(1 / 3))]


def test_filters_on_the_key_pass_the_latest_row_aggregate(spark):
    from reglens.operators.maintenance import latest_per_key
    from pyspark.sql import functions as F
    rows = spark.range(10).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    latest = latest_per_key(rows, ["k"], F.col("v"), ["v", "k"])
    assert sorted(map(tuple, latest.collect())) == [(7, 1), (8, 2), (9, 0)]
    plan = latest.where("k = 1")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_dump_reader_handles_arrays_lines_and_gzip(spark):
    """Register dumps as a gzip JSON array and as JSON Lines keep every document's text."""
    import gzip
    import tempfile

    from reglens.sources.register_dump import read_json_records

    folder = tempfile.mkdtemp(prefix="dump-", dir="/tmp")
    docs = [json.dumps({"organisasjonsnummer": f"9{i:08d}", "navn": f'Firma {i} [AS], "x"',
                        "adresse": ["a", {"b": [1, 2]}]}) for i in range(2500)]
    with gzip.open(f"{folder}/dump_000.json.gz", "wt", encoding="utf-8") as out:
        out.write("[\n" + ",\n".join(docs[:2000]) + "\n]\n")
    with open(f"{folder}/dump_001.json", "w", encoding="utf-8") as out:
        out.write("\n".join(docs[2000:]) + "\n")
    got = read_json_records(spark, folder)
    assert sorted(r["raw"] for r in got.collect()) == sorted(docs)


def test_dump_files_may_lie_in_any_store_that_spark_reads(spark):
    """The store here is a mount that only Hadoop's own file systems know; the documents are made up."""
    import gzip
    import tempfile

    from reglens.sources.register_dump import read_json_records

    folder = tempfile.mkdtemp(prefix="dump-", dir="/tmp")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.dumps.link./in", f"file://{folder}")
    docs = [json.dumps({"id": n, "name": "}]{, " * (n % 9), "tags": [{}, {"a": "å"}]}, ensure_ascii=False) for n in range(3000)]
    with gzip.open(f"{folder}/a b.json.gz", "wt", encoding="utf-8") as out:
        out.write(" [" + ",\n".join(docs[:1000]) + "] ")
    with open(f"{folder}/plain.json", "w", encoding="utf-8") as out:
        out.write("[" + ",".join(docs[1000:2000]) + "]")
    with open(f"{folder}/lines.json", "w", encoding="utf-8") as out:
        out.write("\n".join(docs[2000:]))
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, "9k")
    try:
        got = read_json_records(spark, "viewfs://dumps/in").collect()
        assert sorted(r["raw"] for r in got) == sorted(docs)
        assert len({r["source_file"] for r in got}) == 3
        for rest in ("{", "}", "]", "[", ' {"a": 1}'):
            with open(f"{folder}/broken.json", "w", encoding="utf-8") as out:
                out.write("[" + ",".join(docs[:9]) + "]" + rest)
            with pytest.raises(Exception, match="JSON array"):
                read_json_records(spark, "viewfs://dumps/in", "broken*").collect()
    finally:
        spark.conf.unset(size)


def test_array_elements_across_chunk_boundaries(monkeypatch):
    import io

    from reglens.sources import register_dump

    monkeypatch.setattr(register_dump, "_CHUNK", 5)
    items = [{"a": "x]y,z", "b": [1, {"c": None}]}, 12, 's"q', [], {}]
    text = "  [ " + " ,\n ".join(json.dumps(i) for i in items) + " ]  "
    got = list(register_dump.array_elements(io.StringIO(text)))
    assert [json.loads(g) for g in got] == items
    for broken in (text.rstrip()[:-1], text + "]", "[1 2]", "[1,]", "[1,,2]", '[{"a": ', '["a', "[nope]", "", "{}"):
        with pytest.raises(ValueError):
            list(register_dump.array_elements(io.StringIO(broken)))


def test_unwrap_pages(spark):
    from reglens.operators.changes import unwrap_pages

    pages = spark.createDataFrame([
        (1, json.dumps({"_embedded": {"enheter": [{"x": 1}, {"x": 2}]}, "page": {"totalElements": 2}})),
        (2, json.dumps({"page": {"totalElements": 2}})),
    ], "page_id long, body string")
    got = [(r["page_id"], r["pos"], json.loads(r["raw"]), r["total"]) for r in unwrap_pages(pages, "enheter").collect()]
    assert got == [(1, 0, {"x": 1}, 2), (1, 1, {"x": 2}, 2)]
