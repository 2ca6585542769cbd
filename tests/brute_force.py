"""Plain-Python versions of the harvest rules, applied response by response.

They follow the rules literally and slowly (one response at a time, in
order), so the set-based Spark operators can be checked against them on
small tables.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

FINANCE = "finansforetak: oppstillingsplan støttes ikke av det åpne regnskaps-API-et"


def load(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def distinct_by_attempt(responses: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in responses:
        if r["attempt_id"] not in seen:
            seen.add(r["attempt_id"])
            out.append(r)
    return out


def _statements(doc):
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        return [doc]
    return []


def _dated(s) -> bool:
    if not isinstance(s, dict):
        return False
    period = s.get("regnskapsperiode")
    end = period.get("tilDato") if isinstance(period, dict) else None
    return isinstance(end, str) and len(end) > 0


def classify(r: dict) -> dict:
    """(status, error, n_rows) of one response, plus the parsed document."""
    code, body = r["http_status"], r["body"]
    out = {"attempt_id": r["attempt_id"], "source": r["source"], "org_id": r["org_id"],
           "fetched_at": r["fetched_at"], "http_status": code, "doc": None}
    if r["transport_error"] is not None:
        return {**out, "status": "failed", "error": r["transport_error"], "n_rows": 0}
    if code in (404, 410):
        return {**out, "status": "empty", "error": None, "n_rows": 0}
    if code is None or not 200 <= code <= 299:
        return {**out, "status": "failed", "error": f"HTTP {code}", "n_rows": 0}
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return {**out, "status": "failed", "error": "bad body", "n_rows": 0}
    out["doc"] = doc
    n, ok = 0, False
    if r["source"] == "regnskap":
        n = sum(1 for s in _statements(doc) if _dated(s))
        ok = n > 0
    elif r["source"] == "roller":
        groups = doc.get("rollegrupper") if isinstance(doc, dict) else None
        if isinstance(groups, list) and groups:
            ok = True
            n = sum(len(g.get("roller") or []) for g in groups if isinstance(g, dict))
    elif r["source"] == "aarsregnskap_aar":
        items = doc if isinstance(doc, list) else []
        n = len({x for x in items if isinstance(x, str) and x.isascii() and x.isdigit()})
        ok = n > 0
    return {**out, "status": "ok" if ok else "empty", "error": None, "n_rows": n if ok else 0}


def in_order(responses: list[dict]) -> list[dict]:
    return sorted(distinct_by_attempt(responses), key=lambda r: (r["fetched_at"], r["attempt_id"]))


def accounts(responses: list[dict]) -> dict:
    """Key -> (fetched_at, statement) after applying every ok accounts response in order."""
    table: dict = {}
    for r in in_order([x for x in responses if x["source"] == "regnskap"]):
        c = classify(r)
        if c["status"] != "ok":
            continue
        for s in _statements(c["doc"]):
            if not _dated(s):
                continue
            end = s["regnskapsperiode"]["tilDato"]
            kind = s.get("regnskapstype") or "SELSKAP"
            key = (r["org_id"], int(end[:4]), kind)
            table[key] = (r["fetched_at"], s)
    return table


def _code(obj) -> str:
    kode = (obj.get("type") or {}).get("kode") if isinstance(obj, dict) else None
    return kode if kode else "?"


def _person_name(person: dict) -> str | None:
    """First, middle and last name as far as given."""
    given, name = person.get("navn") or {}, ""
    for part in ("fornavn", "mellomnavn", "etternavn"):
        if given.get(part):
            name += f" {given[part]}"
    return name[1:] or None


def roles(responses: list[dict]) -> list[tuple]:
    """Role rows of all slices, each slice defined by its last ok response."""
    slices: dict = {}
    for r in in_order([x for x in responses if x["source"] == "roller"]):
        c = classify(r)
        if c["status"] == "ok":
            slices[(r["org_id"], r["fetched_at"].date())] = (r["fetched_at"], c["doc"])
    rows = []
    for (org, day), (fetched, doc) in slices.items():
        for g in doc["rollegrupper"]:
            for role in g.get("roller") or []:
                person = role.get("person")
                unit = role.get("enhet") or {}
                names = unit.get("navn")
                rows.append((
                    org, day, _code(g), _code(role), role.get("rekkefolge"), person is not None,
                    _person_name(person) if person is not None else None, unit.get("organisasjonsnummer"),
                    " ".join(n for n in names if n is not None) if names else None, role.get("fratraadt"), fetched,
                ))
    return rows


def filing_years(responses: list[dict]) -> set[tuple]:
    latest: dict = {}
    for r in in_order([x for x in responses if x["source"] == "aarsregnskap_aar"]):
        c = classify(r)
        if c["status"] == "ok":
            latest[r["org_id"]] = (r["fetched_at"], c["doc"])
    out = set()
    for org, (fetched, doc) in latest.items():
        for y in doc:
            if isinstance(y, str) and y.isascii() and y.isdigit():
                out.add((org, int(y), fetched))
    return out


def ledger(responses: list[dict], industry: dict[str, str | None]) -> dict:
    """The ledger of each source and company, read off its whole history from the end."""
    history: dict = {}
    for r in in_order(responses):
        history.setdefault((r["source"], r["org_id"]), []).append(classify(r))
    found = {}
    for (source, org), tries in history.items():
        last = tries[-1]
        answered = [k for k, t in enumerate(tries) if t["status"] != "failed"]
        in_a_row = len(tries) - 1 - (answered[-1] if answered else -1)
        row = {"status": last["status"], "http_status": None, "failures": in_a_row, "permanent": in_a_row >= 3,
               "error": last["error"], "last_attempt": last["fetched_at"],
               "last_ok": tries[answered[-1]]["fetched_at"] if answered else None}
        if in_a_row and (last["http_status"] or 200) // 100 != 2:
            row["http_status"] = last["http_status"]
        unsupported = source == "regnskap" and row["http_status"] == 500 and str(industry.get(org))[:2] in {"64", "65"}
        found[source, org] = row | ({"permanent": True, "error": FINANCE} if unsupported else {})
    return found
