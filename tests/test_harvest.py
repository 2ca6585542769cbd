"""Harvest operators against the response-by-response rules on the landed test tables."""

from __future__ import annotations

import pytest

from reglens import schemas
from reglens.operators import harvest as hv
from reglens.operators.maintenance import empty_table
from reglens.operators.responses import classify_responses
from reglens.sources.landed import read_landed
from tests import brute_force as bf
from tests.compare import rows

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def landed(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, read_landed(spark, folder, "responses"), bf.load(folder, "responses")


def test_classify_matches_rules(landed):
    folder, responses, py = landed
    got = {r["attempt_id"]: r for r in classify_responses(responses).collect()}
    want = {r["attempt_id"]: bf.classify(r) for r in bf.distinct_by_attempt(py)}
    assert set(got) == set(want)
    for aid, w in want.items():
        g = got[aid]
        assert (g["status"], g["n_rows"], g["http_status"]) == (w["status"], w["n_rows"], w["http_status"]), aid
        if w["status"] == "failed" and (w["error"] == "bad body" or w["http_status"] is None):
            # Malformed bodies and missing codes have no fixed error text.
            assert g["error"] is not None
        else:
            assert g["error"] == w["error"], aid


def test_accounts_upsert_matches_ordered_apply(spark, landed):
    folder, responses, py = landed
    got = hv.apply_accounts(empty_table(spark, schemas.ACCOUNTS), responses)
    got_rows = {(r["org_id"], r["fiscal_year"], r["accounts_type"]): r for r in got.collect()}
    want = bf.accounts(py)
    assert set(got_rows) == set(want)
    for key, (fetched, s) in want.items():
        g = got_rows[key]
        assets = s.get("eiendeler", {}).get("sumEiendeler")
        ekg = s.get("egenkapitalGjeld", {})
        equity = (ekg.get("egenkapital") or {}).get("sumEgenkapital")
        debt = (ekg.get("gjeldOversikt") or {}).get("sumGjeld")
        assert g["accounts_id"] == s.get("id")
        assert g["currency"] == s.get("valuta")
        assert g["assets"] == assets and g["equity"] == equity and g["debt"] == debt
        assert rows([[g["fetched_at"]]]) == rows([[fetched]])
        if None in (assets, equity, debt):
            assert g["balance_gap"] is None and g["balance_flag"] is False
        else:
            gap = assets - (equity + debt)
            assert g["balance_gap"] == pytest.approx(gap)
            assert g["balance_flag"] == (abs(gap) / max(abs(assets), 1) > 0.001)


def test_roles_match_slices(landed):
    folder, responses, py = landed
    got = hv.roles_from_slices(hv.role_slices(responses)).select(
        "org_id", "snapshot_date", "role_group", "role_type", "position", "is_person", "person_name",
        "holder_org_id", "holder_name", "resigned", "fetched_at",
    )
    assert sorted(rows(got.collect()), key=repr) == sorted(rows(bf.roles(py)), key=repr)


def test_filing_years_match_latest_list(landed):
    folder, responses, py = landed
    got = hv.filing_year_rows(hv.filing_year_winners(responses))
    assert set(rows(got.collect())) == set(rows(bf.filing_years(py)))
