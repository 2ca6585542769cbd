"""Source probes and their summaries against reference SQL on the landed test tables."""

from __future__ import annotations

import pytest

from reglens.plans import from_landing as fl
from reglens.plans import probes as pb
from tests.compare import assert_same

CASES = [
    ("accounts_probe", fl.accounts_probe, pb.ACCOUNTS_PROBE_SQL, True),
    ("accounts_hit_rates", fl.accounts_hit_rates, pb.ACCOUNTS_HIT_RATES_SQL, True),
    ("api_error_companies", fl.api_error_companies, pb.API_ERROR_COMPANIES_SQL, True),
    ("reconciliation_summary", fl.reconciliation_summary, pb.RECONCILIATION_SUMMARY_SQL, True),
    ("statements_per_response", fl.statements_per_response, pb.STATEMENTS_PER_RESPONSE_SQL, True),
    ("probe_layout_counts", fl.probe_layout_counts, pb.PROBE_LAYOUT_COUNTS_SQL, True),
    ("probe_key_figure_coverage", fl.probe_key_figure_coverage, pb.PROBE_KEY_FIGURE_COVERAGE_SQL, False),
    ("roles_probe", fl.roles_probe, pb.ROLES_PROBE_SQL, True),
    ("roles_hit_rates", fl.roles_hit_rates, pb.ROLES_HIT_RATES_SQL, True),
    ("top_role_combinations", fl.top_role_combinations, pb.TOP_ROLE_COMBINATIONS_SQL, True),
    ("birth_date_coverage", fl.birth_date_coverage, pb.BIRTH_DATE_COVERAGE_SQL, True),
    ("filings_probe", fl.filings_probe, pb.FILINGS_PROBE_SQL, True),
    ("filings_by_stratum", fl.filings_by_stratum, pb.FILINGS_BY_STRATUM_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), sql, path, ordered=ordered)
