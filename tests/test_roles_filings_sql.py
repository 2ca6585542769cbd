"""Roles and filing-year tables and their reports against reference SQL on the landed test tables."""

from __future__ import annotations

import pytest

from reglens.operators import harvest as hv
from reglens.plans import filing_reports as fr
from reglens.plans import from_landing as fl
from reglens.plans import landing_jobs as lj
from reglens.plans import roles_reports as ro
from tests.compare import assert_same

CASES = [
    ("roles_harvest", lj.roles_harvest, hv.ROLES_HARVEST_SQL, False),
    ("snapshot_dates", fl.snapshot_dates, ro.SNAPSHOT_DATES_SQL, True),
    ("role_kpis", fl.role_kpis, ro.ROLE_KPIS_SQL, True),
    ("role_type_counts", fl.role_type_counts, ro.ROLE_TYPE_COUNTS_SQL, True),
    ("role_holder_kinds", fl.role_holder_kinds, ro.ROLE_HOLDER_KINDS_SQL, True),
    ("board_sizes", fl.board_sizes, ro.BOARD_SIZES_SQL, True),
    ("roles_per_company", fl.roles_per_company, ro.ROLES_PER_COMPANY_SQL, True),
    ("role_history", fl.role_history, ro.ROLE_HISTORY_SQL, True),
    ("holder_company_links", fl.holder_company_links, ro.HOLDER_COMPANY_LINKS_SQL, True),
    ("filing_years_harvest", lj.filing_years_harvest, hv.FILING_YEARS_HARVEST_SQL, True),
    ("filing_matrix", fl.filing_matrix, fr.FILING_MATRIX_SQL, True),
    ("filing_kpis", fl.filing_kpis, fr.FILING_KPIS_SQL, True),
    ("filing_years_of", fl.filing_years_of, fr.FILING_YEARS_OF_SQL, True),
    ("companies_with_filings", fl.companies_with_filings, fr.COMPANIES_WITH_FILINGS_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), sql, path, ordered=ordered)
