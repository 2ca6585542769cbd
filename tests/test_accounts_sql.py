"""Accounts harvest and accounts reports against their reference SQL on the landed test tables."""

from __future__ import annotations

import pytest

from reglens.operators import harvest as hv
from reglens.plans import accounts_reports as ar
from reglens.plans import from_landing as fl
from reglens.plans import landing_jobs as lj
from tests.compare import assert_same

CASES = [
    ("accounts_harvest", lj.accounts_harvest, hv.ACCOUNTS_HARVEST_SQL, True),
    ("accounts_kpis", fl.accounts_kpis, ar.ACCOUNTS_KPIS_SQL, True),
    ("revenue_magnitudes", fl.revenue_magnitudes, ar.REVENUE_MAGNITUDES_SQL, True),
    ("equity_ratio_histogram", fl.equity_ratio_histogram, ar.EQUITY_RATIO_HISTOGRAM_SQL, True),
    ("accounts_per_year", fl.accounts_per_year, ar.ACCOUNTS_PER_YEAR_SQL, True),
    ("result_magnitudes", fl.result_magnitudes, ar.RESULT_MAGNITUDES_SQL, True),
    ("currency_counts", fl.currency_counts, ar.CURRENCY_COUNTS_SQL, True),
    ("accounting_rules_counts", fl.accounting_rules_counts, ar.ACCOUNTING_RULES_COUNTS_SQL, True),
    ("accounts_enriched", fl.accounts_enriched, ar.ACCOUNTS_ENRICHED_SQL, True),
    ("balance_outliers", fl.balance_outliers, ar.BALANCE_OUTLIERS_SQL, True),
    ("refetch_candidates", fl.refetch_candidates, ar.REFETCH_CANDIDATES_SQL, True),
    ("accounts_in_nok", fl.accounts_in_nok, ar.ACCOUNTS_IN_NOK_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), sql, path, ordered=ordered)
