"""Change-feed, price, filing-catalogue and exchange-rate queries against their reference SQL."""

from __future__ import annotations

import pytest

from reglens.operators import changes as ch
from reglens.plans import from_landing as fl
from reglens.plans import fx_reports as fxr
from reglens.plans import landing_jobs as lj
from reglens.plans import price_reports as pr
from reglens.sources import filings, fx_csv
from tests.compare import assert_same

CASES = [
    ("change_feed_ingest", lj.change_feed_ingest, ch.CHANGE_FEED_INGEST_SQL, True),
    ("change_type_counts", fl.change_type_counts, ch.CHANGE_TYPE_COUNTS_SQL, True),
    ("change_state_by_company", lj.change_state_by_company, ch.CHANGE_STATE_BY_COMPANY_SQL, True),
    ("register_change_apply", lj.register_change_apply, ch.REGISTER_CHANGE_APPLY_SQL, True),
    ("prices_clean", fl.prices_clean, pr.PRICES_CLEAN_SQL, True),
    ("series_quality", fl.series_quality, pr.SERIES_QUALITY_SQL, True),
    ("catalog_filings", fl.catalog_filings, filings.CATALOG_FILINGS_SQL, True),
    ("fx_load", lj.fx_load, fx_csv.FX_LOAD_SQL, True),
    ("latest_fx", fl.latest_fx, fxr.LATEST_FX_SQL, True),
    ("fx_extent", fl.fx_extent, fxr.FX_EXTENT_SQL, True),
    ("fx_series", fl.fx_series, fxr.FX_SERIES_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), sql, path, ordered=ordered)
