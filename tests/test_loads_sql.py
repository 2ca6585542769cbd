"""Full-load stats, export and county text report against reference SQL on the landed test tables."""

from __future__ import annotations

import pytest

from reglens.plans import jobs
from reglens.plans import landing_jobs as lj
from tests.compare import assert_same

CASES = [
    ("table_stats", lj.table_stats, jobs.TABLE_STATS_SQL, True),
    ("full_load", lj.full_load, jobs.TABLE_STATS_SQL, True),
    ("export_entities", lj.export_entities, lj.EXPORT_ENTITIES_SQL, True),
    ("format_county_report", lj.format_county_report, lj.FORMAT_COUNTY_REPORT_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), sql, path, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["search_entities", "link_issuers"])
def test_names_match_reference_sql(spark, request, folder, name):
    from reglens.operators import names
    from reglens.plans import from_landing as fl
    path = request.getfixturevalue(folder)
    sql = names.SEARCH_ENTITIES_SQL if name == "search_entities" else names.LINK_ISSUERS_SQL
    assert_same(getattr(fl, name)(spark, path), sql, path, ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_register_load_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(lj.register_load(spark, path), jobs.REGISTER_LOAD_SQL, path, ordered=True)
