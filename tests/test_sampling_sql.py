"""Sampling and profiling queries against their reference SQL on the landed test tables."""

from __future__ import annotations

import pytest

from reglens.operators import sampling as sm
from reglens.plans import from_landing as fl
from reglens.plans import probes as pb
from tests.compare import assert_same

CASES = [
    ("sample_build", fl.sample_build_view, sm.SAMPLE_BUILD_SQL, False),
    ("sample_sizes", fl.sample_sizes, sm.SAMPLE_SIZES_SQL, True),
    ("population_counts", fl.population_counts, sm.POPULATION_COUNTS_SQL, False),
    ("profiling_strata", fl.profiling_strata, sm.PROFILING_STRATA_SQL, True),
    ("capped_strata", fl.capped_strata, pb.CAPPED_STRATA_SQL, True),
    ("profile_entities", fl.profile_entities, pb.PROFILE_ENTITIES_SQL, True),
    ("stratum_profile", fl.stratum_profile, pb.STRATUM_PROFILE_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), sql, path, ordered=ordered)
