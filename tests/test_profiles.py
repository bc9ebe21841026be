"""Current profiles by both strategies against their reference SQL."""

from __future__ import annotations

import pytest

from keyfold.plans import profiles
from keyfold.plans.sql import load
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_by_fold_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(profiles.profiles_by_fold(spark, d), duck(d), load("profiles_by_fold"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_by_join_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(profiles.profiles_by_join(spark, d), duck(d), load("profiles_by_join"))


def test_join_chain_equals_single_aggregate(spark, odd):
    from keyfold.sources.logs import read_logs
    logs = read_logs(spark, odd)
    a = profiles.join_profiles(logs)
    b = profiles.join_profiles_by_joins(logs)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
