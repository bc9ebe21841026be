"""Plan shapes that matter at scale."""

from __future__ import annotations

import re

from keyfold.operators.records import merge_logs
from keyfold.plans import history, profiles
from keyfold.sources.logs import read_logs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")


def test_fold_is_one_shuffle_without_python(spark, sf0001):
    _no_aqe(spark)
    try:
        for fn in (profiles.profiles_by_fold, profiles.profiles_by_join, profiles.strategy_disagreements,
                   profiles.profile_changes_between):
            plan = _plan(fn(spark, sf0001))
            assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, fn.__name__
            assert not re.search(r"Python|ArrowEval|MapInArrow", plan)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_shuffles_the_data_once(spark, sf0001):
    _no_aqe(spark)
    try:
        plan = _plan(history.fold_history(merge_logs(read_logs(spark, sf0001))))
        # One exchange by (key, chunk) for the rows; the others move only sample
        # statistics and per-chunk summaries of hot keys.
        by_chunk = [m for m in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan) if "_chunk" in m]
        assert len(by_chunk) == 2  # the rows, and the per-chunk summaries of hot keys
        assert "Exchange SinglePartition" not in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = profiles.profiles_as_of(spark, sf0001, 4_000_000_000_000_000)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(seq,4000000000000000)" in plan
    assert "ts:timestamp" not in plan
