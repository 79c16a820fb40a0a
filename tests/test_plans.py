"""Plan checks: no cartesian products, nested-loop joins only against bounded tables, Python workers only
for tree attributions, and filters and projections pushed into the Parquet scans."""

from __future__ import annotations

import pytest

from rollcast.plans import  events, families, mandates
# Theta joins against the dated calling-rule table, a fixed dozen rows, are planned as broadcast loops.
NESTED_LOOP_OK = {"rule_match_join", "calling_features"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushdown(spark, small_dir):
    plan = physical(events.band_aggregate(spark, small_dir))
    assert "PushedFilters: [IsNotNull(actual_dpd), EqualTo(actual_dpd,3)" in plan
    assert "ReadSchema: struct<book_owner_id:string,amount:double,create_date:date,deleted:int>" in plan
