"""Plan shape: no Python evaluation or Cartesian products; filters reach scans."""

import os

import pytest

from batchwise.plans import  loans, trips
from batchwise.sources.trips import read_trip_day

PURE_QUERIES = [
    trips.cohort_retention, trips.cohort_retention_rates, trips.trip_user_age, trips.station_daily_activity,
    loans.all_loan_applications, loans.loan_profile_parse_percent,
    
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PURE_QUERIES, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_day_filter_reaches_scan(spark, data_dir):
    df = read_trip_day(spark, os.path.join(data_dir, "sf0.001", "trips.parquet"), "2019-11-05")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(start_date), EqualTo(start_date,2019-11-05)]" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(trips.station_names(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<station_id:bigint,name:string,installed:date>" in plan
