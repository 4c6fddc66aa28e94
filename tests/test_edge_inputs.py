"""Inputs at the edges of what the jobs accept."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from batchwise.functions.timestamps import parse_local_timestamp
from batchwise.operators.factorization import recommend_unrated
from batchwise.operators.graph import connected_components
from batchwise.plans import cohort_jobs, loans
from batchwise.sources.schemas import TRIPS


def test_time_with_a_line_break_is_missing(spark):
    df = spark.createDataFrame([("2019-11-01T08:00:00",), ("2019-11-01T08:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_local_timestamp("t")).collect()] == [False, True]


def test_loan_table_without_a_column_is_refused(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{src}/loans.parquet").drop("title", "term").write.parquet(f"{scratch}/loans.parquet")
    spark.read.parquet(f"{src}/loan_rejects.parquet").write.parquet(f"{scratch}/loan_rejects.parquet")
    with pytest.raises(ValueError, match="term.*title"):
        loans.all_loan_applications(spark, scratch)


def test_recommendations_are_complete_for_large_ids(spark):
    big = 5_000_000_000
    rows = [(big + u, big + i, float(1 + (u * i) % 5)) for u in range(6) for i in range(12) if u == 0 and i < 8 or (u + i) % 3 == 0]
    got = recommend_unrated(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), n=3, rank=2, max_iter=2)
    assert {r["user_id"]: r["count"] for r in got.groupBy("user_id").count().collect()} == {big + u: 3 for u in range(6)}


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(chain).where("component = 0").count() == 1001


def test_many_days_are_one_scan(spark, data_dir):
    days = [dt.date(2019, 11, 1) + dt.timedelta(days=i) for i in range(62)]
    plan = cohort_jobs._trips_of_days(spark, os.path.join(data_dir, "sf0.001", "trips.parquet"), days)._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("FileScan parquet") == 1


def test_day_without_deliveries_in_the_history(spark, scratch):
    days = ["2019-11-01", "2019-11-03", "2019-11-04"]
    rows = [(i, 1, "Subscriber", 60.0, 1, 2, "94107", f"{d}T08:00:00", dt.date.fromisoformat(d)) for i, d in enumerate(days)]
    names = ["trip_id", "user_id", "subscriber_type", "duration_sec", "start_station_id", "end_station_id", "zip_code", "start_timestamp", "start_date"]
    made = [tuple(dict(zip(names, r, strict=True)).get(f.name) for f in TRIPS.fields) for r in rows]
    spark.createDataFrame(made, TRIPS).write.parquet(f"{scratch}/trips")
    cohort_jobs.backfill_cohort_state(spark, f"{scratch}/trips", f"{scratch}/state", "2019-11-04")
    table = cohort_jobs.cohort_daily_catchup(spark, f"{scratch}/trips", f"{scratch}/state", "2019-11-04")
    assert {str(r.start_date): (r.retention_1, r.retention_3) for r in table.collect()}["2019-11-01"] == (0, 1)
