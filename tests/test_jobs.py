"""Stored-state jobs: restarts, reruns, missing input and day partitions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from batchwise.plans import cohort_jobs
from batchwise.sources.schemas import TRIPS
from batchwise.sources.trips import read_trip_day


def test_registry_is_idempotent_and_order_free(spark, data_dir, scratch):
    trips_path = os.path.join(data_dir, "sf0.001", "trips.parquet")
    days = cohort_jobs.trip_days(spark, trips_path)[:6]
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for d in days:
        cohort_jobs.update_user_registry(spark, trips_path, a, d)
    cohort_jobs.update_user_registry(spark, trips_path, a, days[2])
    for d in reversed(days):
        cohort_jobs.update_user_registry(spark, trips_path, b, d)
    ra = sorted(map(tuple, cohort_jobs.read_registry(spark, a).collect()))
    rb = sorted(map(tuple, cohort_jobs.read_registry(spark, b).collect()))
    assert ra == rb and len(ra) > 0


def test_failed_registry_write_keeps_old_version(spark, data_dir, scratch):
    trips_path = os.path.join(data_dir, "sf0.001", "trips.parquet")
    reg = os.path.join(scratch, "reg")
    day = cohort_jobs.trip_days(spark, trips_path)[0]
    cohort_jobs.update_user_registry(spark, trips_path, reg, day)
    before = sorted(map(tuple, cohort_jobs.read_registry(spark, reg).collect()))
    # A half-written version without its commit marker is ignored by readers.
    os.makedirs(os.path.join(reg, "v=0000000099"))
    after = sorted(map(tuple, cohort_jobs.read_registry(spark, reg).collect()))
    assert before == after


def test_read_trip_day_missing_day_and_table(spark, data_dir, scratch):
    trips_path = os.path.join(data_dir, "sf0.001", "trips.parquet")
    assert read_trip_day(spark, trips_path, "1999-01-01").count() == 0
    missing = read_trip_day(spark, os.path.join(scratch, "nothing-here"), "2019-11-01")
    assert missing.count() == 0
    assert missing.columns == [
        "user_id", "subscriber_type", "duration_sec", "start_station_id",
        "zip_code", "end_station_id", "start_timestamp", "start_date",
    ]


def test_read_trip_day_wrong_type_fails(spark, scratch):
    path = os.path.join(scratch, "bad_trips")
    spark.createDataFrame([(1, "not a number", dt.date(2019, 11, 1))], "trip_id bigint, user_id string, start_date date").write.parquet(path)
    with pytest.raises(Exception):
        read_trip_day(spark, path, "2019-11-01").collect()


def test_read_trip_day_missing_column_is_null(spark, scratch):
    path = os.path.join(scratch, "narrow_trips")
    spark.createDataFrame([(1, 7, dt.date(2019, 11, 1))], "trip_id bigint, user_id bigint, start_date date").write.parquet(path)
    rows = read_trip_day(spark, path, "2019-11-01").collect()
    assert len(rows) == 1 and rows[0].user_id == 7 and rows[0].zip_code is None


def test_summary_day_without_trips_is_emptied(spark, data_dir, scratch):
    trips_path = os.path.join(data_dir, "sf0.001", "trips.parquet")
    out = os.path.join(scratch, "summary")
    day = cohort_jobs.trip_days(spark, trips_path)[0]
    cohort_jobs.daily_trip_summary(spark, trips_path, out, [day])
    assert cohort_jobs.read_summary(spark, out).count() > 0
    # Same day, now read from an empty trips table: the partition is emptied.
    empty = os.path.join(scratch, "empty_trips")
    spark.createDataFrame([], TRIPS).write.parquet(empty)
    cohort_jobs.daily_trip_summary(spark, empty, out, [day])
    assert cohort_jobs.read_summary(spark, out).where(F.col("start_date") == day).count() == 0


def test_quarantine_and_clean_trips_partition_the_table(spark, data_dir, scratch):
    from batchwise.plans import trips as trip_plans

    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "quarantine")
    bad = {r.trip_id for r in trip_plans.trip_quarantine(spark, root, out=out).collect()}
    clean = [r.trip_id for r in spark.read.parquet(os.path.join(out, "clean")).collect()]
    every = {r.trip_id for r in spark.read.parquet(os.path.join(root, "trips.parquet")).select("trip_id").collect()}
    assert len(clean) == len(set(clean))
    assert not (bad & set(clean)) and (bad | set(clean)) == every
