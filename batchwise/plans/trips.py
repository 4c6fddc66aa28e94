"""Cohort and trip queries over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators import cohort, trips as trip_ops
from batchwise.plans import cohort_jobs
from batchwise.session import new_work_dir
from batchwise.sources.files import read_partitioned
from batchwise.sources.schemas import TRIPS
from batchwise.sources.tables import read_table, table_path
from batchwise.sources.trips import read_trip_day as _read_trip_day


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def latest_trip_day(spark: SparkSession, root: str) -> dt.date:
    """The latest delivery day of the trips table (one value to the driver)."""
    return _trips(spark, root).agg(F.max("start_date")).first()[0]


def cohort_retention(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cohort.cohort_retention(_trips(spark, root), as_of)


def cohort_retention_calendar(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cohort.cohort_retention(_trips(spark, root), as_of, age_mode="calendar")


def cohort_retention_rates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cohort.cohort_retention_rates(_trips(spark, root), as_of)


def cohort_retention_by_station(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cohort.cohort_retention_rates(_trips(spark, root), as_of, by_station=True)


def returning_users(spark: SparkSession, root: str, horizons=cohort.DEFAULT_HORIZONS) -> DataFrame:
    return cohort.returning_users(_trips(spark, root), horizons)


def trip_user_age(spark: SparkSession, root: str) -> DataFrame:
    return cohort.trip_user_age(_trips(spark, root))


def daily_subscriber_totals(spark: SparkSession, root: str) -> DataFrame:
    return cohort.daily_subscriber_totals(_trips(spark, root))


def distinct_trips(spark: SparkSession, root: str) -> DataFrame:
    return cohort.distinct_trips(_trips(spark, root))


def late_trip_report(spark: SparkSession, root: str) -> DataFrame:
    return trip_ops.late_trip_report(_trips(spark, root))


def station_names(spark: SparkSession, root: str) -> DataFrame:
    return trip_ops.station_names(read_table(spark, root, "stations"))


def station_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return trip_ops.station_daily_activity(_trips(spark, root), read_table(spark, root, "stations"))


def station_bike_balance(spark: SparkSession, root: str) -> DataFrame:
    return trip_ops.station_bike_balance(_trips(spark, root), read_table(spark, root, "trip_ends"))


def trip_duration_quality(spark: SparkSession, root: str, tolerance: float = 60.0) -> DataFrame:
    return trip_ops.trip_duration_quality(_trips(spark, root), read_table(spark, root, "trip_ends"), tolerance)


def approx_daily_distinct_riders(spark: SparkSession, root: str) -> DataFrame:
    return trip_ops.approx_daily_distinct_riders(_trips(spark, root))


def approx_trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return trip_ops.approx_trip_duration_quantiles(_trips(spark, root))


def trip_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantined trips and the clean trips apart; return the
    quarantine list as stored."""
    out = out or new_work_dir(spark, "trip-quarantine")
    trips = _trips(spark, root)
    trip_ops.trip_problems(trips).write.mode("errorifexists").parquet(f"{out}/quarantine")
    cohort.distinct_trips(trip_ops.usable_trips(trips)).write.mode("errorifexists").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine").select("trip_id", "reason", "start_date")


def read_trip_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One day of raw trips; the latest delivery day by default."""
    d = day if day is not None else latest_trip_day(spark, root)
    return _read_trip_day(spark, table_path(root, "trips"), d)


def daily_trip_summary(spark: SparkSession, root: str, days=None, out: str | None = None) -> DataFrame:
    """Write the summary partitions of ``days`` (default: every delivery day)
    and return the stored summary table."""
    trips_path = table_path(root, "trips")
    ds = days if days is not None else cohort_jobs.trip_days(spark, trips_path)
    out = out or new_work_dir(spark, "daily-summary")
    cohort_jobs.daily_trip_summary(spark, trips_path, out, list(ds))
    return cohort_jobs.read_summary(spark, out)


def update_user_registry(spark: SparkSession, root: str, days=None, registry: str | None = None) -> DataFrame:
    """Merge ``days`` (default: every delivery day) into the registry, then
    merge the last day once more, which must change nothing; return the
    stored registry."""
    trips_path = table_path(root, "trips")
    ds = list(days) if days is not None else cohort_jobs.trip_days(spark, trips_path)
    registry = registry or new_work_dir(spark, "registry")
    cohort_jobs.update_user_registry(spark, trips_path, registry, ds)
    cohort_jobs.update_user_registry(spark, trips_path, registry, ds[-1])
    return cohort_jobs.read_registry(spark, registry)


def retention_for_day(spark: SparkSession, root: str, day=None, horizon: int = 1, state: str | None = None) -> DataFrame:
    """Flags of day D - N for returns on day D (default: the latest day, N = 1).

    Builds what the job reads (the registry up to D and the summary of
    D - N), runs it and returns the stored horizon-N partition.
    """
    trips_path = table_path(root, "trips")
    d = day if day is not None else latest_trip_day(spark, root)
    d = dt.date.fromisoformat(str(d))
    state = state or new_work_dir(spark, "retention-day")
    days_upto = [x for x in cohort_jobs.trip_days(spark, trips_path) if x <= d]
    cohort_jobs.update_user_registry(spark, trips_path, f"{state}/registry", days_upto)
    cohort_jobs.daily_trip_summary(spark, trips_path, f"{state}/summary", [d - dt.timedelta(days=horizon)])
    cohort_jobs.retention_for_day(
        spark, trips_path, f"{state}/registry", f"{state}/summary", f"{state}/retention", d, horizon
    )
    return cohort_jobs.read_retention(spark, f"{state}/retention").where(F.col("horizon") == horizon)


def cohort_daily_catchup(
    spark: SparkSession, root: str, as_of=None, state: str | None = None, daily_days: int = 8
) -> DataFrame:
    """Resume the daily schedule and return the stored retention table.

    A new state folder is first brought up to ``daily_days`` days before
    ``as_of`` (default: the latest day) by the bulk backfill, as an earlier
    run would have left it; the daily schedule then processes the remaining
    days one by one, in order.
    """
    trips_path = table_path(root, "trips")
    end = dt.date.fromisoformat(str(as_of if as_of is not None else latest_trip_day(spark, root)))
    if state is None:
        state = new_work_dir(spark, "cohort-state")
        cohort_jobs.backfill_cohort_state(spark, trips_path, state, end - dt.timedelta(days=daily_days - 1))
    return cohort_jobs.cohort_daily_catchup(spark, trips_path, state, end)
