"""Cohort retention over daily bike-trip batches.

Trips arrive in daily batches (``start_date``). A rider's *first seen* time is
their earliest valid trip time; a trip's *age* is the number of whole 24-hour
periods (or calendar days) since then. A summary row of day D carries
``retention_N = 1`` when its rider rides again on day D + N at age exactly N.

Scale notes. Repeated deliveries are removed once, with a shuffle on
``trip_id``, which is spread evenly. Everything per rider is pre-aggregated to
one row per (rider, day) before it is shuffled by rider, so even a rider
holding a large share of all trips costs at most one row per day there. The
only trip-level join (trips to their rider's first-seen time) has a single row
per key on one side, which adaptive execution splits when a key is skewed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.functions.timestamps import (
    age_calendar_days,
    age_in_days,
    parse_local_timestamp,
)

# Columns that identify a row of the daily trip summary, besides the day.
SUMMARY_KEYS = ["user_id", "subscriber_type", "start_station_id", "end_station_id", "zip_code"]
DEFAULT_HORIZONS = (1, 3, 7)
AGE_MODES = ("periods", "calendar")


def _check_horizons(horizons: Sequence[int]) -> list[int]:
    hs = sorted({int(h) for h in horizons})
    if not hs or hs[0] < 1:
        raise ValueError(f"horizons must be positive whole days, got {list(horizons)}")
    return hs


def _age(mode: str, trip_ts: Column | str, first_seen: Column | str) -> Column:
    if mode == "periods":
        return age_in_days(trip_ts, first_seen)
    if mode == "calendar":
        return age_calendar_days(trip_ts, first_seen).cast("bigint")
    raise ValueError(f"age mode must be one of {AGE_MODES}, got {mode!r}")


def latest_day(trips: DataFrame) -> dt.date | None:
    """The latest ``start_date``: one value brought to the driver.

    Resolving it once, as a literal, lets every later filter on the day prune
    partitions at planning time instead of scanning the table again per use.
    """
    return trips.agg(F.max("start_date")).first()[0]


def as_of_column(trips: DataFrame, as_of: dt.date | str | None) -> Column:
    """``as_of`` as a date literal; the latest delivered day when not given."""
    if as_of is None:
        as_of = latest_day(trips)
    return F.lit(as_of).cast("date")


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip: repeated deliveries of a trip are identical rows.

    A full-row ``distinct`` is a hash aggregation on the row, and because the
    optimizer cannot prune its columns, every branch of a plan that reads the
    deduplicated trips shares one shuffle.
    """
    return trips.distinct()


def with_trip_ts(trips: DataFrame, column: str = "trip_ts") -> DataFrame:
    """Add the parsed trip time (null for missing or malformed text)."""
    return trips.withColumn(column, parse_local_timestamp("start_timestamp"))


def daily_summary(trips: DataFrame) -> DataFrame:
    """Mean duration per day and rider group; nulls are values of their own.

    ``trips`` must already hold each trip once. The average skips null
    durations and is null when all are null.
    """
    return trips.groupBy("start_date", *SUMMARY_KEYS).agg(
        F.avg("duration_sec").alias("avg_duration_sec")
    )


def first_seen_by_day(trips: DataFrame) -> DataFrame:
    """Running first-seen time: per rider and delivery day, the earliest valid
    trip time among the rider's trips delivered on or before that day.

    Returns ``user_id, start_date, first_seen`` for the days on which the rider
    has a trip with a valid time. The window runs over at most one row per
    rider and day.
    """
    day_min = (
        with_trip_ts(trips.select("user_id", "start_date", "start_timestamp"))
        .where(F.col("user_id").isNotNull() & F.col("trip_ts").isNotNull())
        .groupBy("user_id", "start_date")
        .agg(F.min("trip_ts").alias("day_first"))
    )
    upto = (
        Window.partitionBy("user_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return day_min.select(
        "user_id", "start_date", F.min("day_first").over(upto).alias("first_seen")
    )


def first_seen(trips: DataFrame, keep_users_without_time: bool = False) -> DataFrame:
    """Earliest valid trip time per non-null rider: ``user_id, first_seen``.

    With ``keep_users_without_time`` riders whose times are all missing stay,
    with a null ``first_seen``; otherwise they are left out.
    """
    out = (
        with_trip_ts(trips.select("user_id", "start_timestamp"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("trip_ts").alias("first_seen"))
    )
    if not keep_users_without_time:
        out = out.where(F.col("first_seen").isNotNull())
    return out


def first_rides(trips: DataFrame) -> DataFrame:
    """:func:`first_seen` with ``start_station_id`` of the rider's first trip: the smallest known one
    if several trips start at that time, else null."""
    unknown = F.lit((1 << 63) - 1)  # behind all stations
    rides = with_trip_ts(trips.select("user_id", "start_station_id", "start_timestamp")).where("user_id is not null and trip_ts is not null")
    first = rides.groupBy("user_id").agg(F.min(F.struct("trip_ts", F.coalesce("start_station_id", unknown).alias("station"))).alias("first"))
    return first.select("user_id", F.col("first.trip_ts").alias("first_seen"), F.nullif("first.station", unknown).alias("start_station_id"))


def returns_by_day(
    trips: DataFrame,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    age_mode: str = "periods",
) -> DataFrame:
    """``start_date, user_id, horizon`` for every day on which a rider has a
    trip whose age (against the running first-seen time) equals a horizon.

    Trips without a rider or a valid time never qualify.
    """
    hs = _check_horizons(horizons)
    visits = (
        with_trip_ts(trips.select("user_id", "start_date", "start_timestamp"))
        .where(F.col("user_id").isNotNull() & F.col("trip_ts").isNotNull())
        .select("user_id", "start_date", "trip_ts")
        .distinct()
    )
    aged = visits.join(first_seen_by_day(trips), ["user_id", "start_date"]).select(
        "start_date",
        "user_id",
        _age(age_mode, "trip_ts", "first_seen").alias("age"),
    )
    return (
        aged.where(F.col("age").isin(hs))
        .select("start_date", "user_id", F.col("age").cast("int").alias("horizon"))
        .distinct()
    )


def retention_flags(
    summary: DataFrame,
    returns: DataFrame,
    as_of: Column,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Add ``retention_N`` to summary rows from the returns of later days.

    ``retention_N`` is null while day + N is after ``as_of`` (the return could
    still arrive), 1 when the row's rider returns on day + N at age N, else 0.
    """
    hs = _check_horizons(horizons)
    per_cohort_day = returns.select(
        "user_id",
        F.date_sub("start_date", F.col("horizon")).alias("start_date"),
        "horizon",
    )
    flags = per_cohort_day.groupBy("user_id", "start_date").agg(
        *[F.max(F.when(F.col("horizon") == h, 1)).alias(f"_hit_{h}") for h in hs]
    )
    joined = summary.join(flags, ["user_id", "start_date"], "left")
    flag_cols = [
        F.when(F.date_add("start_date", h) > as_of, F.lit(None))
        .otherwise(F.coalesce(F.col(f"_hit_{h}"), F.lit(0)))
        .cast("int")
        .alias(f"retention_{h}")
        for h in hs
    ]
    return joined.select(
        "start_date", *SUMMARY_KEYS, "avg_duration_sec", *flag_cols
    )


def cohort_retention(
    trips: DataFrame,
    as_of: dt.date | str | None = None,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    age_mode: str = "periods",
) -> DataFrame:
    """Daily trip summaries over the whole span with accumulated retention flags.

    Equals what the daily schedule (registry, summary, then the flags of days
    D-1, D-3, D-7) builds up to ``as_of`` (default: the latest delivered day),
    computed as one job. ``age_mode='calendar'`` counts calendar days instead
    of 24-hour periods.
    """
    cutoff = as_of_column(trips, as_of)
    upto = distinct_trips(trips.where(F.col("start_date") <= cutoff))
    summary = daily_summary(upto)
    returns = returns_by_day(upto, horizons, age_mode)
    return retention_flags(summary, returns, cutoff, horizons)


def returning_users(trips: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Riders who ride on a day at exactly one of the horizons after first seen."""
    return returns_by_day(trips, horizons)


def trip_user_age(trips: DataFrame) -> DataFrame:
    """Each trip with its rider's overall first-seen time and age at the trip."""
    trips1 = with_trip_ts(
        distinct_trips(trips).select("trip_id", "user_id", "start_date", "start_timestamp")
    )
    fs = first_seen(trips)
    joined = trips1.join(fs, "user_id", "left")
    return joined.select(
        "trip_id",
        "user_id",
        "start_date",
        "trip_ts",
        "first_seen",
        age_in_days("trip_ts", "first_seen").alias("age_days"),
        age_calendar_days("trip_ts", "first_seen").alias("age_calendar_days"),
    )


def daily_subscriber_totals(trips: DataFrame) -> DataFrame:
    """New riders per first-seen date and the running total up to that date.

    The running sum runs over one row per calendar date, a table whose size
    is the number of days of history, not the number of trips.
    """
    per_day = (
        first_seen(trips)
        .groupBy(F.to_date("first_seen").alias("first_seen_date"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    running = Window.orderBy("first_seen_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.select(
        "first_seen_date", "new_users", F.sum("new_users").over(running).alias("total_users")
    )


def cohort_retention_rates(
    trips: DataFrame,
    as_of: dt.date | str | None = None,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    by_station: bool = False,
) -> DataFrame:
    """Per cohort of riders first seen on the same date: its size, and how many
    (and what share) ride again at age 1, 3 and 7. With ``by_station``, a cohort also shares
    the station of the first trip; returns count from any station.

    Counts are null while a return could still arrive
    (cohort date + N + 1 after ``as_of``).
    """
    hs = _check_horizons(horizons)
    cutoff = as_of_column(trips, as_of)
    upto = trips.where(F.col("start_date") <= cutoff)
    fs = first_rides(upto) if by_station else first_seen(upto)
    station = ["start_station_id"] if by_station else []
    visits = (
        with_trip_ts(upto.select("user_id", "start_timestamp"))
        .where(F.col("user_id").isNotNull() & F.col("trip_ts").isNotNull())
        .select("user_id", "trip_ts")
        .distinct()
    )
    ages = (
        visits.join(fs.select("user_id", "first_seen"), "user_id")
        .select("user_id", age_in_days("trip_ts", "first_seen").alias("age"))
        .where(F.col("age").isin(hs))
        .distinct()
    )
    hits = ages.groupBy("user_id").agg(
        *[F.max(F.when(F.col("age") == h, 1)).alias(f"_hit_{h}") for h in hs]
    )
    cohorts = (
        fs.join(hits, "user_id", "left")
        .groupBy(F.to_date("first_seen").alias("cohort_date"), *station)
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            *[F.count(F.col(f"_hit_{h}")).alias(f"_ret_{h}") for h in hs],
        )
    )
    ripe = {h: F.date_add("cohort_date", h + 1) <= cutoff for h in hs}
    retained = [
        F.when(ripe[h], F.col(f"_ret_{h}")).cast("bigint").alias(f"retained_{h}") for h in hs
    ]
    rates = [
        F.when(ripe[h], F.col(f"_ret_{h}") / F.col("cohort_size"))
        .cast("double")
        .alias(f"rate_{h}")
        for h in hs
    ]
    return cohorts.select("cohort_date", *station, "cohort_size", *retained, *rates)
