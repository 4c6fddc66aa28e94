"""Trip-level reports: data quality, late deliveries, stations and sketches.

All of them aggregate with partial (map-side) aggregation first, so a station
or rider that holds a large share of all trips shrinks to one partial row per
task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.functions.text import strip_whitespace
from batchwise.functions.timestamps import parse_local_timestamp
from batchwise.operators.cohort import distinct_trips

# Reasons a trip is set aside by the cohort jobs.
MISSING_USER = "missing_user"
BAD_TIMESTAMP = "bad_timestamp"

# Columns the cohort jobs keep from a raw trip batch, in their configured order.
TRIP_DAY_COLUMNS = [
    "user_id",
    "subscriber_type",
    "duration_sec",
    "start_station_id",
    "zip_code",
    "end_station_id",
    "start_timestamp",
    "start_date",
]


def trip_problems(trips: DataFrame) -> DataFrame:
    """``trip_id, reason, start_date``: one row per problem of each trip.

    A trip without a rider gives ``missing_user``; one whose start time is
    missing or not exactly ``yyyy-MM-dd'T'HH:mm:ss`` (naming a real date-time)
    gives ``bad_timestamp``. Repeated deliveries give their rows once.
    """
    reasons = F.array(
        F.when(F.col("user_id").isNull(), F.lit(MISSING_USER)),
        F.when(parse_local_timestamp("start_timestamp").isNull(), F.lit(BAD_TIMESTAMP)),
    )
    return (
        trips.select("trip_id", "start_date", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("trip_id", "reason", "start_date")
        .distinct()
    )


def usable_trips(trips: DataFrame) -> DataFrame:
    """Trips the cohort jobs can use: a rider and a valid start time."""
    return trips.where(
        F.col("user_id").isNotNull() & parse_local_timestamp("start_timestamp").isNotNull()
    )


def late_trip_report(trips: DataFrame) -> DataFrame:
    """Per delivery day: trips, how many were late (ridden on an earlier day),
    the largest delay in days, and how many have no valid ride time."""
    ride_date = F.to_date(parse_local_timestamp("start_timestamp"))
    delay = F.datediff("start_date", "ride_date")
    return (
        distinct_trips(trips.select("trip_id", "start_date", "start_timestamp"))
        .withColumn("ride_date", ride_date)
        .groupBy("start_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(delay > 0, F.lit(1))).alias("late_trips"),
            F.max(F.when(delay > 0, delay)).cast("int").alias("max_delay_days"),
            F.count(F.when(F.col("ride_date").isNull(), F.lit(1))).alias("invalid_time"),
        )
    )


def station_names(stations: DataFrame) -> DataFrame:
    """Current name per station: the row with the latest ``installed`` date,
    its name trimmed of surrounding white space."""
    return stations.groupBy("station_id").agg(
        strip_whitespace(F.max_by("name", "installed")).alias("name"),
        F.max("installed").alias("installed"),
    )


def station_daily_activity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips, distinct riders and mean duration per start station and day,
    labelled with the station's current name."""
    per_day = (
        distinct_trips(
            trips.select("trip_id", "user_id", "start_station_id", "duration_sec", "start_date")
        )
        .where(F.col("start_station_id").isNotNull())
        .groupBy("start_date", "start_station_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("user_id").alias("riders"),
            F.avg("duration_sec").alias("avg_duration_sec"),
        )
    )
    names = station_names(stations).select(
        F.col("station_id").alias("start_station_id"), "name"
    )
    return per_day.join(names, "start_station_id", "left").select(
        "start_date", "start_station_id", "name", "trips", "riders", "avg_duration_sec"
    )


def approx_daily_distinct_riders(trips: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct riders per day with a mergeable HLL sketch.

    With ``lg_config_k`` = 16 the relative standard error is about 0.4%, and
    small days stay in the sketch's exact coupon mode. ``trips`` is the exact
    number of distinct trips that day.
    """
    return trips.groupBy("start_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("riders"),
        F.count_distinct("trip_id").alias("trips"),
    )


def daily_rider_sketches(trips: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per-day HLL sketches of riders, to be stored and merged over any range
    of days with ``hll_union_agg`` instead of rescanning the history."""
    return trips.groupBy("start_date").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("rider_sketch")
    )


def approx_trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip duration per station.

    ``percentile_approx`` keeps a mergeable summary per station, so the hot
    station is summarised map-side; rank error is at most n / ``accuracy``.
    """
    durations = distinct_trips(
        trips.select("trip_id", "start_station_id", "duration_sec")
    ).where(F.col("start_station_id").isNotNull() & F.col("duration_sec").isNotNull())
    qs = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    return (
        durations.groupBy("start_station_id")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(
            "start_station_id",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def with_end_times(trips: DataFrame, trip_ends: DataFrame) -> DataFrame:
    """Each trip once, with its valid start and end time (``start_ts`` and ``end_ts``) or null.

    Ends are delivered apart from trips, some twice. Ends of unknown trips are left out.
    """
    ends = trip_ends.select("trip_id", parse_local_timestamp("end_timestamp").alias("end_ts")).groupBy("trip_id").agg(F.max("end_ts").alias("end_ts"))
    started = distinct_trips(trips).withColumn("start_ts", parse_local_timestamp("start_timestamp"))
    return started.join(ends, "trip_id", "left")


def station_bike_balance(trips: DataFrame, trip_ends: DataFrame) -> DataFrame:
    """``station_id, hour, departures, arrivals, balance``: bikes that leave and reach each station.

    ``balance`` is the surplus of arrivals since the station's first hour. It is summed in two
    levels: over the days before, of which a station has few, and over the hours of the day.
    A trip without a valid time or station at one end counts at the other only.
    """
    # not date_trunc, which goes through the session's time zone
    full_hour = lambda ts: F.timestamp_add("SECOND", -(60 * F.minute(ts) + F.second(ts)), F.col(ts))
    move = lambda station, ts, out, back: F.struct(F.col(station).alias("station_id"), full_hour(ts).alias("hour"), F.lit(out).alias("out"), F.lit(back).alias("back"))
    ridden = with_end_times(trips.select("trip_id", "start_station_id", "end_station_id", "start_timestamp"), trip_ends)
    moves = ridden.select(F.inline(F.array(move("start_station_id", "start_ts", 1, 0), move("end_station_id", "end_ts", 0, 1))))
    hours = moves.where("station_id is not null and hour is not null").groupBy("station_id", "hour").agg(F.sum("out").alias("departures"), F.sum("back").alias("arrivals"))
    hours = hours.withColumn("day", F.to_date("hour"))
    gain = F.sum(F.col("arrivals") - F.col("departures"))
    earlier = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = hours.groupBy("station_id", "day").agg(gain.alias("gain")).select("station_id", "day", F.coalesce(F.sum("gain").over(earlier), F.lit(0)).alias("before"))
    today = Window.partitionBy("station_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(days, ["station_id", "day"]).select("station_id", "hour", "departures", "arrivals", (F.col("before") + gain.over(today)).alias("balance"))


def trip_duration_quality(trips: DataFrame, trip_ends: DataFrame, tolerance: float = 60.0) -> DataFrame:
    """Per delivery day: trips, those that can't be checked, those that end before they start, those
    whose recorded duration differs from their own times by over ``tolerance`` seconds, and the largest difference."""
    ridden = with_end_times(trips.select("trip_id", "start_date", "duration_sec", "start_timestamp"), trip_ends)
    finite = F.abs("duration_sec") < float("inf")  # NaN is above all numbers
    took = F.timestamp_diff("SECOND", "start_ts", "end_ts")
    checked = ridden.select("start_date", took.alias("took"), F.abs(F.when(finite, F.col("duration_sec") - took)).alias("error"))
    return checked.groupBy("start_date").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("error").isNull()).alias("unchecked"),
        F.count_if(F.col("error").isNotNull() & (F.col("took") < 0)).alias("backwards"),
        F.count_if(F.col("error") > tolerance).alias("mismatched"),
        F.max("error").alias("max_error_sec"),
    )
