"""The daily cohort jobs with stored state, and the catch-up that runs them in order.

Layout of a cohort state folder::

    <state>/registry/v=<n>/                 first-seen registry, one version per run
    <state>/summary/start_date=<day>/       daily trip summary
    <state>/retention/horizon=<N>/start_date=<day>/   summary of <day> with its N-day flag
    <state>/finished/<day>                  marker: every write of <day> succeeded

Every write replaces one day's partition (or adds a registry version), so a
job can be rerun for a day without touching other days, and a failed run
leaves the last good state readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from batchwise.functions.timestamps import parse_local_timestamp
from batchwise.operators.cohort import (
    DEFAULT_HORIZONS,
    SUMMARY_KEYS,
    age_in_days,
    daily_summary,
    distinct_trips,
)
from batchwise.sources.files import (
    overwrite_day,
    overwrite_days,
    read_partitioned,
    read_snapshot,
    write_snapshot,
)
from batchwise.sources.schemas import DAILY_SUMMARY, REGISTRY, TRIPS
from batchwise.sources.storage import path_exists, write_marker
from batchwise.sources.trips import read_trip_day, read_trip_days

RETENTION_DAY = StructType([*DAILY_SUMMARY.fields, StructField("horizon", IntegerType()), StructField("retention", IntegerType())])


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _trips_of_days(
    spark: SparkSession, trips_path: str, days: Sequence[dt.date], with_trip_id: bool = False
) -> DataFrame:
    return read_trip_days(spark, trips_path, days, with_trip_id=with_trip_id)


def merge_registry(registry: DataFrame, trips: DataFrame) -> DataFrame:
    """Registry after seeing ``trips``: the earliest valid time per rider.

    Riders without any valid time keep a null ``first_seen``. Merging the same
    trips again changes nothing, and merge order does not matter.
    """
    seen = trips.where(F.col("user_id").isNotNull()).select(
        "user_id", parse_local_timestamp("start_timestamp").alias("first_seen")
    )
    return (
        registry.select("user_id", "first_seen")
        .unionByName(seen)
        .groupBy("user_id")
        .agg(F.min("first_seen").alias("first_seen"))
    )


def update_user_registry(spark: SparkSession, trips_path: str, registry_root: str, days) -> str:
    """Merge the riders of ``days`` (one day or several) into the stored
    registry and store the result as its new version; returns its path."""
    ds = [_day(d) for d in (days if isinstance(days, (list, tuple)) else [days])]
    old = read_snapshot(spark, registry_root, REGISTRY)
    new = merge_registry(old, _trips_of_days(spark, trips_path, ds))
    return write_snapshot(new, registry_root)


def read_registry(spark: SparkSession, registry_root: str) -> DataFrame:
    return read_snapshot(spark, registry_root, REGISTRY)


def daily_trip_summary(spark: SparkSession, trips_path: str, summary_root: str, days) -> None:
    """Write the trip summary of each of ``days`` as that day's partition.

    Only the days' trips are read; a day without trips gets an empty partition.
    """
    ds = [_day(d) for d in (days if isinstance(days, (list, tuple)) else [days])]
    trips = _trips_of_days(spark, trips_path, ds, with_trip_id=True)
    summary = daily_summary(distinct_trips(trips))
    if len(ds) == 1:
        overwrite_day(summary, summary_root, ds[0])
    else:
        overwrite_days(summary, summary_root, ds)


def read_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    return read_partitioned(spark, summary_root, DAILY_SUMMARY)


def retention_for_day(
    spark: SparkSession,
    trips_path: str,
    registry_root: str,
    summary_root: str,
    retention_root: str,
    day,
    horizon: int,
) -> None:
    """Flag the summary rows of day D - N whose rider rides on day D at age N.

    Reads day D's trips, the registry (first-seen times up to D) and day
    D - N's summary; replaces day D - N's partition of the horizon-N result.
    """
    d = _day(day)
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    cohort_day = d - dt.timedelta(days=horizon)
    registry = read_registry(spark, registry_root).where(F.col("first_seen").isNotNull())
    trips = read_trip_day(spark, trips_path, d)
    returners = (
        trips.where(F.col("user_id").isNotNull())
        .select("user_id", parse_local_timestamp("start_timestamp").alias("trip_ts"))
        .where(F.col("trip_ts").isNotNull())
        .join(registry, "user_id")
        .where(age_in_days("trip_ts", "first_seen") == F.lit(horizon))
        .select("user_id")
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    summary = read_summary(spark, summary_root).where(F.col("start_date") == F.lit(cohort_day))
    flagged = summary.join(returners, "user_id", "left").select(
        "start_date",
        *SUMMARY_KEYS,
        "avg_duration_sec",
        F.lit(horizon).cast("int").alias("horizon"),
        F.coalesce("_hit", F.lit(0)).cast("int").alias("retention"),
    )
    overwrite_day(flagged.drop("horizon"), f"{retention_root.rstrip('/')}/horizon={horizon}", cohort_day)


def retention_flags_for_day(
    spark: SparkSession,
    trips_path: str,
    registry_root: str,
    summary_root: str,
    retention_root: str,
    day,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> None:
    """:func:`retention_for_day` for several horizons in one job.

    The day's trips are aged against the registry once; the flags of the
    days D - N are written together, each replacing only its own
    ``horizon=N/start_date=D-N`` partition.
    """
    d = _day(day)
    hs = sorted({int(h) for h in horizons})
    registry = read_registry(spark, registry_root).where(F.col("first_seen").isNotNull())
    ages = (
        read_trip_day(spark, trips_path, d)
        .where(F.col("user_id").isNotNull())
        .select("user_id", parse_local_timestamp("start_timestamp").alias("trip_ts"))
        .where(F.col("trip_ts").isNotNull())
        .join(registry, "user_id")
        .select("user_id", age_in_days("trip_ts", "first_seen").cast("int").alias("horizon"))
        .where(F.col("horizon").isin(hs))
        .distinct()
        .select("user_id", "horizon", F.date_sub(F.lit(d), F.col("horizon")).alias("start_date"), F.lit(1).alias("_hit"))
    )
    cohort_days = [d - dt.timedelta(days=h) for h in hs]
    summary = read_summary(spark, summary_root).where(F.col("start_date").isin(cohort_days))
    per_horizon = summary.withColumn(
        "horizon", F.datediff(F.lit(d), F.col("start_date")).cast("int")
    )
    flagged = per_horizon.join(ages, ["user_id", "start_date", "horizon"], "left").select(
        *DAILY_SUMMARY.fieldNames(),
        "horizon",
        F.coalesce("_hit", F.lit(0)).cast("int").alias("retention"),
    )
    (
        flagged.repartition("horizon", "start_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("horizon", "start_date")
        .parquet(retention_root)
    )


def read_retention(spark: SparkSession, retention_root: str) -> DataFrame:
    """All stored horizon results: summary columns, ``horizon`` and ``retention``."""
    return read_partitioned(spark, retention_root, RETENTION_DAY)


def retention_table(
    spark: SparkSession, summary_root: str, retention_root: str, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Stored summaries with one ``retention_N`` column per horizon (null
    where that horizon's flag has not been written yet)."""
    keys = ["start_date", *SUMMARY_KEYS]
    flags = read_retention(spark, retention_root).select(*keys, "horizon", "retention")
    summary = read_summary(spark, summary_root).select(
        *keys, "avg_duration_sec", F.lit(None).cast("int").alias("horizon"), F.lit(None).cast("int").alias("retention")
    )
    # Grouping treats nulls in the keys as values of their own, which a plain
    # equi-join would not; flag rows only exist for stored summary rows.
    rows = summary.unionByName(flags.withColumn("avg_duration_sec", F.lit(None).cast("double")))
    return (
        rows.groupBy(*keys)
        .agg(
            F.max(F.when(F.col("horizon").isNull(), F.lit(1))).alias("_summary"),
            F.max("avg_duration_sec").alias("avg_duration_sec"),
            *[F.max(F.when(F.col("horizon") == h, F.col("retention"))).cast("int").alias(f"retention_{h}") for h in horizons],
        )
        .where(F.col("_summary").isNotNull())
        .drop("_summary")
    )


def trip_days(spark: SparkSession, trips_path: str) -> list[dt.date]:
    """Delivery days present in the trips table (one row per day to the driver)."""
    t = spark.read.schema(TRIPS).parquet(trips_path)
    return sorted(r[0] for r in t.select("start_date").distinct().collect())


def _finished_marker(state_root: str, d: dt.date) -> str:
    return f"{state_root.rstrip('/')}/finished/{d.isoformat()}"


def first_unfinished_day(spark: SparkSession, state_root: str, days: Iterable[dt.date]) -> dt.date | None:
    for d in sorted(days):
        if not path_exists(spark, _finished_marker(state_root, d)):
            return d
    return None


def run_cohort_day(spark: SparkSession, trips_path: str, state_root: str, day, horizons=DEFAULT_HORIZONS) -> None:
    """All writes of one scheduled day, then its finished marker."""
    d = _day(day)
    root = state_root.rstrip("/")
    update_user_registry(spark, trips_path, f"{root}/registry", d)
    daily_trip_summary(spark, trips_path, f"{root}/summary", d)
    retention_flags_for_day(
        spark, trips_path, f"{root}/registry", f"{root}/summary", f"{root}/retention", d, horizons
    )
    write_marker(spark, _finished_marker(root, d), d.isoformat())


def backfill_cohort_state(
    spark: SparkSession, trips_path: str, state_root: str, until, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> None:
    """Build the stored state of every day before ``until`` in one bulk job.

    Writes what running the daily schedule over those days would have
    written (registry, summaries, horizon flags whose day is before
    ``until``) and marks the days finished, so the schedule can take over
    from ``until``. This replaces hundreds of small daily jobs when a state
    folder is started on a long history.
    """
    from batchwise.operators.cohort import returns_by_day

    end = _day(until)
    root = state_root.rstrip("/")
    delivered = [d for d in trip_days(spark, trips_path) if d < end]
    if not delivered:
        return
    # days without deliveries are finished too, or the schedule would restart at them
    days = [delivered[0] + dt.timedelta(days=i) for i in range((end - delivered[0]).days)]
    all_trips = spark.read.schema(TRIPS).parquet(trips_path).where(F.col("start_date") < F.lit(end))
    write_snapshot(merge_registry(read_snapshot(spark, f"{root}/registry", REGISTRY), all_trips), f"{root}/registry")
    upto = distinct_trips(all_trips)
    overwrite_days(daily_summary(upto), f"{root}/summary", days)
    summary = read_summary(spark, f"{root}/summary").where(F.col("start_date") < F.lit(end))
    returns = returns_by_day(upto, horizons)
    for h in horizons:
        hits = returns.where(F.col("horizon") == h).select(
            "user_id", F.date_sub("start_date", h).alias("start_date"), F.lit(1).alias("_hit")
        )
        flagged = (
            summary.where(F.date_add("start_date", h) < F.lit(end))
            .join(hits, ["user_id", "start_date"], "left")
            .select(*DAILY_SUMMARY.fieldNames(), F.coalesce("_hit", F.lit(0)).cast("int").alias("retention"))
        )
        flag_days = [d for d in days if d + dt.timedelta(days=h) < end]
        if flag_days:
            overwrite_days(flagged, f"{root}/retention/horizon={h}", flag_days)
    for d in days:
        write_marker(spark, _finished_marker(root, d), d.isoformat())


def cohort_daily_catchup(
    spark: SparkSession,
    trips_path: str,
    state_root: str,
    as_of,
    first_day=None,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the daily schedule from the first unfinished day through ``as_of``.

    ``first_day`` bounds the schedule from below (default: the first delivery
    day). Days are processed in order; each is marked finished only after
    all of its writes succeeded, so a restart resumes at the first day not
    finished. ``stop_after`` processes at most that many days (to pause a
    long catch-up). Returns the stored retention table.
    """
    end = _day(as_of)
    days = [d for d in trip_days(spark, trips_path) if d <= end]
    if first_day is not None:
        days = [d for d in days if d >= _day(first_day)]
    if days:
        days = [days[0] + dt.timedelta(days=i) for i in range((end - days[0]).days + 1)]
    start = first_unfinished_day(spark, state_root, days)
    todo = [d for d in days if start is not None and d >= start]
    if stop_after is not None:
        todo = todo[:stop_after]
    for d in todo:
        run_cohort_day(spark, trips_path, state_root, d, horizons)
    root = state_root.rstrip("/")
    return retention_table(spark, f"{root}/summary", f"{root}/retention", horizons)
