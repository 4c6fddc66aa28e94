"""Reading one day of raw trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators.trips import TRIP_DAY_COLUMNS
from batchwise.sources.files import read_or_empty
from batchwise.sources.schemas import TRIPS


def read_trip_day(
    spark: SparkSession, trips_path: str, day, fmt: str = "parquet", with_trip_id: bool = False
) -> DataFrame:
    """Every stored trip row of ``day`` (repeats included) with the configured
    trip columns and their declared types.

    The day filter reaches the scan (partition pruning for a table laid out by
    ``start_date``, row-group skipping otherwise). A missing day or table
    gives an empty result; a stored column of the wrong type fails the job.
    ``with_trip_id`` also keeps ``trip_id``, which jobs need to drop repeats.
    """
    return read_trip_days(spark, trips_path, [day], fmt, with_trip_id)


def read_trip_days(spark: SparkSession, trips_path: str, days, fmt: str = "parquet", with_trip_id: bool = False) -> DataFrame:
    """:func:`read_trip_day` for several days, in one scan."""
    ds = [dt.date.fromisoformat(str(d)) for d in days]
    trips = read_or_empty(spark, trips_path, TRIPS, fmt)
    return trips.where(F.col("start_date").isin(ds)).select(*(["trip_id"] if with_trip_id else []), *TRIP_DAY_COLUMNS)
