"""Declared schemas of the raw inputs and of the tables the jobs store.

Reading with a declared schema skips inference (an extra pass over JSON and
CSV), keeps an all-null column that JSON would drop, and makes a column of the
wrong type fail the read instead of silently changing the result.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TRIPS = _schema(
    ("trip_id", LongType()),
    ("user_id", LongType()),
    ("subscriber_type", StringType()),
    ("duration_sec", DoubleType()),
    ("start_station_id", LongType()),
    ("end_station_id", LongType()),
    ("zip_code", StringType()),
    ("start_timestamp", StringType()),
    ("start_date", DateType()),
)

TRIP_ENDS = _schema(
    ("trip_id", LongType()),
    ("end_timestamp", StringType()),
)

STATIONS = _schema(
    ("station_id", LongType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("dock_count", LongType()),
    ("installed", DateType()),
)

LOANS = _schema(
    ("id", LongType()),
    ("loan_amnt", StringType()),
    ("term", StringType()),
    ("int_rate", StringType()),
    ("installment", StringType()),
    ("grade", StringType()),
    ("emp_length", StringType()),
    ("home_ownership", StringType()),
    ("annual_inc", StringType()),
    ("issue_d", StringType()),
    ("loan_status", StringType()),
    ("title", StringType()),
    ("addr_state", StringType()),
    ("tot_coll_amt", StringType()),
)

LOAN_REJECTS = _schema(
    ("amount_requested", StringType()),
    ("application_date", StringType()),
    ("loan_title", StringType()),
    ("risk_score", StringType()),
    ("debt_to_income_ratio", StringType()),
    ("zip_code", StringType()),
    ("state", StringType()),
    ("employment_length", StringType()),
    ("policy_code", StringType()),
)

RATINGS = _schema(
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("rating", DoubleType()),
    ("rated_at", TimestampNTZType()),
)

TITLES = _schema(
    ("item_id", LongType()),
    ("title", StringType()),
    ("genres", StringType()),
)

CORPUS = _schema(
    ("doc_id", LongType()),
    ("title", StringType()),
    ("text", StringType()),
    ("fetched_at", TimestampNTZType()),
)

# Stored first-seen registry.
REGISTRY = _schema(("user_id", LongType()), ("first_seen", TimestampNTZType()))

# One day's average trip duration per rider group.
DAILY_SUMMARY = _schema(
    ("start_date", DateType()),
    ("user_id", LongType()),
    ("subscriber_type", StringType()),
    ("start_station_id", LongType()),
    ("end_station_id", LongType()),
    ("zip_code", StringType()),
    ("avg_duration_sec", DoubleType()),
)

RETENTION_FLAGS = _schema(
    *[(f.name, f.dataType) for f in DAILY_SUMMARY.fields],
    ("retention_1", IntegerType()),
    ("retention_3", IntegerType()),
    ("retention_7", IntegerType()),
)

# Continuations of typed texts.
PREFIX_TABLE = _schema(
    ("typed", StringType()),
    ("rank", IntegerType()),
    ("starting_phrase", StringType()),
    ("following_word", StringType()),
    ("count", LongType()),
)

# Text files, one row per line.
SOURCE_LINES = _schema(
    ("feed", StringType()),
    ("file_id", LongType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "trips": TRIPS,
    "trip_ends": TRIP_ENDS,
    "stations": STATIONS,
    "loans": LOANS,
    "loan_rejects": LOAN_REJECTS,
    "ratings": RATINGS,
    "titles": TITLES,
    "corpus": CORPUS,
    "source_lines": SOURCE_LINES,
}
