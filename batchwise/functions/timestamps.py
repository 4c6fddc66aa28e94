"""Trip time parsing and rider age.

Trip start times arrive as text. Only the exact form ``yyyy-MM-dd'T'HH:mm:ss``
naming a real local date-time counts; anything else (a space instead of ``T``,
fractional seconds, 24:00:00, February 30th) is treated as missing. Times stay
``timestamp_ntz`` so that neither the session time zone nor daylight saving
shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid trip start time: yyyy-MM-dd'T'HH:mm:ss, nothing more,
# not even a line break, which ``$`` would allow.
LOCAL_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def parse_local_timestamp(text: Column | str) -> Column:
    """``timestamp_ntz`` for text of the exact trip-time form, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(LOCAL_TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def age_in_days(trip_ts: Column | str, first_seen: Column | str) -> Column:
    """Whole 24-hour periods from ``first_seen`` to ``trip_ts`` (bigint)."""
    seconds = F.timestamp_diff("SECOND", first_seen, trip_ts)
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")


def age_calendar_days(trip_ts: Column | str, first_seen: Column | str) -> Column:
    """Calendar days from the date of ``first_seen`` to the date of ``trip_ts``."""
    return F.datediff(F.to_date(trip_ts), F.to_date(first_seen))
