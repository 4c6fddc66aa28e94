"""Column expressions shared by several workloads."""

from batchwise.functions.numbers import parse_percent_number, plain_number
from batchwise.functions.text import (
    drop_blank,
    ngrams_of,
    split_records,
    strip_whitespace,
    words_of,
)
from batchwise.functions.timestamps import (
    age_calendar_days,
    age_in_days,
    parse_local_timestamp,
)

__all__ = [
    "age_calendar_days",
    "age_in_days",
    "drop_blank",
    "ngrams_of",
    "parse_local_timestamp",
    "parse_percent_number",
    "plain_number",
    "split_records",
    "strip_whitespace",
    "words_of",
]
