"""Numbers stored as text.

Loan sources keep every measure as text. A value counts as a number only when,
after trimming surrounding white space, it is a plain decimal: optional sign,
digits, optional fraction. Everything else (``13.5%``, ``n/a``, ``1,000``) is
skipped rather than failing the job, which ANSI mode would otherwise do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchwise.functions.text import strip_whitespace

# Plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same, optionally followed by a percent sign.
PERCENT_NUMBER = r"^([+-]?[0-9]+(\.[0-9]+)?)%$"


def plain_number(text: Column | str) -> Column:
    """Double for plain decimal text (white space trimmed), else null."""
    t = strip_whitespace(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_percent_number(text: Column | str, percent_scale: float = 1.0) -> Column:
    """Like :func:`plain_number`, but ``'13.5%'`` also reads as 13.5.

    A value that carried the sign is multiplied by ``percent_scale``: 1.0 keeps
    rates in percent, 0.01 turns a percent ratio into a fraction.
    """
    t = strip_whitespace(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double")).when(
        t.rlike(PERCENT_NUMBER),
        F.regexp_extract(t, PERCENT_NUMBER, 1).try_cast("double") * F.lit(percent_scale),
    )
