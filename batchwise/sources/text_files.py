"""Delimited text files: lines with their place, and the fields of a line.

Parsers take lines as ``feed, file_id, line_no, line``, whether they come from a
table or, through :func:`text_lines`, from files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.text import strip_whitespace

# A field in double quotes, in which "" stands for one quote.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A field and the comma before it.
CSV_FIELD = rf",({QUOTED}(?=,|\z)|[^,]*+)"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def text_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The lines of the text files at ``path``; large files are read in parallel.

    ``file_id`` is the file's path. ``line_no`` orders the lines of a file: it holds
    the offset of the part that was read together and a number that grows within it.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("row"))
    return spark.read.text(path).select(
        F.lit(feed).alias("feed"), F.col("_metadata.file_path").alias("file_id"), place.alias("line_no"), F.col("value").alias("line")
    )


def whole_number(text: Column) -> Column:
    """Bigint for an optional sign and digits (white space trimmed), else null."""
    t = strip_whitespace(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def csv_fields(line: Column) -> Column:
    """The fields of a comma-separated line, without the quotes around them. A
    quote that doesn't enclose a whole field is a plain character."""
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.when(f.rlike(rf"\A{QUOTED}\z"), inner(f)).otherwise(f))
