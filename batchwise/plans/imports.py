"""Load source files, kept as lines in the table ``source_lines``, into typed tables.

To load files themselves, pass the lines that ``sources.text_files.text_lines``
reads to the operators in ``operators.imports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators import imports
from batchwise.session import new_work_dir
from batchwise.sources.tables import read_table


def import_rating_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``user_id, item_id, rating`` of every readable line. The others are written to
    ``unreadable_lines`` under ``out`` (a new folder by default) with their place."""
    out = out or new_work_dir(spark, "rating-import")
    parsed = imports.parse_ratings(read_table(spark, root, "source_lines"))
    readable = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    parsed.where(~readable).select("file_id", "line_no", "line").write.parquet(f"{out}/unreadable_lines")
    return parsed.where(readable).select("user_id", "item_id", "rating")


def import_title_files(spark: SparkSession, root: str) -> DataFrame:
    """``item_id, title``: one title for each item of the catalog files."""
    return imports.parse_titles(read_table(spark, root, "source_lines"))


def import_loan_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted and rejected loans as raw text columns, stored in ``loan_records`` under
    ``out`` (a new folder by default). Files that lack a needed column are listed in
    ``refused_files`` with the columns they lack."""
    out = out or new_work_dir(spark, "loan-import")
    lines = read_table(spark, root, "source_lines")
    imports.loan_file_headers(lines).write.parquet(f"{out}/headers")
    headers = spark.read.parquet(f"{out}/headers")
    headers.where(F.size("missing") > 0).select("feed", "file_id", "missing").write.parquet(f"{out}/refused_files")
    imports.parse_loans(lines, headers).write.parquet(f"{out}/loan_records")
    return spark.read.parquet(f"{out}/loan_records")
