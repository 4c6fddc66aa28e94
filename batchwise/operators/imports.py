"""Raw lines of rating, catalog and loan files as typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.functions.numbers import plain_number
from batchwise.functions.text import drop_blank, strip_whitespace
from batchwise.sources.text_files import csv_fields, whole_number

LOAN_COLUMNS = [
    "loan_amnt", "term", "int_rate", "installment", "home_ownership", "annual_inc",
    "DTI", "addr_state", "emp_length", "title", "loan_status", "tot_coll_amt",
]
# For each feed, the header that fills each column.
LOAN_HEADERS = {
    "loans": {c: c for c in LOAN_COLUMNS if c != "DTI"},
    "loan_rejects": {
        "loan_amnt": "Amount Requested",
        "title": "Loan Title",
        "DTI": "Debt-To-Income Ratio",
        "addr_state": "State",
        "emp_length": "Employment Length",
    },
}


def parse_ratings(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, line, user_id, item_id, rating`` of every line that isn't
    blank. Fields are separated by tabs if the line holds one, else by commas. In an
    unreadable line at least one of the three values is null."""
    fields = F.when(F.contains("line", F.lit("\t")), F.split("line", "\t")).otherwise(F.split("line", ","))
    return lines.where((F.col("feed") == "ratings") & drop_blank("line").isNotNull()).select(
        "file_id",
        "line_no",
        "line",
        whole_number(F.get(fields, F.lit(0))).alias("user_id"),
        whole_number(F.get(fields, F.lit(1))).alias("item_id"),
        plain_number(F.get(fields, F.lit(2))).alias("rating"),
    )


def parse_titles(lines: DataFrame) -> DataFrame:
    """``item_id, title``: one row per item, with the greatest of its titles. Fields are
    separated by ``::`` if the line holds it, else by ``|``. Lines without an id or a
    title are skipped; bytes that aren't UTF-8 are replaced."""
    line = F.make_valid_utf8("line")
    fields = F.when(F.contains(line, F.lit("::")), F.split(line, "::")).otherwise(F.split(line, "[|]"))
    found = lines.where(F.col("feed") == "titles").select(
        whole_number(F.get(fields, F.lit(0))).alias("item_id"), strip_whitespace(F.get(fields, F.lit(1))).alias("title")
    )
    return found.where("item_id is not null and title != ''").groupBy("item_id").agg(F.max("title").alias("title"))


def loan_file_headers(lines: DataFrame) -> DataFrame:
    """``feed, file_id, first_line, header, missing`` of every loan file: the names in
    its first line, and the needed ones that it lacks."""
    headers = lines.where(F.col("feed").isin(*LOAN_HEADERS)).groupBy("feed", "file_id")
    headers = headers.agg(F.min(F.struct("line_no", "line")).alias("first")).select(
        "feed", "file_id", F.col("first.line_no").alias("first_line"), csv_fields(F.col("first.line")).alias("header")
    )
    needed = {feed: F.array(*map(F.lit, names.values())) for feed, names in LOAN_HEADERS.items()}
    return headers.withColumn("missing", F.array_except(F.when(F.col("feed") == "loans", needed["loans"]).otherwise(needed["loan_rejects"]), "header"))


def parse_loans(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``source`` and the loan columns as text, one row for each line below the header
    that isn't blank. Empty and absent fields are null. Files that lack a needed
    column (see :func:`loan_file_headers`) give no rows."""
    usable = headers.where(F.size("missing") == 0).select("feed", "file_id", "first_line", "header")
    rows = lines.join(usable, ["feed", "file_id"]).where((F.col("line_no") > F.col("first_line")) & drop_blank("line").isNotNull())
    rows = rows.select("feed", "header", csv_fields(F.col("line")).alias("fields"))

    def column(name: str) -> Column:
        if name == "source":
            return F.when(F.col("feed") == "loans", "accepted").otherwise("rejected").alias(name)
        value = F.lit(None).cast("string")
        for feed, names in LOAN_HEADERS.items():
            if name in names:
                at = F.array_position("header", names[name]).cast("int") - 1
                value = F.when(F.col("feed") == feed, F.nullif(F.get("fields", at), F.lit(""))).otherwise(value)
        return value.alias(name)

    return rows.select(*map(column, ["source", *LOAN_COLUMNS]))
