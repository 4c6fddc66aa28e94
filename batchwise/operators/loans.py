"""Loan profiling: accepted and rejected loans in one record shape,
aggregated per borrower profile.

Sources keep every measure as text. Parsing never fails the job: values that
are not plain numbers drop out of the averages (or, with ``parse_percent``,
percent-signed values are read as numbers). Group keys are compared as
delivered text, and nulls form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from batchwise.functions.numbers import PLAIN_NUMBER, parse_percent_number, plain_number
from batchwise.functions.text import strip_whitespace

# The common loan record shape both sources are conformed to.
LOAN_RECORD = StructType(
    [
        StructField("loan_amnt", StringType()),
        StructField("term", StringType()),
        StructField("int_rate", StringType()),
        StructField("installment", StringType()),
        StructField("home_ownership", StringType()),
        StructField("annual_inc", StringType()),
        StructField("DTI", DoubleType()),
        StructField("addr_state", StringType()),
        StructField("emp_length", StringType()),
        StructField("title", StringType()),
        StructField("has_collection", IntegerType()),
    ]
)

PROFILE_KEYS = ["term", "home_ownership", "addr_state", "title", "emp_length"]
FULLY_PAID = "Fully Paid"

# Rejected-application columns and the loan record fields they fill.
REJECTION_RENAMES = {
    "amount_requested": "loan_amnt",
    "loan_title": "title",
    "state": "addr_state",
    "employment_length": "emp_length",
}


def conform(df: DataFrame, shape: StructType = LOAN_RECORD, extra: list[str] | None = None) -> DataFrame:
    """Select the record's fields by name, cast to their types.

    A table missing any field is refused with an error naming the fields, as
    a typed record would be. Columns listed in ``extra`` are kept in front.
    """
    missing = [f.name for f in shape.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table lacks loan record fields {missing}; has {df.columns}")
    keep = [F.col(c) for c in (extra or [])]
    return df.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in shape.fields])


def open_loans(loans: DataFrame) -> DataFrame:
    """Loans with a known status other than exactly ``Fully Paid``."""
    return loans.where(F.col("loan_status").isNotNull() & (F.col("loan_status") != FULLY_PAID))


def collection_flag(tot_coll_amt: Column) -> Column:
    """1 when the collection amount is present and not exactly the text ``0``.

    The text comparison is deliberate: ``0.0`` counts as a collection.
    """
    return F.when(tot_coll_amt.isNotNull() & (tot_coll_amt != F.lit("0")), 1).otherwise(0).cast("int")


def debt_to_income(installment: Column, annual_inc: Column) -> Column:
    """Monthly instalment over monthly income; null for zero or non-numeric input."""
    return F.try_divide(plain_number(installment), plain_number(annual_inc) / F.lit(12.0))


def standardize_loans(loans: DataFrame) -> DataFrame:
    """Accepted loans that are not fully paid, in the loan record shape plus ``id``."""
    shaped = open_loans(loans).select(
        "id",
        "loan_amnt",
        "term",
        "int_rate",
        "installment",
        "home_ownership",
        "annual_inc",
        debt_to_income(F.col("installment"), F.col("annual_inc")).alias("DTI"),
        "addr_state",
        "emp_length",
        "title",
        collection_flag(F.col("tot_coll_amt")).alias("has_collection"),
    )
    return conform(shaped, extra=["id"])


def standardize_rejections(rejects: DataFrame) -> DataFrame:
    """Rejected applications in the loan record shape, plus the raw ratio text.

    Fields a rejection lacks are null text; ``has_collection`` is 0; DTI is
    the stated ratio when it is a plain number.
    """
    null_text = F.lit(None).cast("string")
    shaped = rejects.select(
        *[F.col(src).alias(dst) for src, dst in REJECTION_RENAMES.items()],
        null_text.alias("term"),
        null_text.alias("int_rate"),
        null_text.alias("installment"),
        null_text.alias("home_ownership"),
        null_text.alias("annual_inc"),
        plain_number("debt_to_income_ratio").alias("DTI"),
        F.col("debt_to_income_ratio").alias("dti_text"),
        F.lit(0).alias("has_collection"),
    )
    out = conform(shaped, extra=["dti_text"])
    order = [f.name for f in LOAN_RECORD.fields]
    order.insert(order.index("DTI") + 1, "dti_text")
    return out.select(*order)


def all_loan_applications(loans: DataFrame, rejects: DataFrame) -> DataFrame:
    """Standardised accepted loans followed by all rejected applications,
    matched by column name, duplicates kept, with their ``source``."""
    accepted = standardize_loans(loans).withColumn("source", F.lit("accepted"))
    rejected = (
        standardize_rejections(rejects)
        .drop("dti_text")
        .withColumn("id", F.lit(None).cast(LongType()))
        .withColumn("source", F.lit("rejected"))
    )
    cols = ["source", "id"] + [f.name for f in LOAN_RECORD.fields]
    return accepted.select(*cols).unionByName(rejected.select(*cols))


def _profile(records: DataFrame, number) -> DataFrame:
    def avg_of(c: str, parse=number) -> Column:
        return F.avg(parse(F.col(c)))

    return records.groupBy(*PROFILE_KEYS).agg(
        avg_of("loan_amnt").alias("avg_loan_amnt"),
        avg_of("int_rate").alias("avg_int_rate"),
        avg_of("annual_inc").alias("avg_annual_inc"),
        F.avg("DTI").alias("avg_DTI"),
        F.sum("has_collection").cast("bigint").alias("sum_has_collection"),
        avg_of("installment").alias("avg_installment"),
    )


def loan_profile(loans: DataFrame, rejects: DataFrame, parse_percent: bool = False) -> DataFrame:
    """Per borrower profile (term, home ownership, state, title, employment
    length): average amount, rate, income, DTI and instalment, and the number
    of loans with collections.

    By default a value that is not a plain number (``13.5%``) is skipped. With
    ``parse_percent`` a trailing percent sign is dropped instead; a rejected
    debt-to-income ratio given in percent is then divided by 100 so that it
    reads like the accepted ratio.
    """
    accepted = standardize_loans(loans).drop("id")
    rejected = standardize_rejections(rejects)
    if parse_percent:
        rejected = rejected.withColumn(
            "DTI", parse_percent_number("dti_text", percent_scale=0.01)
        )
        number = parse_percent_number
    else:
        number = plain_number
    rejected = rejected.drop("dti_text")
    records = rejected.unionByName(accepted)
    return _profile(records, number)


# Numeric text columns checked by the bad-value report, per source table.
CHECKED_COLUMNS = {
    "loans": ["loan_amnt", "int_rate", "installment", "annual_inc", "tot_coll_amt"],
    "loan_rejects": ["amount_requested", "risk_score", "debt_to_income_ratio"],
}


def bad_numeric_values(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``source_table, column_name, bad_value, rows`` for non-null text that is
    not a plain decimal number after trimming."""
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"))
                    for c in columns
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    bad = cells.where(
        F.col("bad_value").isNotNull() & ~strip_whitespace("bad_value").rlike(PLAIN_NUMBER)
    )
    return bad.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("source_table"), "column_name", "bad_value", "rows"
    )


def loan_bad_values(loans: DataFrame, rejects: DataFrame) -> DataFrame:
    """Numeric loan fields whose text is not a plain number, with row counts."""
    return bad_numeric_values(loans, "loans", CHECKED_COLUMNS["loans"]).unionByName(
        bad_numeric_values(rejects, "loan_rejects", CHECKED_COLUMNS["loan_rejects"])
    )


def approx_loan_amount_quantiles(loans: DataFrame, rejects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of granted and requested amounts per state."""
    amounts = loans.select(
        F.lit("accepted").alias("source"),
        F.col("addr_state").alias("state"),
        plain_number("loan_amnt").alias("amount"),
    ).unionByName(
        rejects.select(
            F.lit("rejected").alias("source"),
            F.col("state"),
            plain_number("amount_requested").alias("amount"),
        )
    )
    qs = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return (
        amounts.where(F.col("state").isNotNull() & F.col("amount").isNotNull())
        .groupBy("source", "state")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(
            "source",
            "state",
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def acceptance_rates(loans: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per state and month: accepted and refused applications, the share accepted, and mean amounts.

    The month is null if the text isn't of its source's form (``Sep-2019``, ``2019-09-30``) or names no date.
    Each source is summed on its own before both meet.
    """
    names = "JanFebMarAprMayJunJulAugSepOctNovDec"
    issued = F.when(
        F.col("issue_d").rlike(rf"^({'|'.join(names[i : i + 3] for i in range(0, 36, 3))})-[0-9]{{4}}\z"),
        F.concat(F.right("issue_d", F.lit(4)), F.lit("-"), F.lpad(((F.instr(F.lit(names), F.left("issue_d", F.lit(3))) + 2) / 3).cast("int").cast("string"), 2, "0"), F.lit("-01")),
    )
    applied = F.when(F.col("application_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("application_date"))

    def summed(df: DataFrame, state: str, day: Column, amount: str, kind: str) -> DataFrame:
        value = plain_number(amount)
        rows = df.select(F.col(state).alias("state"), F.trunc(day.try_cast("date"), "month").alias("month"), value.alias("value"))
        counts = rows.groupBy("state", "month").agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
        own = F.struct("n", "mean")
        return counts.select("state", "month", *[(own if k == kind else F.lit(None)).cast("struct<n:bigint,mean:double>").alias(k) for k in ("accepted", "rejected")])

    both = summed(loans, "addr_state", issued, "loan_amnt", "accepted").unionByName(summed(rejects, "state", applied, "amount_requested", "rejected"))
    met = both.groupBy("state", "month").agg(F.max("accepted").alias("a"), F.max("rejected").alias("r"))
    accepted, rejected = F.coalesce("a.n", F.lit(0)), F.coalesce("r.n", F.lit(0))
    return met.select(
        "state", "month", accepted.alias("accepted"), rejected.alias("rejected"), (accepted / (accepted + rejected)).alias("acceptance_rate"),
        F.col("a.mean").alias("avg_accepted_amnt"), F.col("r.mean").alias("avg_rejected_amnt"),
    )
