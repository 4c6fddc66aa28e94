"""Loan profiling queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators import loans as loan_ops
from batchwise.session import new_work_dir
from batchwise.sources.files import write_json_new
from batchwise.sources.tables import read_table

PROFILE_SCHEMA = (
    "term string, home_ownership string, addr_state string, title string, emp_length string, "
    "avg_loan_amnt double, avg_int_rate double, avg_annual_inc double, avg_DTI double, "
    "sum_has_collection bigint, avg_installment double"
)
BAD_VALUES_SCHEMA = "source_table string, column_name string, bad_value string, rows bigint"


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "loans", complete=True), read_table(spark, root, "loan_rejects", complete=True)


def standardize_loans(spark: SparkSession, root: str) -> DataFrame:
    return loan_ops.standardize_loans(read_table(spark, root, "loans", complete=True))


def standardize_rejections(spark: SparkSession, root: str) -> DataFrame:
    return loan_ops.standardize_rejections(read_table(spark, root, "loan_rejects", complete=True))


def all_loan_applications(spark: SparkSession, root: str) -> DataFrame:
    return loan_ops.all_loan_applications(*_inputs(spark, root))


def loan_profile_parse_percent(spark: SparkSession, root: str) -> DataFrame:
    return loan_ops.loan_profile(*_inputs(spark, root), parse_percent=True)


def approx_loan_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return loan_ops.approx_loan_amount_quantiles(*_inputs(spark, root))


def loan_analysis(spark: SparkSession, root: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """Profile accepted and rejected loans and write the profile as JSON to a
    new location (the write fails if it exists); return what was written."""
    out = out or new_work_dir(spark, "loan-profile")
    write_json_new(loan_ops.loan_profile(*_inputs(spark, root)), out, files)
    return spark.read.schema(PROFILE_SCHEMA).json(out)


def loan_bad_values(spark: SparkSession, root: str, profile_out: str | None = None) -> DataFrame:
    """Report non-numeric text in numeric loan fields, written next to the
    profile output (``<profile_out>_bad_values``); return the stored report."""
    base = profile_out or new_work_dir(spark, "loan-profile")
    out = f"{base.rstrip('/')}_bad_values"
    write_json_new(loan_ops.loan_bad_values(*_inputs(spark, root)), out, files=None)
    return spark.read.schema(BAD_VALUES_SCHEMA).json(out)



def loan_acceptance_rates(spark: SparkSession, root: str) -> DataFrame:
    return loan_ops.acceptance_rates(*_inputs(spark, root))


def loan_collection_risk(spark: SparkSession, root: str) -> DataFrame:
    """Score every loan that isn't fully paid; a fifth of them, by id, is never learned from."""
    from batchwise.operators.loan_risk import collection_risk

    return collection_risk(read_table(spark, root, "loans", complete=True), F.col("id") % 5 == 0)
