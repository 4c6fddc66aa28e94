"""Collection risks learned from loans."""

import os

import pytest
from pyspark.sql import functions as F

from batchwise.operators.loan_risk import collection_risk
from batchwise.sources.tables import read_table

HELD_OUT = "id % 5 = 0"


def risks(loans):
    return {r.id: r.risk for r in collection_risk(loans, F.expr(HELD_OUT)).collect()}


def test_risks_are_as_good_as_the_mean_and_ignore_held_out_outcomes(spark, data_dir):
    loans = read_table(spark, os.path.join(data_dir, "sf0.01"), "loans")
    rows = collection_risk(loans, F.expr(HELD_OUT)).collect()
    learned, held = ([r for r in rows if r.held_out is h] for h in (False, True))
    mean = sum(r.has_collection for r in learned) / len(learned)
    error = lambda guess: sum((guess(r) - r.has_collection) ** 2 for r in held) / len(held)
    assert len(held) > 400 and error(lambda r: r.risk) <= error(lambda r: mean) + 0.01
    assert sum(r.risk for r in learned) / len(learned) == pytest.approx(mean, abs=0.001)
    changed = loans.withColumn("tot_coll_amt", F.when(F.expr(HELD_OUT), F.lit("77")).otherwise(F.col("tot_coll_amt")))
    assert risks(changed) == pytest.approx({r.id: r.risk for r in rows}, abs=1e-9)


def test_a_risky_profile_is_told_apart(spark, data_dir):
    # made-up outcomes that follow the grade
    loans = read_table(spark, os.path.join(data_dir, "sf0.001"), "loans")
    made = loans.withColumn("tot_coll_amt", F.when(F.col("grade") == "A", "0").otherwise("10"))
    low, high = (made.where(c).select("id") for c in ("grade = 'A'", "grade != 'A'"))
    found = collection_risk(made, F.expr(HELD_OUT)).where("held_out")
    mean = lambda ids: found.join(ids, "id").agg(F.avg("risk")).first()[0]
    assert mean(low) < 0.3 < 0.8 < mean(high)


def test_missing_values_and_one_outcome(spark, data_dir):
    loans = read_table(spark, os.path.join(data_dir, "sf0.001"), "loans")
    blank = loans.select([F.when(F.col("id") % 2 == 0, F.col(c)).alias(c) if c not in ("id", "loan_status") else F.col(c) for c in loans.columns])
    assert all(0 <= r <= 1 for r in risks(blank).values())
    assert set(risks(loans.withColumn("tot_coll_amt", F.lit("0"))).values()) == {0.0}
    assert set(risks(loans.where(HELD_OUT)).values()) == {0.5}
