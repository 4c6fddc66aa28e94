"""How likely a loan is to lead to a collection.

A logistic regression over the borrower's and the loan's profile (Spark ML). Texts
are hashed into a fixed number of features, so that values never seen in learning, free
texts among them, need no dictionary. A probability of the model is a chance that can be
compared with how often collections happen, as learning fits their mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.functions.numbers import parse_percent_number
from batchwise.functions.text import strip_whitespace
from batchwise.operators.loans import collection_flag, open_loans

TEXTS = ("term", "grade", "emp_length", "home_ownership", "loan_status", "addr_state", "title")
NUMBERS = ("loan_amnt", "int_rate", "installment", "annual_inc")


def profile(loans: DataFrame) -> list[Column]:
    """The features of a loan. A number is taken in steps of its size, and a missing one is a value of its own."""
    text = lambda c: F.coalesce(F.lower(strip_whitespace(c)), F.lit("missing")).alias(c)
    size = lambda x: F.floor(2 * F.log2(1 + F.abs(x))).cast("string")
    return [*map(text, TEXTS), *[F.coalesce(size(parse_percent_number(c)), F.lit("missing")).alias(c) for c in NUMBERS]]


def collection_risk(loans: DataFrame, held_out: Column, features: int = 1 << 12, penalty: float = 0.01) -> DataFrame:
    """``id, has_collection, held_out, risk`` of every loan that isn't fully paid.

    ``held_out`` marks rows that are scored, but never learned from. If the others all have the same outcome, or there are none,
    every risk is the share of collections among them, or a half.
    """
    rows = open_loans(loans).select("id", collection_flag(F.col("tot_coll_amt")).alias("has_collection"), held_out.alias("held_out"), *profile(loans))
    known = rows.where(~F.col("held_out"))
    share = known.agg(F.avg("has_collection")).first()[0]
    result = ["id", "has_collection", "held_out"]
    if share in (None, 0.0, 1.0):
        return rows.select(*result, F.lit(0.5 if share is None else share).alias("risk"))
    hasher = FeatureHasher(inputCols=[*TEXTS, *NUMBERS], outputCol="features", numFeatures=features)
    model = Pipeline(stages=[hasher, LogisticRegression(labelCol="has_collection", regParam=penalty, maxIter=50)]).fit(known)
    return model.transform(rows).select(*result, vector_to_array("probability")[1].alias("risk"))
