"""Rating matrix factorisation with alternating least squares (Spark ML).

User and item factor vectors are learnt from the clean ratings; a user's
predicted rating of an item is the dot product of their vectors. ALS solves
the factors block by block across the cluster, so neither side has to fit on
one machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.session import cut_lineage


def dense_ids(df: DataFrame, column: str) -> DataFrame:
    """``column, <column>_no``: the distinct non-null values, numbered from 0
    without gaps (ALS takes 32-bit numbers only)."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    values = cut_lineage(values.select(column, F.spark_partition_id().alias("part")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(column))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per partition
    starts = values.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("start"))
    number = (F.col("start") + place - 1).cast("int").alias(f"{column}_no")
    return cut_lineage(values.join(starts, "part").select(column, number))


def fit_factors(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> ALSModel:
    """Fit ALS on ``user_id_no, item_id_no, rating`` (one rating per user and item)."""
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_id_no",
        itemCol="item_id_no",
        ratingCol="rating",
        coldStartStrategy="drop",
        nonnegative=True,
        seed=seed,
    )
    return als.fit(ratings.select("user_id_no", "item_id_no", "rating"))


def numbered(ratings: DataFrame) -> DataFrame:
    """``ratings`` with the dense numbers of users and items."""
    return ratings.join(dense_ids(ratings, "user_id"), "user_id").join(dense_ids(ratings, "item_id"), "item_id")


def recommend_unrated(ratings: DataFrame, n: int = 10, **als_args) -> DataFrame:
    """``user_id, rank, item_id, predicted_rating``: each user's ``n`` items with the
    highest predictions among those the user has not rated.

    A user who rated k items is asked n + k predictions for, so that n remain.
    Users are grouped by the next power of two of k, which keeps the lists of
    users with few ratings short.
    """
    known = cut_lineage(numbered(ratings))
    model = fit_factors(known, **als_args)
    users = cut_lineage(known.groupBy("user_id_no").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size")))
    lists = []
    for (size,) in users.select("size").distinct().orderBy("size").collect():
        group = users.where(F.col("size") == size).select("user_id_no")
        lists.append(model.recommendForUserSubset(group, n + 2**size))
    if not lists:
        return ratings.sparkSession.createDataFrame([], "user_id bigint, rank int, item_id bigint, predicted_rating double")
    recs = reduce(DataFrame.unionByName, lists).select("user_id_no", F.explode("recommendations").alias("rec"))
    recs = recs.select("user_id_no", "rec.item_id_no", F.col("rec.rating").cast("double").alias("predicted_rating"))
    unrated = recs.join(known.select("user_id_no", "item_id_no"), ["user_id_no", "item_id_no"], "left_anti")
    unrated = unrated.join(known.select("user_id", "user_id_no").distinct(), "user_id_no").join(known.select("item_id", "item_id_no").distinct(), "item_id_no")
    w = Window.partitionBy("user_id").orderBy(F.desc("predicted_rating"), F.asc("item_id"))
    ranked = unrated.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "item_id", "predicted_rating")


def holdout_rmse(ratings: DataFrame, test_fraction: float = 0.2, seed: int = 7, **als_args) -> tuple[float, float]:
    """RMSE of ALS on a random held-out share of ratings, and of the global
    mean as a baseline."""
    train, test = cut_lineage(numbered(ratings)).randomSplit([1 - test_fraction, test_fraction], seed=seed)
    model = fit_factors(train, **als_args)
    pred = model.transform(test.select("user_id_no", "item_id_no", "rating"))
    mean = train.agg(F.avg("rating")).first()[0]
    row = pred.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("als"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("base"),
    ).first()
    return row.als, row.base
