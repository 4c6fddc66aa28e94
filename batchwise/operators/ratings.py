"""Rating and catalog cleanup shared by the similarity and CF workloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.functions.text import strip_whitespace


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, item): the highest non-null one.

    Repeated deliveries and re-ratings collapse into this row; null ratings
    are ignored. Partial aggregation keeps the shuffle to one row per pair and
    map task.
    """
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.max("rating").alias("rating"))
    )


def item_titles_clean(titles: DataFrame) -> DataFrame:
    """One title per item: trimmed of surrounding white space, empty as null,
    the greatest in code-point order when an id is listed more than once."""
    trimmed = strip_whitespace("title")
    return titles.groupBy("item_id").agg(
        F.max(F.when(trimmed != F.lit(""), trimmed)).alias("title")
    )


def user_degrees(ratings: DataFrame) -> DataFrame:
    """``user_id, n_items``: how many items each user rated (clean ratings)."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))


def item_raters(ratings: DataFrame) -> DataFrame:
    """``item_id, n_raters``: how many users rated each item (clean ratings)."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_raters"))
