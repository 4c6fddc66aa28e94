"""Item-to-item similarity over co-rated items.

Each user's ratings are paired with each other (item1 < item2), and per pair
the sums of squared and cross ratings over the common raters give the cosine
score and the co-rating count ("strength"). :func:`pair_moments` makes these
sums without shuffling the pairs.

Scale notes on :func:`co_rated_pairs`, which lists every pair of every user. Pairing is quadratic in a user's number of ratings, so a very
active user would otherwise put all of their pairs into one task. Users with
more than ``chunk`` ratings are split: one side of the self-join is spread
over ``ceil(n / chunk)`` salt buckets by item, the other side is replicated
to each bucket, so every task pairs at most ``chunk`` items with the user's
basket. Light users (the vast majority) keep a single bucket and are not
replicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.operators.pair_sums import SUMS, pair_moments
from batchwise.operators.ratings import item_titles_clean, user_degrees
from batchwise.session import fanout_partitions

DEFAULT_CHUNK = 1024
# Scores are sums of floating-point products whose order varies between runs,
# so equal scores can differ in their last bits. Rankings compare scores
# rounded to this many decimals, which makes ties (and their tie-breaks)
# deterministic; the reported score is not rounded.
RANK_DECIMALS = 10


def score_order(column: str = "score") -> Column:
    """Descending order on a score, stable under summation order."""
    return F.desc(F.round(F.col(column), RANK_DECIMALS))


def co_rated_pairs(ratings: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``user_id, item1, item2, rating1, rating2`` for every pair of distinct
    items (item1 < item2) that one user rated. ``ratings`` holds one row per
    (user, item), as from :func:`clean_ratings`."""
    if chunk < 1:
        raise ValueError("chunk must be positive")
    salted = ratings.join(user_degrees(ratings), "user_id").withColumn(
        "_buckets", F.greatest(F.lit(1), F.ceil(F.col("n_items") / F.lit(chunk))).cast("int")
    )
    left = salted.select(
        "user_id",
        F.pmod(F.xxhash64("item_id"), F.col("_buckets")).cast("int").alias("_salt"),
        F.col("item_id").alias("item1"),
        F.col("rating").alias("rating1"),
    )
    right = salted.select(
        "user_id",
        F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"),
        F.col("item_id").alias("item2"),
        F.col("rating").alias("rating2"),
    )
    n = fanout_partitions(ratings.sparkSession)
    left = left.repartition(n, "user_id", "_salt")
    right = right.repartition(n, "user_id", "_salt")
    return left.join(right, ["user_id", "_salt"]).where(F.col("item1") < F.col("item2")).select(
        "user_id", "item1", "item2", "rating1", "rating2"
    )


def cosine_score(sum_xx: Column, sum_yy: Column, sum_xy: Column) -> Column:
    """sum(xy) / (sqrt(sum(xx)) * sqrt(sum(yy))); 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(sum_xy, F.sqrt(sum_xx) * F.sqrt(sum_yy)), F.lit(0.0))


def norm_sum_score(sum_xx: Column, sum_yy: Column, sum_xy: Column) -> Column:
    """sum(xy) / (sqrt(sum(xx)) + sqrt(sum(yy))); null when the denominator is 0."""
    return F.try_divide(sum_xy, F.sqrt(sum_xx) + F.sqrt(sum_yy))


def item_similarity(ratings: DataFrame, measure: str = "cosine") -> DataFrame:
    """``item1, item2, score, strength`` for every co-rated pair (item1 < item2).

    ``measure`` is ``cosine`` (the default) or ``norm_sum``, the score that
    divides by the sum of the two rating norms.
    """
    score = {"cosine": cosine_score, "norm_sum": norm_sum_score}.get(measure)
    if score is None:
        raise ValueError(f"unknown similarity measure {measure!r}")
    m = pair_moments(ratings)
    return m.select(
        "item1",
        "item2",
        score(F.col("sum_xx"), F.col("sum_yy"), F.col("sum_xy")).alias("score"),
        F.col("n").alias("strength"),
    )


def most_rated_item(ratings: DataFrame) -> Column:
    """The item with the most raters (smallest id on ties), as a scalar subquery."""
    return (
        ratings.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("item_id"))
        .limit(1)
        .select("item_id")
        .scalar()
    )


def similarities_to(ratings: DataFrame, target) -> DataFrame:
    """``item_id, score, strength`` of every item co-rated with ``target``.

    Only the target's raters are paired, not the whole catalog: their ratings
    of the target are joined to their other ratings.
    """
    t = target if isinstance(target, Column) else F.lit(target)
    of_target = ratings.where(F.col("item_id") == t).select("user_id", F.col("rating").alias("x"))
    others = ratings.where(F.col("item_id") != t).select("user_id", "item_id", F.col("rating").alias("y"))
    m = of_target.join(others, "user_id").groupBy("item_id").agg(
        F.sum(F.col("x") * F.col("x")).alias("sum_xx"),
        F.sum(F.col("y") * F.col("y")).alias("sum_yy"),
        F.sum(F.col("x") * F.col("y")).alias("sum_xy"),
        F.count(F.lit(1)).alias("strength"),
    )
    return m.select(
        "item_id", cosine_score(F.col("sum_xx"), F.col("sum_yy"), F.col("sum_xy")).alias("score"), "strength"
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with ``rank`` 1..n (a global top-k: each
    task keeps its best ``n`` before the single final merge)."""
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def similar_items(
    ratings: DataFrame,
    titles: DataFrame,
    target=None,
    min_score: float = 0.97,
    min_strength: int = 50,
    n: int = 10,
) -> DataFrame:
    """The ``n`` items most similar to ``target`` with title, score and strength.

    Candidates need ``score > min_score`` and ``strength > min_strength``.
    The default target is the item with the most raters.
    """
    t = most_rated_item(ratings) if target is None else target
    cand = similarities_to(ratings, t).where(
        (F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))
    )
    top = _ranked_top(cand, [score_order(), F.desc("strength"), F.asc("item_id")], n)
    return top.join(item_titles_clean(titles), "item_id", "left").select(
        F.col("rank").cast("int"), "item_id", "title", "score", "strength"
    )


def top_similar_pairs(similarities: DataFrame, n: int = 100, min_strength: int = 0) -> DataFrame:
    """The ``n`` most similar pairs of the catalog with ``strength > min_strength``."""
    cand = similarities.where(F.col("strength") > F.lit(min_strength))
    top = _ranked_top(
        cand, [score_order(), F.desc("strength"), F.asc("item1"), F.asc("item2")], n
    )
    return top.select(F.col("rank").cast("int"), "item1", "item2", "score", "strength")


def both_directions(similarities: DataFrame) -> DataFrame:
    """Each stored pair as two rows ``item_id, similar_item_id, score, strength``."""
    ways = [F.struct(F.col(a).alias("item_id"), F.col(b).alias("similar_item_id"), "score", "strength") for a, b in (("item1", "item2"), ("item2", "item1"))]
    return similarities.select(F.inline(F.array(*ways)))  # not a union, which would make the similarities twice


def similar_items_per_item(
    similarities: DataFrame, titles: DataFrame, n: int = 10, min_strength: int = 1
) -> DataFrame:
    """For every item, its ``n`` most similar items with ``strength > min_strength``.

    A per-item top-k: Spark limits each item's candidates within every task
    before the shuffle by item, so a popular item ships at most ``n`` rows per
    task.
    """
    from pyspark.sql import Window

    cand = both_directions(similarities).where(F.col("strength") > F.lit(min_strength))
    w = Window.partitionBy("item_id").orderBy(score_order(), F.desc("strength"), F.asc("similar_item_id"))
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    names = item_titles_clean(titles).select(F.col("item_id").alias("similar_item_id"), "title")
    return ranked.join(names, "similar_item_id", "left").select(
        "item_id", F.col("rank").cast("int"), "similar_item_id", "title", "score", "strength"
    )


def similar_items_by_title(
    similarities: DataFrame, titles: DataFrame, typed: str = "the", min_score: float = 0.97, min_strength: int = 50, n: int = 10
) -> DataFrame:
    """For every item whose title begins with ``typed`` in any case, its ``n`` most
    similar items with ``score > min_score`` and ``strength > min_strength``.

    Only pairs of matching items reach the ranking.
    """
    from pyspark.sql import Window

    names = item_titles_clean(titles)
    matching = names.where(F.startswith(F.lower("title"), F.lower(F.lit(typed))))
    strong = (F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))
    cand = both_directions(similarities.where(strong)).join(matching, "item_id")
    w = Window.partitionBy("item_id").orderBy(score_order(), F.desc("strength"), F.asc("similar_item_id"))
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    similar_names = names.select(F.col("item_id").alias("similar_item_id"), F.col("title").alias("similar_title"))
    return ranked.join(similar_names, "similar_item_id", "left").select(
        "item_id", "title", F.col("rank").cast("int"), "similar_item_id", "similar_title", "score", "strength"
    )


def strong_links(similarities: DataFrame, min_score: float = 0.97, min_strength: int = 50) -> DataFrame:
    """Pairs with ``score > min_score`` and ``strength > min_strength``."""
    return similarities.where(
        (F.col("score") > F.lit(min_score)) & (F.col("strength") > F.lit(min_strength))
    ).select("item1", "item2")


MOMENTS = SUMS


def moment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per pair, the moments of ``after`` minus those of ``before`` (clean
    ratings of the same users); pairs whose moments do not change are dropped."""
    old, new = pair_moments(before), pair_moments(after)
    return (
        new.unionByName(old.select("item1", "item2", *[(-F.col(c)).alias(c) for c in MOMENTS]))
        .groupBy("item1", "item2")
        .agg(*[F.sum(c).alias(c) for c in MOMENTS])
        .where(F.greatest(*[F.abs(F.col(c)) for c in MOMENTS]) != 0)
    )


def with_scores(moments: DataFrame) -> DataFrame:
    """Add cosine ``score`` and ``strength`` to a table of pair moments."""
    return moments.withColumn(
        "score", cosine_score(F.col("sum_xx"), F.col("sum_yy"), F.col("sum_xy"))
    ).withColumn("strength", F.col("n"))


def merge_moment_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored pairs with the changes applied: changed and new pairs get new
    moments and scores, the others keep their stored rows unchanged."""
    s = stored.alias("s")
    c = changes.alias("c")
    joined = s.join(c, ["item1", "item2"], "full_outer")
    summed = {m: F.coalesce(F.col(f"s.{m}"), F.lit(0)) + F.coalesce(F.col(f"c.{m}"), F.lit(0)) for m in MOMENTS}
    touched = F.col("c.n").isNotNull()
    new_score = cosine_score(summed["sum_xx"], summed["sum_yy"], summed["sum_xy"])
    return joined.select(
        "item1",
        "item2",
        *[F.when(touched, summed[m]).otherwise(F.col(f"s.{m}")).alias(m) for m in MOMENTS],
        F.when(touched, new_score).otherwise(F.col("s.score")).alias("score"),
        F.when(touched, summed["n"]).otherwise(F.col("s.strength")).alias("strength"),
    ).where(F.col("n") > 0)
