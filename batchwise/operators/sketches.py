"""Summaries of fixed size for keys that occur often.

:func:`frequent_items` estimates the counts of the most frequent values.

Count-min prefiltering: find keys that occur at least ``min_count`` times
without shuffling every distinct key.

A count-min sketch never under-counts, so dropping the rows whose key's
estimate is below ``min_count`` keeps every row of every frequent key. The
survivors are then counted exactly. The sketch is a table of at most
``depth * width`` rows, whatever the data size, which is what makes
broadcasting it safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bucket(keys: Sequence[str], row: int, width: int):
    return F.pmod(F.xxhash64(F.lit(row), *[F.col(k) for k in keys]), F.lit(width))


def count_min_sketch_table(
    df: DataFrame, keys: Sequence[str], width: int, depth: int, weight: str | None = None
) -> DataFrame:
    """``row, bucket, count``: a count-min sketch of ``keys`` as a small table."""
    w = F.col(weight) if weight else F.lit(1)
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("row"), _bucket(keys, r, width).alias("bucket"))
                    for r in range(depth)
                ]
            )
        ).alias("cell"),
        w.cast("bigint").alias("_w"),
    )
    return cells.groupBy("cell.row", "cell.bucket").agg(F.sum("_w").alias("count"))


def count_min_prefilter(
    df: DataFrame,
    keys: Sequence[str],
    min_count: int,
    width: int = 1 << 16,
    depth: int = 4,
    weight: str | None = None,
) -> DataFrame:
    """Rows of ``df`` whose key may occur at least ``min_count`` times.

    Every row of a key with a true count >= ``min_count`` is kept; rows of
    rare keys are dropped unless hash collisions lift their estimate. With
    ``weight`` a row counts as that many occurrences.
    """
    if width < 1 or depth < 1:
        raise ValueError("sketch width and depth must be positive")
    sketch = count_min_sketch_table(df, keys, width, depth, weight)
    out = df
    estimates = []
    for r in range(depth):
        # At most `width` rows: a bounded table, safe to broadcast.
        rows = sketch.where(F.col("row") == r).select(
            F.col("bucket").alias(f"_b{r}"), F.col("count").alias(f"_c{r}")
        )
        out = out.withColumn(f"_b{r}", _bucket(keys, r, width)).join(
            F.broadcast(rows), f"_b{r}", "left"
        )
        estimates.append(F.coalesce(F.col(f"_c{r}"), F.lit(0)))
    est = F.least(*estimates) if depth > 1 else estimates[0]
    kept = out.where(est >= F.lit(min_count))
    return kept.drop(*[f"_b{r}" for r in range(depth)], *[f"_c{r}" for r in range(depth)])


def frequent_items(df: DataFrame, column: str, tracked: int = 60_000, merged_together: int = 64) -> DataFrame:
    """``item, count``: the frequent values of ``column`` with estimated counts.

    Each partition keeps a summary of at most ``tracked`` values: when it is full, all counts are lowered and
    those that reach 0 make room. Summaries are merged in two steps, so that no task takes those of all
    partitions. With the default, estimates are off by at most 0.00003 of all rows.
    """
    size = F.lit(tracked)
    merge = lambda summary: F.call_function("approx_top_k_combine", summary, size)
    parts = df.groupBy(F.spark_partition_id().alias("part")).agg(F.call_function("approx_top_k_accumulate", F.col(column), size).alias("summary"))
    some = parts.groupBy(F.pmod("part", F.lit(merged_together)).alias("part")).agg(merge(F.col("summary")).alias("summary"))
    whole = some.agg(merge(F.col("summary")).alias("summary"))
    return whole.select(F.inline(F.call_function("approx_top_k_estimate", F.col("summary"), size))).toDF("item", "count")
