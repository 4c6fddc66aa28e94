"""Sums over the common raters of every pair of items, each computed whole in one task.

Users have far more pairs of rated items than ratings, so the pairs are not shuffled.
Items are dealt into blocks, and a pair belongs to the block of its less often rated
item. A user's ratings are sent once to each block that has some of the user's items,
in order of popularity and only up to the last of these. So a very popular item brings
few pairs to its own block, and no block depends on one item's number of raters squared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.operators.ratings import item_raters
from batchwise.session import fanout_partitions

#: Ratings sent, or pairs made, at a time within a task.
AT_ONCE = 2_000_000
SUMS = ["sum_xx", "sum_yy", "sum_xy", "n"]


def block_of(items: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each item id."""
    return ((items.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % blocks


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices of ``sizes`` with a sum of about ``most`` each, or one larger size."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, most + (ends[first - 1] if first else 0), "right")))
        yield slice(first, last)
        first = last


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its size, in one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def deal_baskets(baskets: Iterable[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """``block, items, ratings``: each user's ratings up to the last one of each block."""
    for batch in baskets:
        entries, offsets = batch["basket"].flatten(), np.append(0, np.cumsum(batch["basket"].value_lengths().to_numpy()))
        items, ratings = entries.field("item_id").to_numpy(), entries.field("rating").to_numpy()
        user = np.repeat(np.arange(len(batch)), np.diff(offsets))
        _, back = np.unique((user * blocks + block_of(items, blocks))[::-1], return_index=True)
        last = len(items) - 1 - back
        starts = offsets[user[last]]
        last, starts = last[last > starts], starts[last > starts]
        for part in slices(last - starts + 1, AT_ONCE):
            sizes = last[part] - starts[part] + 1
            sent, ends = ranges(starts[part], sizes), np.append(0, np.cumsum(sizes)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, values[sent]) for values in (items, ratings)]
            yield pa.RecordBatch.from_arrays([pa.array(block_of(items[last[part]], blocks), pa.int32()), *lists], ["block", "items", "ratings"])


def sum_pairs(baskets: Iterable[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """``item1, item2`` and their sums, for the pairs of the blocks in ``baskets``."""
    columns = [(b["block"].to_numpy(), b["items"].value_lengths().to_numpy(), b["items"].flatten().to_numpy(), b["ratings"].flatten().to_numpy()) for b in baskets]
    if not columns:
        return
    block, sizes, items, ratings = (np.concatenate(c) for c in zip(*columns, strict=True))
    del columns
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    own = np.flatnonzero(block_of(items, blocks) == np.repeat(block, sizes))
    start = np.repeat(starts, sizes)[own]
    order = np.argsort(items[own], kind="stable")
    own, start = own[order], start[order]
    held = None  # sums of the last item, which may go on in the next slice
    for part in slices(own - start, AT_ONCE):
        before = own[part] - start[part]
        at, other = np.repeat(own[part], before), ranges(start[part], before)
        x, y = ratings[at], ratings[other]
        pairs = pa.table({"a": items[at], "b": items[other], "sum_xx": x * x, "sum_yy": y * y, "sum_xy": x * y, "n": np.ones(len(at), np.int64)})
        summed = pa.concat_tables([held, pairs] if held else [pairs]).group_by(["a", "b"], use_threads=False).aggregate([(c, "sum") for c in SUMS])
        summed = summed.rename_columns(["a", "b", *SUMS])
        going = summed["a"].to_numpy() == items[own[part][-1]]
        held = summed.filter(pa.array(going))
        yield from in_id_order(summed.filter(pa.array(~going)))
    if held:
        yield from in_id_order(held)


def in_id_order(summed: pa.Table) -> list[pa.RecordBatch]:
    """Sums of pairs ``a, b`` as ``item1 < item2``; an item is no pair with itself."""
    a, b, xx, yy, xy, n = (c.to_numpy() for c in summed.columns)
    turned = a > b
    table = pa.table({
        "item1": np.minimum(a, b), "item2": np.maximum(a, b),
        "sum_xx": np.where(turned, yy, xx), "sum_yy": np.where(turned, xx, yy), "sum_xy": xy, "n": n,
    })
    return table.filter(pa.array(a != b)).to_batches(max_chunksize=100_000)


def pair_moments(ratings: DataFrame) -> DataFrame:
    """``item1, item2, sum_xx, sum_yy, sum_xy, n`` for every pair of items (item1 < item2) with a common rater.

    ``ratings`` holds one row per (user, item), with whole numbers as item ids. One task takes the ratings of one user
    at a time, and those sent to one block.
    """
    blocks = fanout_partitions(ratings.sparkSession)
    rated = ratings.where(F.col("user_id").isNotNull()).select("user_id", F.col("item_id").cast("long"), F.col("rating").cast("double"))
    known = rated.join(item_raters(rated), "item_id")
    basket = F.sort_array(F.collect_list(F.struct("n_raters", "item_id", "rating")), asc=False).alias("basket")
    baskets = known.groupBy("user_id").agg(basket).select("basket")
    dealt = baskets.mapInArrow(lambda batches: deal_baskets(batches, blocks), "block int, items array<long>, ratings array<double>")
    whole = dealt.repartitionById(blocks, F.col("block"))
    return whole.mapInArrow(lambda batches: sum_pairs(batches, blocks), "item1 long, item2 long, sum_xx double, sum_yy double, sum_xy double, n long")
