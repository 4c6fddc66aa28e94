"""Ranked search for many queries over an inverted index.

The index is cut into shards of neighbouring documents. Each shard lists, for every
term, the documents that hold it and how often. All queries are answered on every
shard, and the best documents of all shards are ranked together.

On a shard, a query's terms fall into short and long lists. The short ones, of rare terms, are
gone through whole, term by term, and summed. These sums then act as a single
list with a known highest value beside the long ones. Documents are looked at in order, a
stretch at a time: as soon as enough good ones are known, lists whose highest values
together can't reach them no longer bring up documents, and are only looked up
for those that other lists bring up and that can still be good enough.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.llm.shared_files import open_folder
from batchwise.llm.texts import split_words, text_blocks

#: A term is a run of characters outside these.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: UTF-8 bytes of text in a shard.
SHARD_BYTES = 8 << 20
INDEX = "shard long, term string, ids array<long>, counts array<int>"


def _plain_bytes() -> np.ndarray:
    """What each byte of a text becomes: separators a space, capital letters small ones."""
    out = np.arange(256, dtype=np.uint8)
    for code in range(128):
        out[code] = ord(chr(code).lower()) if chr(code).isalnum() else 0x20
    return out


PLAIN = _plain_bytes()


def plain_texts(texts: pa.Array) -> pa.Array:
    """Texts with a space for every separator and small letters for A to Z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(PLAIN[data]))


def index_documents(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the inverted index of ``docs`` to the new ``folder`` and return it.

    For each ``shard`` and ``term``, ``ids`` are the places of the documents that hold it and
    ``counts`` how often. The row without a term has the documents' keys and numbers of terms.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=SHARD_BYTES):
            shard, words, n = uuid.uuid4().int >> 65, split_words(plain_texts(block.column("text"))), len(block)
            found, counts = np.unique(words.codes.astype(np.int64) * n + words.rows, return_counts=True)
            terms, first = np.unique(found // n, return_index=True)
            ends = pa.array(np.append(first, len(found)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (found % n, counts.astype(np.int32))]
            sizes = np.bincount(words.rows, minlength=n).astype(np.int32)
            whole = pa.array([0, n], pa.int32())
            head = [pa.nulls(1, pa.string()), pa.ListArray.from_arrays(whole, block.column("key")), pa.ListArray.from_arrays(whole, pa.array(sizes))]
            for rows in (head, [words.types.take(pa.array(terms)).cast(pa.string()), *lists]):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows[0]), shard)), *rows], ["shard", "term", "ids", "counts"])

    docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text")).mapInArrow(index, INDEX).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX).parquet(folder)


def weigh_terms(index: DataFrame, items: DataFrame) -> tuple[DataFrame, int, int]:
    """``item, terms, weights`` of ``items`` (``item``, ``text``), the number of documents with a
    term, and that of all their terms. A term's weight counts once for each time the item has it."""
    sizes = index.where("term is null").select(F.explode("counts").alias("n")).where("n > 0")
    documents, length = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(f"[^{SEPARATORS}]+"), F.lit(0))
    asked = items.select("item", F.explode(words).alias("term")).groupBy("item", "term").agg(F.count("*").alias("n"))
    held = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum(F.size("ids")).alias("df"))
    weight = F.floor(1000 * F.ln((2 * F.lit(documents) + 2).cast("double") / (2 * F.col("df") + 1)))
    weighed = asked.join(held, "term").select("item", F.struct("term", (F.col("n") * weight).alias("weight")).alias("t"))
    lists = weighed.groupBy("item").agg(F.collect_list("t").alias("t"))
    return lists.select("item", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), documents, length


class Shard:
    """Postings of one shard: list i is ``places[starts[i]:starts[i + 1]]``, with the ``gains`` of a weight of 1."""

    def __init__(self, table: pa.Table, documents: int, length: int):
        head = table.filter(pc.is_null(table["term"])).combine_chunks()
        self.keys = pc.list_flatten(head["ids"]).combine_chunks()
        size = pc.list_flatten(head["counts"]).to_numpy().astype(np.int64)
        lists = table.filter(pc.is_valid(table["term"])).combine_chunks()
        self.terms = lists["term"].combine_chunks()
        self.starts = np.append(0, np.cumsum(pc.list_value_length(lists["ids"]).to_numpy())).astype(np.int64)
        self.places, often = pc.list_flatten(lists["ids"]).to_numpy(), pc.list_flatten(lists["counts"]).to_numpy().astype(np.int64)
        norm = 100 - 25 + (25 * size * documents) // max(length, 1)
        self.gains = (1_000_000_000 * often) // (1000 * often + 12 * norm[self.places])
        self.highest = np.maximum.reduceat(self.gains, self.starts[:-1]) if len(self.gains) else self.gains
        #: Ranks of the keys, for ties; documents without a key come last.
        self.order = np.argsort(np.argsort(pc.fill_null(self.keys, np.iinfo(np.int64).max).to_numpy(zero_copy_only=False), kind="stable"))

    def best(self, lists: np.ndarray, weights: np.ndarray, k: int, short: int, stretch: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` documents with the highest scores above 0, in no order."""
        by_size = np.argsort(self.starts[lists + 1] - self.starts[lists], kind="stable")
        lists, weights = lists[by_size], weights[by_size]
        few = int(np.searchsorted(np.cumsum(self.starts[lists + 1] - self.starts[lists]), short, "right"))
        summed = np.zeros(len(self.keys), np.int64)
        for i, weight in zip(lists[:few], weights[:few], strict=True):
            own = slice(self.starts[i], self.starts[i + 1])
            summed[self.places[own]] += weight * self.gains[own]  # a document is in a list once
        touched = np.flatnonzero(summed)
        # the sums are one more list; all lists by their highest value
        runs = [(int(summed.max(initial=0)), touched, summed[touched], 1)]
        for i, weight in zip(lists[few:], weights[few:], strict=True):
            own = slice(self.starts[i], self.starts[i + 1])
            runs.append((int(weight * self.highest[i]), self.places[own], self.gains[own], int(weight)))
        runs.sort(key=lambda run: run[0])
        reach = np.cumsum([run[0] for run in runs])  # what a document in this list and lower ones can have
        places, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        if len(touched) >= k:
            least = max(1, int(np.partition(summed[touched], len(touched) - k)[len(touched) - k]))
        for start in range(0, len(self.keys), stretch):
            leading = int(np.searchsorted(reach, least))  # lists below can't make a good document
            if leading == len(runs):
                break
            inside = [run[1][slice(*np.searchsorted(run[1], (start, start + stretch)))] for run in runs[leading:]]
            here = np.unique(np.concatenate(inside)) if len(inside) > 1 else inside[0]
            total = np.zeros(len(here), np.int64)
            for j in range(len(runs) - 1, -1, -1):
                _, held, gains, weight = runs[j]
                good = total + reach[j] >= least
                here, total = here[good], total[good]
                if not len(here):
                    break
                at = np.minimum(np.searchsorted(held, here), max(len(held) - 1, 0))
                if len(held):
                    total += np.where(held[at] == here, gains[at] * weight, 0)
            good = total >= least
            places, scores = np.append(places, here[good]), np.append(scores, total[good])
            if len(places) > k:
                top = np.lexsort([self.order[places], -scores])[:k]
                places, scores = places[top], scores[top]
                least = max(least, int(scores[-1]))
        return places, scores


def search(index: DataFrame, items: DataFrame, folder: str, k: int = 20, item: str = "item_id", text: str = "text", short: int = 4096, stretch: int = 4096) -> DataFrame:
    """``item, rank, key, score``: the ``k`` best documents of an index for each row of ``items``.

    A term that ``df`` of N documents hold weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``. A document with it ``tf`` times scores
    ``w * floor(10^9 tf / (1000 tf + 12 m))``, where ``m`` is 75 plus 25 times its length over the mean length, rounded down; scores
    of an item's terms add up. Only scores above 0 count, and equal ones are ranked by key. Null and empty texts find nothing and are never
    found. Items with equal ids are one item. The items are stored in the new ``folder``, and each task reads them in
    blocks, so that their number is not limited by memory. ``short`` is the number of postings that are summed up front on a
    shard, and ``stretch`` the number of documents looked at together; both change the speed only.
    """
    asked, documents, length = weigh_terms(index, items.select(items[item].alias("item"), items[text].alias("text")))
    asked.write.parquet(folder)
    terms = items.sparkSession.read.schema(asked.schema).parquet(folder).select(F.explode("terms").alias("term")).distinct()
    used = index.join(terms, "term", "left_semi").unionByName(index.where("term is null"))
    kind = asked.schema["item"].dataType.simpleString()

    def answer(table: pa.Table) -> pa.Table:
        shard = Shard(table, documents, length)
        files, path = open_folder(folder)
        out = []
        for block in ds.dataset(path, filesystem=files, format="parquet").to_batches(batch_size=1000):
            lists = pc.index_in(pc.list_flatten(block["terms"]), value_set=shard.terms)
            known = pc.is_valid(lists).to_numpy(zero_copy_only=False)
            lists, weights = pc.fill_null(lists, 0).to_numpy(zero_copy_only=False).astype(np.int64), pc.list_flatten(block["weights"]).to_numpy()
            ends = np.append(0, np.cumsum(pc.list_value_length(block["terms"]).to_numpy()))
            for i in range(len(block)):
                own = np.arange(ends[i], ends[i + 1])
                own = own[known[own] & (weights[own] > 0)]
                places, scores = shard.best(lists[own], weights[own], k, short, stretch)
                out.append((np.full(len(places), i), places, scores, block["item"]))
        whole = [pa.table({"item": names.take(pa.array(at)), "key": shard.keys.take(pa.array(places)), "score": scores}) for at, places, scores, names in out if len(at)]
        return pa.concat_tables(whole) if whole else pa.table({"item": pa.nulls(0, block_type), "key": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})

    from pyspark.sql.pandas.types import to_arrow_type

    block_type = to_arrow_type(asked.schema["item"].dataType)
    found = used.groupBy("shard").applyInArrow(answer, f"item {kind}, key long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "key", "score")
