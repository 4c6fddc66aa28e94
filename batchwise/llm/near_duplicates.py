"""Near-duplicate documents with ProbMinHash.

A document is the set of its runs of five words; a run that occurs often weighs
more. In ProbMinHash each run sends arrivals of a Poisson process whose rate is
its weight, each to a random register, and a register keeps the run that
reaches it first. A run stops as soon as its next arrival would come later than
every register's first. Two documents agree in a register with a probability
equal to the probability Jaccard similarity of their weighted runs.

Registers are hashed in bands, and documents that share a band are candidates.
Candidates are verified with the exact Jaccard similarity of their sets. To stay
linear in large groups of copies:

* documents with the same words are one candidate;
* a bucket's documents are compared with one of them only, the one whose bands
  are the most common, which is the likely origin of a group of edited copies;
* those that it doesn't match are compared with another of them, and so on until a
  comparison finds no further link in the bucket;
* then all pairs of a bucket that no chain of links joins yet are compared, unless
  their sizes or the parity of their runs' hashes show that they differ too much.
  So no link between candidates is left out that could join two classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import Words, hash_strings, mix64, split_words, text_blocks
from batchwise.operators.graph import connected_components


#: 64-bit numbers that hold whether an odd number of a set's runs falls on each bit.
PARITY_LONGS = 16


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each distinct run of ``size`` words
    in a row; a row with fewer words is one run."""
    n = len(words.codes)
    hashed = hash_strings(words.types)[words.codes]
    run, rows = np.zeros(n, np.uint64), words.rows.astype(np.int64)
    whole = np.ones(n, bool)
    for j in range(size):
        inside = np.append(rows[j:] == rows[: max(n - j, 0)], np.zeros(min(j, n), bool))
        run = mix64(run ^ np.where(inside, np.roll(hashed, -j), np.uint64(j)))
        whole &= inside
    whole |= np.append(True, rows[1:] != rows[:-1])[:n]  # a row's first run counts even if it is short
    run, rows = run[whole], rows[whole]
    _, first, counts = np.unique(mix64(run ^ mix64(rows.astype(np.uint64))), return_index=True, return_counts=True)
    return rows[first], run[first], counts


def registers(rows: np.ndarray, items: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """ProbMinHash registers (``n_rows`` x ``size``) of weighted items; 0 for rows without items."""
    times, owner = np.full(n_rows * size, np.inf), np.zeros(n_rows * size, np.uint64)
    now, turn = np.zeros(len(items)), 0
    while len(items):
        turn += 1
        draw = mix64(items ^ mix64(np.array([turn])))
        now = now - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        at = rows * size + (mix64(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(times, at, now)
        first = times[at] == now
        owner[at[first]] = items[first]
        going = now < times.reshape(n_rows, size).max(1)[rows]
        rows, items, weights, now = rows[going], items[going], weights[going], now[going]
    return owner.reshape(n_rows, size)


def band_hashes(found: np.ndarray, bands: int) -> np.ndarray:
    """Hashes of each row's registers in ``bands`` bands; the same registers give other hashes in another band."""
    found = found.reshape(len(found), bands, found.shape[1] // bands)
    band = np.broadcast_to(np.arange(bands, dtype=np.uint64), found.shape[:2]).copy()
    for j in range(found.shape[2]):
        band = mix64(band ^ found[:, :, j])
    return band


def word_digests(words: Words, n_rows: int) -> pa.Array:
    """128-bit digests of each row's words in order."""
    place = np.arange(len(words.rows)) - np.searchsorted(words.rows, words.rows)
    hashed, out = hash_strings(words.types)[words.codes], np.zeros((n_rows, 2), np.uint64)
    for k in (0, 1):  # two sums over the words, each mixed with its place
        np.add.at(out[:, k], words.rows, mix64(hashed ^ mix64(place.astype(np.uint64) * np.uint64(2) + np.uint64(k))))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), n_rows, [None, pa.py_buffer(out)]).cast(pa.binary())


def sketch_documents(docs: DataFrame, bands: int, band_rows: int, size: int) -> DataFrame:
    """``key, words, bands``: a digest of the document's words in order, and its band hashes."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 << 20):
            words, n = split_words(block.column("text")), len(block)
            rows, items, counts = shingles(words, size)
            weighted = band_hashes(registers(rows, items, 1 + np.log(counts), n, bands * band_rows), bands)
            repeating = np.unique(rows[counts > 1])
            among = np.isin(rows, repeating)
            again, of_again = np.searchsorted(repeating, rows[among]), items[among]
            plain = band_hashes(registers(again, of_again, np.ones(len(again)), len(repeating), bands * band_rows), bands)
            new = plain != weighted[repeating]  # a band that is equal in both kinds is listed once
            owner = np.append(np.repeat(np.arange(n), bands), np.repeat(repeating, new.sum(1)))
            order = np.argsort(owner, kind="stable")
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)
            band = np.append(weighted.ravel(), plain[new])[order]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), word_digests(words, n), pa.ListArray.from_arrays(offsets, band.view(np.int64))], ["key", "words", "bands"]
            )

    return docs.mapInArrow(sketch, f"key {docs.schema['key'].dataType.simpleString()}, words binary, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``words, runs, parity``: digest, 32-bit hashes of the distinct runs of words, and their parity.
    Two different runs of a pair of documents with n runs each meet with a chance of n^2 / 2^32."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 << 20):
            words = split_words(block.column("text"))
            rows, items, _ = shingles(words, size)
            order = np.argsort(rows, kind="stable")
            offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(block)))).astype(np.int32)
            runs = (items[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            bits = 64 * PARITY_LONGS
            odd = np.bincount(rows * bits + (items >> np.uint64(32)).astype(np.int64) % bits, minlength=bits * len(block)) % 2
            parity = pa.ListArray.from_arrays(np.arange(0, len(block) * PARITY_LONGS + 1, PARITY_LONGS, dtype=np.int32), np.packbits(odd.astype(bool)).view(np.int64))
            yield pa.RecordBatch.from_arrays([word_digests(words, len(block)), pa.ListArray.from_arrays(offsets, runs), parity], ["words", "runs", "parity"])

    return docs.mapInArrow(sets, "words binary, runs array<int>, parity array<long>").dropDuplicates(["words"])


def near_duplicate_classes(
    docs: DataFrame, folder: str, threshold: float = 0.8, size: int = 5, bands: int = 20, band_rows: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, class_id`` for every row of ``docs``: documents are in one class when
    a chain of pairs with a Jaccard similarity of ``threshold`` or more links them.

    ``class_id`` is the smallest key of the class. With the defaults, a pair at 0.8
    shares a band with a probability of 0.9996. A text of fewer than ``size`` words
    is one run; texts without words, null ones among them, form one class. Rows with
    equal keys each get the class of their text. A row without a key gets the class
    of rows with the same words, or null. ``folder`` takes intermediate tables and
    must be new and reachable by all machines.
    """
    spark = docs.sparkSession
    own = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(sketch_documents(own, bands, band_rows, size), "sketches")
    texts = sketches.where("key is not null").groupBy("words").agg(F.min(F.struct("key", "bands")).alias("first"))
    texts = stored(texts.select("words", "first.*"), "texts")
    buckets = texts.select(F.explode("bands").alias("bucket"), F.col("words").alias("member"), "key")
    sizes = stored(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "sizes")
    shared = stored(buckets.join(sizes, "bucket"), "shared")
    # always a shuffle, so that the plan is the same for every size
    sets = stored(shingle_sets(own.join(shared.select("key").distinct().hint("merge"), "key", "left_semi"), size), "sets")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        """Of distinct pairs ``a, b``, those with the required similarity."""
        both = pairs.join(sets.select(F.col("words").alias("a"), F.col("runs").alias("of_a")), "a")
        both = both.join(sets.select(F.col("words").alias("b"), F.col("runs").alias("of_b")), "b")
        both = both.withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
        return stored(both.where(F.col("common") >= threshold * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b"), name)

    common = shared.groupBy("member").agg(F.sum("n").alias("weight"))
    left, links, turn = stored(shared.select("bucket", "member").join(common, "member"), "members"), None, 0
    while True:
        pivots = stored(left.groupBy("bucket").agg(F.max(F.struct("weight", "member"))["member"].alias("pivot")), f"pivots_{turn}")
        pairs = stored(left.join(pivots, "bucket").where("member != pivot"), f"compared_{turn}")
        if pairs.isEmpty():
            break
        new = similar(pairs.select(F.col("member").alias("a"), F.col("pivot").alias("b")).distinct(), f"links_{turn}")
        links = links.unionByName(new) if links else new
        linked = new.select(F.col("a").alias("member"), F.col("b").alias("pivot"), F.lit(True).alias("linked"))
        pairs = stored(pairs.join(linked, ["member", "pivot"], "left"), f"judged_{turn}")
        going = pairs.where("linked").select("bucket").distinct()
        left = stored(pairs.where("linked is null").join(going, "bucket", "left_semi").select("bucket", "member", "weight"), f"left_{turn}")
        turn += 1
    links = links if links is not None else texts.select(F.col("words").alias("a"), F.col("words").alias("b")).limit(0)
    groups = stored(connected_components(links, "a", "b"), "groups")

    # what the comparisons with pivots left out: pairs of a bucket that are not in one group yet
    grouped = shared.select("bucket", "member").join(groups.withColumnRenamed("node", "member"), "member", "left")
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "member")), "grouped")
    apart = grouped.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    signed = sets.select(F.col("words").alias("member"), F.size("runs").alias("n"), "parity")
    signed = stored(grouped.join(apart.select("bucket"), "bucket", "left_semi").join(signed, "member"), "apart")
    n, m = F.col("a.n"), F.col("b.n")
    least = F.lit(threshold / (1 + threshold)) * (n + m) - 1e-9
    differ = reduce(add, (F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_LONGS)))
    pairs = signed.alias("a").join(signed.alias("b"), "bucket").where(F.col("a.component") < F.col("b.component"))
    pairs = pairs.where((F.least(n, m) >= least) & (differ <= n + m - 2 * least))
    further = similar(pairs.select(F.col("a.member").alias("a"), F.col("b.member").alias("b")).distinct(), "further_links")
    if not further.isEmpty():
        groups = stored(connected_components(links.unionByName(further), "a", "b"), "all_groups")

    named = stored(texts.select("words", "key").join(groups.withColumnRenamed("node", "words"), "words", "left"), "named")
    named = named.withColumn("component", F.coalesce("component", "words"))
    classes = stored(named.groupBy("component").agg(F.min("key").alias("class_id")), "classes")
    classes = stored(named.join(classes, "component").select("words", "class_id"), "class_of_words")
    return sketches.select("key", "words").join(classes, "words", "left").select(F.col("key").alias(key), "class_id")
