"""Document fingerprints by consistent weighted sampling.

A document is its words, each weighted with its number of occurrences. A sample
draws, for each word, two gamma variates and an offset from the word's hash alone,
rounds the logarithm of the weight down on a grid that these variates define, and
keeps the word that arrives first, given its rounded weight. The kept word and its
place on the grid are the sample. Two documents draw the same sample with a
probability equal to their generalised Jaccard similarity: the sum over all words of
the smaller weight, divided by that of the larger one.

Instead of drawing every sample from all words, the weight is dealt out: the
occurrences of a word are cut into parts of at most ``PART``, and each part belongs to one
sample. The smaller and larger weights of two documents are cut alike, so that the
samples share out both sums, and a text is gone through once for all samples.

All of it runs as column expressions. A text becomes rows of distinct words inside
its own task, and each sample is one minimum over these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Characters of text in a bucket of neighbouring documents.
BUCKET_CHARS = 4_000_000
#: Most occurrences of a word in one part.
PART = 4
#: A sample holds the arrival time in its upper bits and a hash of what arrived in the lower 24.
TIME_STEP, TIME_SHIFT, LOW = float(1 << 24), 64.0, 24
SPAN = float(1 << 32)
EMPTY = "-" * (LOW // 4)


# ---------------------------------------------------------------- order


def bucket_number(key: Column, firsts: list[int]) -> Column:
    """Index of the last of the ascending ``firsts`` that isn't above ``key``, found by halving."""
    steps = F.sequence(F.lit(1), F.lit(max(len(firsts).bit_length(), 1)))
    limits = F.lit(firsts)
    span = lambda low, high: F.struct(low.cast("int").alias("low"), high.cast("int").alias("high"))

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["low"] + s["high"]) / 2)
        above = F.get(limits, middle) > key
        return F.when(s["high"] - s["low"] <= 1, s).when(above, span(s["low"], middle)).otherwise(span(middle, s["high"]))

    return F.aggregate(steps, span(F.lit(0), F.lit(len(firsts))), halve)["low"]


def first_keys(docs: DataFrame, bucket_chars: int = BUCKET_CHARS) -> list[int]:
    """The smallest ``place`` of each bucket, when ``docs`` are cut by ``place`` into
    buckets of about ``bucket_chars`` characters. One number a bucket reaches the driver."""
    size = docs.agg(F.sum(F.length("text")).alias("chars"), F.min("place").alias("first")).first()
    if size["first"] is None:
        return []
    count = (size["chars"] or 0) // bucket_chars + 1
    cuts = docs.agg(F.percentile_approx("place", [i / count for i in range(1, count)] or [0.0], max(10_000, 20 * count))).first()[0]
    cuts = sorted({size["first"], *cuts})
    found = docs.groupBy(bucket_number(F.col("place"), cuts).alias("bucket")).agg(F.min("place").alias("first")).collect()
    return sorted(r["first"] for r in found)


def with_next(docs: DataFrame, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """``docs`` (``place``, ``text`` and others) with ``next_text``, that of the row that follows by ``place`` and
    then text; the first follows the last.

    Each bucket also gets the rows that come first in the bucket behind it, marked as
    ``guest``, so that every row finds its successor in its own bucket and the texts are
    shuffled once. ``bucket`` and ``turn`` tell where a row stands.
    """
    firsts = first_keys(docs, bucket_chars)
    own = docs.withColumn("bucket", bucket_number(F.col("place"), firsts or [0]))
    leads = F.get(F.lit(firsts or [0]), F.col("bucket")) == F.col("place")
    seat = lambda bucket, guest: F.struct(bucket.cast("int").alias("bucket"), F.lit(guest).alias("guest"))
    before = F.pmod(F.col("bucket") - 1, F.lit(max(len(firsts), 1)))
    seats = F.when(leads, F.array(seat(F.col("bucket"), False), seat(before, True))).otherwise(F.array(seat(F.col("bucket"), False)))
    seated = own.withColumn("seat", F.explode(seats)).drop("bucket").select("*", "seat.*").drop("seat").repartition("bucket")
    order = Window.partitionBy("bucket").orderBy("guest", "place", "text")
    return seated.withColumn("next_text", F.lead("text").over(order)).withColumn("turn", F.row_number().over(order))


# ---------------------------------------------------------------- samples


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """The other columns of ``texts``, and a row for each distinct word of column ``text``: its
    ``hash`` and number of occurrences ``n``; both null for a text without words."""
    kept = [c for c in texts.columns if c != text]
    hashes = F.transform(F.array_remove(F.split(text, SPACE), ""), lambda w: F.xxhash64(w))
    found = texts.select(*kept, F.sort_array(hashes).alias("words"))
    last = F.transform("words", lambda w, i: F.when(~w.eqNullSafe(F.get("words", i + 1)), i + 1))
    found = found.select("*", F.filter(last, lambda end: end.isNotNull()).alias("ends"))
    runs = F.arrays_zip(
        F.transform("ends", lambda end: F.get("words", end - 1)).alias("hash"), F.col("ends").alias("end"), F.concat(F.array(F.lit(0)), "ends").alias("before")
    )
    runs = found.select(*kept, F.explode(runs).alias("run"))  # the last run has a start only, and stands for a text without words
    return runs.select(*kept, "run.hash", (F.col("run.end") - F.col("run.before")).alias("n"))


def arrival(part: Column, weight: Column) -> Column:
    """Time at which a part with a weight arrives, and what identifies it, in one integer."""
    bits = [F.xxhash64(part, F.lit(i)) for i in range(3)]
    upper, lower = (lambda x: (F.shiftrightunsigned(x, 32) + 0.5) / SPAN), (lambda x: (x.bitwiseAND(0xFFFFFFFF) + 0.5) / SPAN)
    gamma = lambda x: -F.ln(upper(x) * lower(x))
    grid = F.floor(F.ln(weight) / gamma(bits[0]) + upper(bits[2]))
    time = F.ln(gamma(bits[1])) - gamma(bits[0]) * (grid - upper(bits[2]) + 1)
    time = F.floor((F.greatest(time, F.lit(-TIME_SHIFT)) + TIME_SHIFT) * TIME_STEP)
    return F.shiftleft(time, LOW).bitwiseOR(F.xxhash64(part, grid).bitwiseAND((1 << LOW) - 1))


def sample_words(counts: DataFrame, keys: list[str], samples: int) -> DataFrame:
    """``keys, print``: for each text, the samples as hexadecimal numbers, null where no word belongs to one."""
    last = F.floor((F.col("n") - 1) / PART).cast("int")
    parts = counts.select(*keys, "hash", "n", F.explode_outer(F.sequence(F.lit(0), last)).alias("part"))
    parts = parts.select(*keys, F.xxhash64("hash", "part").alias("part"), F.least(F.col("n") - PART * F.col("part"), F.lit(PART)).alias("weight"))
    drawn = parts.select(*keys, F.pmod("part", F.lit(samples)).alias("sample"), arrival(F.col("part"), F.col("weight")).alias("arrived"))
    first = drawn.groupBy(*keys).agg(*[F.min(F.when(F.col("sample") == i, F.col("arrived"))).alias(f"s{i}") for i in range(samples)])
    number = lambda i: F.lower(F.lpad(F.hex(F.col(f"s{i}").bitwiseAND((1 << LOW) - 1)), LOW // 4, "0"))
    return first.select(*keys, F.array(*[number(i) for i in range(samples)]).alias("print"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples among those that either fingerprint has; 1 for two texts without words."""
    both = F.arrays_zip(a.alias("a"), b.alias("b"))
    drawn = F.size(F.filter(both, lambda x: x["a"].isNotNull() | x["b"].isNotNull()))
    return F.coalesce(F.try_divide(F.size(F.filter(both, lambda x: x["a"] == x["b"])).cast("double"), drawn), F.lit(1.0))


def fingerprint_text(found: Column) -> Column:
    """The samples of a fingerprint in one string."""
    return F.array_join(found, "", EMPTY)


def fingerprint_edits(docs: DataFrame, samples: int = 64, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of the same text with its second half replaced.

    Returns ``key``, ``n_chars``, ``edited_sha256``, ``print`` and ``edited_print`` (arrays of
    ``samples`` numbers), ``near_edited`` and ``near_next``. The edited text has the last
    ``floor(n_chars / 2)`` characters replaced by the first as many of the text that follows in the order of
    the integer ``key`` (the first one follows the last). The ``near_`` columns are the likeness of the
    text's fingerprint to those of the edited and of the following text.

    A null text is empty. Texts without words have equal fingerprints. Rows without a key come first; rows
    with equal keys follow each other in the order of their texts. An empty table gives no rows.
    """
    own = docs.select(docs[key].alias("key"), F.coalesce(docs[key].cast("long"), F.lit(-(1 << 63))).alias("place"), F.coalesce(docs[text], F.lit("")).alias("text"))
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(own).select("bucket", "guest", "turn", "key", size.cast("long").alias("n_chars"), "text", F.when(~F.col("guest"), edited).alias("edited"))
    rows = rows.select("*", F.sha2("edited", 256).alias("edited_sha256"))
    keys = ["bucket", "guest", "turn", "key", "n_chars", "edited_sha256"]
    versions = F.when(F.col("guest"), F.array(F.struct(F.lit(False).alias("late"), "text"))).otherwise(
        F.array(F.struct(F.lit(False).alias("late"), "text"), F.struct(F.lit(True).alias("late"), F.col("edited").alias("text")))
    )
    texts = rows.select(*keys, F.explode(versions).alias("version")).select(*keys, "version.*")
    prints = sample_words(word_counts(texts, "text"), [*keys, "late"], samples)
    both = prints.groupBy(*keys).agg(F.max(F.when(~F.col("late"), F.col("print"))).alias("print"), F.max(F.when(F.col("late"), F.col("print"))).alias("edited_print"))
    both = both.withColumn("next_print", F.lead("print").over(Window.partitionBy("bucket").orderBy("turn"))).where(~F.col("guest"))
    return both.select(
        F.col("key").alias(key), "n_chars", "edited_sha256", "print", "edited_print",
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
