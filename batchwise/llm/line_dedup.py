"""Line deduplication with an exact set-similarity join.

A line is the set of its words. Two lines match when the Jaccard similarity of
their sets reaches a threshold t; every line with a match earlier in the corpus
(by document key, then line number) is removed.

Lines with equal sets are collapsed first. For the others, the words of each
line are ordered from rare to common, and pairs of lines pass these filters:

* prefix: lines can only match if they share one of the first
  ``n - ceil(t n) + 1`` of their n words. Where that word is frequent, they must
  also share a second one, at most one place further on, so frequent words are
  looked up in twos;
* length: neither line is too long for the other;
* position: enough words remain from the first shared one on;
* parity: 64 bits hold whether an odd number of a line's words falls on each. Lines
  differ in at least as many words as they differ in bits.

The survivors' Jaccard similarity is computed.

A rare word has few lines, which are all compared. A removed line needs one earlier
match, not all of them. So the lines that share two frequent words are first compared with two of
them, the earliest and the one with the most copies, and only lines that match
neither with all the others. That keeps large groups of similar lines from growing quadratically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rarity is looked up by a word's hash in a table of fixed size. Words that share
#: a cell share their place in the order, which affects speed but no result.
CELLS = 1 << 20
SPACES = "[ \\t-\\r]+"
#: Ranks are characters from ``!`` on, two for each doubling of a word's count.
LOWEST, HIGHEST = ord("!"), ord("~")
#: Rank from which a word is frequent: about 500 occurrences.
FREQUENT = LOWEST + 18


def word_rarity(texts: DataFrame) -> Column:
    """A byte for each cell that grows with how often its words occur. The session's
    driver receives these bytes only, as strings of a thousand cells."""
    words = texts.select(F.explode(F.split("text", SPACES)).alias("word"))
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(CELLS)).alias("cell")).count()
    every = counts.unionByName(texts.sparkSession.range(CELLS).select(F.col("id").alias("cell"), F.lit(0).cast("long").alias("count")))
    rank = F.char(F.least(F.lit(LOWEST) + F.floor(2 * F.log2(F.sum("count") + 1)), F.lit(HIGHEST)))
    ranks = every.groupBy("cell").agg(rank.alias("rank")).groupBy(F.shiftright("cell", 10).alias("part"))
    parts = ranks.agg(F.array_join(F.sort_array(F.collect_list(F.struct("cell", "rank")))["rank"], "").alias("ranks"))
    return F.lit("".join(r["ranks"] for r in sorted(parts.collect()))).cast("binary")


def word_set(line: Column, ranks: Column) -> Column:
    """The distinct words of a line as numbers that sort from rare to common: the
    rank, and 48 bits of the word's hash."""
    rank = lambda w: F.ascii(F.substring(ranks, (F.pmod(w, F.lit(CELLS)) + 1).cast("int"), F.lit(1)).cast("string"))
    number = lambda w: F.shiftleft(rank(w).cast("long"), 48).bitwiseOR(F.shiftrightunsigned(w, 16))
    hashed = F.array_distinct(F.transform(F.array_remove(F.split(line, SPACES), ""), lambda w: F.xxhash64(w)))
    return F.sort_array(F.transform(hashed, number))


def later_matches(docs: DataFrame, folder: str, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, line_no, line_hash`` of the lines that have an earlier match.

    Lines end at line feeds and are numbered from 0. A line without words never
    matches. Texts that are null and rows with a null key have no lines, and an empty
    table has no matches. Rows with equal keys count as one document. ``threshold`` is
    above 0.75, so that lines of up to three words match equal sets only. ``folder``
    takes intermediate tables and must be new and reachable by all machines.
    """
    spark = docs.sparkSession
    own = docs.select(docs[key].alias("key"), docs[text].alias("text")).where("key is not null and text is not null")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ranks = word_rarity(own)
    needed = lambda n: F.ceil(F.lit(threshold) * n - F.lit(1e-9)).cast("int")

    # Taken apart within the explode, so that each set is made once however often it is used below. A text has a
    # line at least; the outer form only keeps Spark from making the sets twice to look for empty arrays.
    taken = F.transform(F.split("text", "\n"), lambda line: F.struct(F.xxhash64(line).alias("line_hash"), word_set(line, ranks).alias("words")))
    lines = own.select("key", F.posexplode_outer(taken).alias("line_no", "line")).select("key", "line_no", "line.*")
    lines = lines.withColumn("n", F.size("words")).where("n > 0").withColumn("first", F.slice("words", F.lit(1), F.col("n") - needed(F.col("n")) + 1))
    lines = lines.withColumn("rare", F.filter("first", lambda w: F.shiftright(w, 48) < FREQUENT))
    n, n_first, n_rare = F.col("n"), F.size("first"), F.size("rare")

    def in_twos(w: Column, i: Column) -> Column:
        """A frequent word with each of those behind it, and how many words there are from it on."""
        behind = F.slice("words", n_rare + i + 2, n_first - n_rare - i)
        return F.transform(behind, lambda v: F.struct(F.xxhash64(w, v).alias("word"), (n - n_rare - i).alias("rest")))

    frequent = F.flatten(F.transform(F.slice("first", n_rare + 1, n_first - n_rare), in_twos))
    lines = lines.select(
        "key",
        "line_no",
        "line_hash",
        F.xxhash64("words").alias("set"),
        F.xxhash64(F.lit(1), F.col("words")).alias("set2"),
        "n",
        F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int")))).alias("parity"),
        F.when(n > 3, F.transform("rare", lambda w: F.hash(w))).alias("rare"),
        F.when((n > 3) & (n_rare < n_first), frequent).alias("frequent"),
        F.when((n > 3) & (n_rare < n_first), F.col("words")).alias("words"),
    )
    lines = stored(lines, "lines")
    first = F.min(F.struct("key", "line_no", "n", "parity", "rare", "frequent")).alias("first")
    sets = stored(lines.groupBy("set", "set2").agg(first, F.count("*").alias("copies")).select("set", "set2", "copies", "first.*"), "sets")

    columns = ["key", "line_no", "n", "parity", "rest"]

    def by_frequent(some: DataFrame) -> DataFrame:
        return some.select("*", F.explode("frequent").alias("at")).select("copies", "at.word", "key", "line_no", "n", "parity", "at.rest")

    def fits(later: str, earlier: str) -> Column:
        """Whether a pair passes the filters. ``n`` is negative for lines that already have a match."""
        a, b = (lambda c: F.col(f"{later}.{c}")), (lambda c: F.col(f"{earlier}.{c}"))
        n, m = F.abs(a("n")), F.abs(b("n"))
        shared = F.lit(threshold / (1 + threshold)) * (n + m) - 1e-9
        before = (b("key") < a("key")) | ((b("key") == a("key")) & (b("line_no") < a("line_no")))
        differ = F.bit_count(a("parity").bitwiseXOR(b("parity")))
        return before & (F.least(n, m, a("rest"), b("rest")) >= shared) & (differ <= n + m - 2 * shared)

    ids = [F.struct(f"{side}.key", f"{side}.line_no").alias(name) for side, name in (("a", "id"), ("b", "other"))]

    def matches(pairs: DataFrame, words: DataFrame, name: str) -> DataFrame:
        """The later lines of the pairs whose similarity reaches the threshold."""
        both = pairs.join(words, "id").join(words.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
        both = both.withColumn("shared", F.size(F.array_intersect("words", "other_words")))
        total = F.size("words") + F.size("other_words") - F.col("shared")
        return stored(both.where(F.col("shared") >= F.lit(threshold) * total - 1e-9).select("id").distinct(), name)

    # lines that share frequent words, with two of them
    line = F.struct(*columns)
    hot = by_frequent(sets)
    pivots = hot.groupBy("word").agg(F.min(line).alias("early"), F.max(F.struct("copies", line.alias("line")))["line"].alias("usual"))
    pivots = pivots.select("word", F.explode(F.array_distinct(F.array("early", "usual"))).alias("b")).select("word", "b.*")
    pairs = stored(hot.alias("a").join(pivots.alias("b"), "word").where(fits("a", "b")).select(*ids).distinct(), "pivot_pairs")
    words = lines.where("words is not null").select(F.struct("key", "line_no").alias("id"), "words")
    matched = matches(pairs, words.dropDuplicates(["id"]), "matched")

    # lines without a match so far, with all others
    late = matched.select("id.*", F.lit(True).alias("late"))
    sets = stored(sets.join(late, ["key", "line_no"], "left").withColumn("n", F.when(F.col("late"), -F.col("n")).otherwise(F.col("n"))), "open")
    rare = sets.select("key", "line_no", "n", "parity", F.posexplode("rare").alias("place", "word"))
    rare = rare.select("word", "key", "line_no", "n", "parity", (F.abs("n") - F.col("place")).alias("rest"))
    # counted behind the shuffle, which both sides of the join then share
    rare = rare.withColumn("lines", F.count("*").over(Window.partitionBy("word"))).where("lines > 1")
    hot = by_frequent(sets)
    pairs = [some.where("n > 0").alias("a").join(some.alias("b"), "word").where(fits("a", "b")).select(*ids) for some in (rare, hot)]
    pairs = stored(pairs[0].union(pairs[1]).distinct(), "pairs")
    asked = pairs.select("id.*").union(pairs.select("other.*")).groupBy("key").agg(F.collect_set("line_no").alias("asked"))
    # always a shuffle, so that the plan is the same for every size
    words = own.join(asked.hint("merge"), "key").select("key", "asked", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    words = words.where(F.array_contains("asked", F.col("line_no"))).select(F.struct("key", "line_no").alias("id"), word_set(F.col("line"), ranks).alias("words"))
    matched = matched.union(matches(pairs, stored(words, "words").dropDuplicates(["id"]), "matched_late"))

    late = sets.select("set", "set2", F.struct("key", "line_no").alias("id")).join(matched.withColumn("late", F.lit(True)), "id", "left")
    found = lines.select("key", "line_no", "line_hash", "set", "set2").join(late, ["set", "set2"])
    found = found.where("late or key != id.key or line_no != id.line_no").select("key", "line_no", "line_hash").distinct()
    return found.withColumnRenamed("key", key)


def without_lines(docs: DataFrame, lines: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the given lines (see :func:`later_matches`) taken out of their
    texts. All rows and columns stay; a text may end up empty."""
    gone = lines.groupBy(F.col(key).alias("_of")).agg(F.collect_set(F.struct("line_no", "line_hash")).alias("_gone"))
    stays = lambda line, i: ~F.array_contains("_gone", F.struct(i.alias("line_no"), F.xxhash64(line).alias("line_hash")))
    kept = F.array_join(F.filter(F.split(text, "\n"), stays), "\n")
    joined = docs.join(gone, docs[key] == F.col("_of"), "left")
    return joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept)).select(*docs.columns)
