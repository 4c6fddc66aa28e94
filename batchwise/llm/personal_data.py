"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail and IP addresses, card numbers and telephone numbers are found by their
form. They are the seeds of a search for identifiers of unknown form. Every word
with a digit or an @ is an instance; the one or two words before it are patterns.
Patterns and instances rate each other in turns:

* a pattern's confidence is the mean score of its distinct instances;
* an instance's score is the confidence of its best pattern that has enough
  support, and 1 for seeds.

Instances that trusted patterns point to are reported as well. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Forms of personal data. Quantifiers are possessive, and matches begin only where
#: a run of characters does, which finds the same spans in time linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Words with a digit or an @. Those with five digits or more may be identifiers.
INSTANCE = r"(?<![^ \t-\r])[A-Za-z#(_.-]*+[0-9@][A-Za-z0-9()@._/-]*+"
DIGITS = "[^0-9]"
CONTEXT = 80


def spans(text: Column, pattern: str) -> Column:
    """For each match of ``pattern``: the length of the text since the last match,
    the end of that text, and the match."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(CONTEXT)).alias("before")))
    both = F.arrays_zip(gaps.alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.filter(both, lambda x: x["found"].isNotNull())


def valid(kind: Column, found: Column) -> Column:
    """Whether a match holds what its kind demands besides its form."""
    digits = F.regexp_replace(found, DIGITS, "")
    count = F.length(digits)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return (
        F.when(kind == "ip", found.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", count.between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", count.between(9, 15))
        .otherwise(True)
    )


def trusted_patterns(edges: DataFrame, rounds: int, confidence: float, support: int, stored) -> DataFrame:
    """``pattern, confidence`` of the patterns to trust, from distinct edges
    ``pattern, instance, seed``."""
    scores = edges.select("instance", F.col("seed").cast("double").alias("score")).groupBy("instance").agg(F.max("score").alias("score"))
    for turn in range(rounds):
        rated = edges.join(scores, "instance").groupBy("pattern").agg(F.avg("score").alias("confidence"), F.sum("score").alias("support"))
        patterns = stored(rated.where((F.col("confidence") >= confidence) & (F.col("support") >= support)).drop("support"), f"patterns_{turn}")
        reached = edges.join(patterns, "pattern", "left").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("confidence", F.lit(0.0))))
        scores = reached.groupBy("instance").agg(F.max("score").alias("score"))
    return patterns


def find_personal_data(
    docs: DataFrame, folder: str, rounds: int = 3, confidence: float = 0.7, support: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, spans`` for every row of ``docs``: an array of ``order, start, end,
    kind``, sorted, where start and end are code points and end is exclusive.

    Kinds are email, ip, card and phone, in this order, and last ``id`` for
    identifiers found by context, which never overlap the others. A pattern is
    trusted from a mean score of ``confidence`` and a total score of ``support``.
    A null text has no spans. Repeated rows give repeated results. ``folder`` takes
    intermediate tables and must be new and reachable by all machines.
    """
    spark, body = docs.sparkSession, docs[text]

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    numbered = body.rlike("[0-9]")
    tried = {kind: F.when(body.contains(HINTS[kind]) & (numbered | F.lit(kind == "email")), spans(body, p)) for kind, p in PATTERNS.items()}
    tried["instance"] = F.when(numbered, spans(body, INSTANCE))
    rows = stored(docs.select(docs[key].alias("key"), F.monotonically_increasing_id().alias("row"), *[c.alias(k) for k, c in tried.items()]), "matches")

    kinds = [F.struct(F.lit(i).alias("order"), F.lit(k).alias("kind"), F.coalesce(k, F.array()).alias("all")) for i, k in enumerate(tried)]
    flat = rows.select("row", F.explode(F.array(*kinds)).alias("of")).select("row", "of.order", "of.kind", F.posexplode("of.all").alias("n", "match"))
    flat = flat.select("row", "order", "kind", "n", F.col("match.found").alias("found"), F.col("match.gaps.gap").alias("gap"), F.col("match.gaps.before").alias("before"))
    so_far = Window.partitionBy("row", "order").orderBy("n")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    flat = flat.withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).where(valid(F.col("kind"), F.col("found")))
    flat = stored(flat.select("row", "order", "start", "end", "kind", "n", "found", "before"), "spans")

    base, instances = flat.where("kind != 'instance'"), flat.where("kind = 'instance'").drop("kind")
    known = base.select("row", F.col("start").alias("s"), F.col("end").alias("e"))
    overlaps = (instances["row"] == known["row"]) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end"))
    seeds = instances.join(known, overlaps, "left_semi").select("row", "start", F.lit(True).alias("seed"))
    words = F.split(F.btrim(F.concat(F.when(F.col("n") == 0, "").otherwise("<id> "), F.lower("before"))), "[ \\t-\\r]+")
    last = lambda n: F.array_join(F.slice(words, F.greatest(F.size(words) - n + 1, F.lit(1)), F.lit(n)), " ")
    instances = instances.join(seeds, ["row", "start"], "left").select(
        "row", "order", "start", "end", "found", F.coalesce("seed", F.lit(False)).alias("seed"), F.explode(F.array_distinct(F.array(last(1), last(2)))).alias("pattern")
    )
    instances = stored(instances, "instances")
    edges = instances.groupBy("pattern", F.col("found").alias("instance")).agg(F.max("seed").alias("seed"))
    patterns = trusted_patterns(stored(edges, "edges"), rounds, confidence, support, stored)
    several = F.length(F.regexp_replace("found", DIGITS, "")) >= 5
    more = instances.where(~F.col("seed") & several).join(patterns, "pattern", "left_semi").select("row", "order", "start", "end", F.lit("id").alias("kind")).distinct()

    every = base.select("row", "order", "start", "end", "kind").unionByName(more)
    every = every.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("order", "start", "end", "kind"))).alias("spans"))
    return rows.select("key", "row").join(every, "row", "left").select(F.col("key").alias(key), F.coalesce("spans", F.array()).alias("spans"))
