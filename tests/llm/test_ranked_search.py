"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from batchwise.llm import ranked_search

RNG = random.Random(6)
WORDS = ["".join(RNG.choice("abcdeé1") for _ in range(RNG.randrange(1, 5))) for _ in range(400)]


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, k=20):
    held = {key: Counter(terms(text)) for key, text in docs if terms(text)}
    n, length = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for key, c in held.items():
            m = 75 + 25 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores.append((-score, key))
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize(("short", "stretch"), [(4096, 4096), (60, 50), (0, 300)])
def test_equals_scoring_everything(spark, scratch, short, stretch):
    text = lambda n: RNG.choice(" ,\n").join(RNG.choice(WORDS[: RNG.choice([5, 60, 400])]) for _ in range(n))
    docs = [(i * 7 % 901, text(RNG.randrange(0, 60))) for i in range(900)] + [(1000, None), (1001, " -- "), (1002, "Ab É x\x00y\x85z")]
    docs += [(2000 + i, docs[5][1]) for i in range(40)]  # equal scores
    items = [(i, text(12)) for i in range(30)] + [(50, docs[5][1]), (51, None), (52, ""), (53, "AB ab x y\x85Z É"), (54, "unheard-of")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    index = ranked_search.index_documents(table, f"{scratch}/index")
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"), f"{scratch}/items", short=short, stretch=stretch).collect()
    assert {tuple(r) for r in found} == plain_search(docs, items) and len(found) > 500


def test_odd_rows(spark, odd, scratch):
    items = spark.createDataFrame([("a", "WORD lorem"), (None, "key")], "item_id string, text string")
    found = ranked_search.search(ranked_search.index_documents(odd, f"{scratch}/a"), items, f"{scratch}/b").collect()
    assert [(r["item"], r["rank"], r["key"]) for r in found if r["item"]] == [("a", 1, 6), ("a", 2, 4)]
    assert {r["key"] for r in found if r["item"] is None} == {None}
    empty = ranked_search.index_documents(odd.limit(0), f"{scratch}/c")
    assert ranked_search.search(empty, items, f"{scratch}/d").count() == 0
    assert ranked_search.search(ranked_search.index_documents(odd, f"{scratch}/e"), items.limit(0), f"{scratch}/f").count() == 0
