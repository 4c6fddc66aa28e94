"""Fingerprints against exact similarities of small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from batchwise.llm import fingerprints

RNG = random.Random(3)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(6)) for _ in range(400)]


def generalised_jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_likeness_is_near_the_generalised_jaccard_similarity(spark):
    # frequent words with high counts, and a growing share of words in common
    texts = ["the of " * 30 + " ".join(RNG.choice(WORDS[j * 20 :]) for _ in range(600)) for j in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs, samples=512).collect()}
    for i, text in enumerate(texts):
        after = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i].near_edited == pytest.approx(generalised_jaccard(text, edited), abs=0.09)
        assert found[i].near_next == pytest.approx(generalised_jaccard(text, after), abs=0.09)


def test_neighbours_are_found_across_buckets(spark):
    # ids with gaps, in buckets of a few texts each
    rows = [(k, f"text {k}") for k in RNG.sample(range(-(10**15), 10**15), 200)]
    table = spark.createDataFrame(rows, "place long, text string").repartition(5)
    found = fingerprints.with_next(table, bucket_chars=100).where("not guest").collect()
    order = sorted(rows)
    assert len({r.bucket for r in found}) > 10
    assert {r.place: r.next_text for r in found} == {k: order[(i + 1) % 200][1] for i, (k, _) in enumerate(order)}


def test_odd_rows(spark, odd):
    found = fingerprints.fingerprint_edits(odd).collect()
    assert len(found) == odd.count()
    prints = {r.doc_id: r["print"] for r in found}
    assert prints[1] == prints[2] == prints[3] != prints[4]
    assert [r.near_next for r in found if r.doc_id == 1] == [1.0]
    assert fingerprints.fingerprint_edits(odd.limit(0)).count() == 0
    alone = fingerprints.fingerprint_edits(odd.where("doc_id = 4")).first()
    assert (alone.near_next, alone.edited_sha256) == (1.0, hashlib.sha256(b"wowo").hexdigest())
