import random
from collections import defaultdict

import pyarrow as pa

from batchwise.operators import pair_sums
from batchwise.operators.similarity import item_similarity

RNG = random.Random(5)


def plain_sums(rows):
    users, sums = defaultdict(list), defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for user, item, rating in rows:
        users[user].append((item, rating))
    for rated in users.values():
        for a, x in rated:
            for b, y in rated:
                if a < b:
                    for k, value in enumerate((x * x, y * y, x * y, 1)):
                        sums[a, b][k] += value
    return {pair: tuple(v) for pair, v in sums.items()}


def some_rows():
    keys = {(RNG.randrange(40), int(RNG.paretovariate(0.7)) % 90 - 5) for _ in range(1500)}
    return [(user, item, RNG.randrange(11) / 2) for user, item in sorted(keys)] + [(99, 7, 1.0)]


def test_sums_equal_those_of_all_pairs(spark):
    rows = some_rows()
    found = pair_sums.pair_moments(spark.createDataFrame(rows, "user_id long, item_id long, rating double")).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == plain_sums(rows) and len(found) == len(plain_sums(rows))


def test_slices_do_not_cut_sums(monkeypatch):
    monkeypatch.setattr(pair_sums, "AT_ONCE", 37)
    rows, baskets = some_rows(), defaultdict(list)
    raters = defaultdict(int)
    for _, item, _ in rows:
        raters[item] += 1
    for user, item, rating in rows:
        baskets[user].append({"n_raters": raters[item], "item_id": item, "rating": rating})
    ordered = [sorted(b, key=lambda e: (-e["n_raters"], -e["item_id"])) for b in baskets.values()]
    dealt = pa.Table.from_batches(pair_sums.deal_baskets([pa.RecordBatch.from_pydict({"basket": ordered})], 3))
    found = []
    for block in range(3):
        own = dealt.filter(pa.array(dealt["block"].to_numpy() == block))
        found += [tuple(r.values()) for b in pair_sums.sum_pairs(own.to_batches(), 3) for r in b.to_pylist()]
    assert {r[:2]: r[2:] for r in found} == plain_sums(rows) and len(found) == len(plain_sums(rows))


def test_pairs_are_not_shuffled(spark, capsys):
    ratings = spark.range(40).selectExpr("id user_id", "explode(sequence(1L, 300L)) item_id", "1.0D rating")
    similarities = item_similarity(ratings)
    similarities.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line and "item1" in line]
    assert similarities.count() == 300 * 299 // 2
