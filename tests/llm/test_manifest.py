"""The hash tree against a plain version."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from batchwise.llm import manifest

RNG = random.Random(4)


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings from bottom to top."""
    proofs, level, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [level[j] for j in run if j != i]
        owners = [[x for i in run for x in owners[i]] for run in runs]
        level = [h(*(level[i] for i in run)) for run in runs]
    return level[0], proofs


def check(spark, sizes, scratch):
    rows = [(g, RNG.randrange(10**12), h(str(RNG.random()))) for g, n in sizes.items() for _ in range(n)]
    table = spark.createDataFrame(RNG.sample(rows, len(rows)), "group string, key long, leaf string")
    found = manifest.build_manifest(table, scratch).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path")))
    found = found.withColumn("forged", manifest.fold(F.lit("x"), F.col("path"))).collect()
    names = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in sorted(r for r in rows if r[0] == g)]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    want = {}
    for g, top in zip(names, tops, strict=True):
        for row, proof in zip(sorted(r for r in rows if r[0] == g), trees[g][1], strict=True):
            want[row[2]] = (trees[g][0], root, "".join(proof + top))
    assert {r.leaf: (r.subroot, r.root, "".join(s.left + s.right for s in r.path)) for r in found} == want
    assert all(r.folded == root != r.forged for r in found)


def test_groups_of_all_sizes(spark, scratch):
    sizes = {None: 1, "": 2, "a": 16, "é": 17, "Z": 300, "z": 257} | {f"g{i}": 1 + i % 3 for i in range(20)}
    check(spark, sizes, f"{scratch}/a")


def test_few_groups(spark, scratch):
    check(spark, {"a": 40}, f"{scratch}/a")
    check(spark, {"a": 1, "b": 1}, f"{scratch}/b")
    check(spark, {"a": 1}, f"{scratch}/c")


def test_odd_rows(spark, odd, scratch):
    leaves = odd.select(F.col("key").alias("group"), F.col("doc_id").alias("key"), manifest.leaf_hash(F.col("doc_id"), F.col("text")).alias("leaf"))
    assert {r.key: r.leaf for r in leaves.collect() if r.key in (1, 2)} == {1: h("1:1-"), 2: h("1:20:")}
    assert manifest.build_manifest(leaves, f"{scratch}/a").where(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == odd.count()
    assert manifest.build_manifest(leaves.limit(0), f"{scratch}/b").count() == 0
