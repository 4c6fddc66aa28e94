"""Queries over the test tables against plain Python."""

import os
import re
import zlib
from hashlib import sha256

import pandas as pd
import pytest
from test_manifest import h, plain_tree
from test_ranked_search import plain_search

from batchwise.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else pytest.skip("no such copy of the tables")


def rows(folder, name):
    table = pd.read_parquet(f"{folder}/{name}.parquet", dtype_backend="pyarrow")
    return [{k: None if pd.isna(v) else v for k, v in r.items()} for r in table.to_dict("records")]


def test_benchmark_search(spark, folder):
    docs, items = [(r["doc_id"], r["text"]) for r in rows(folder, "documents")], [(r["item_id"], r["text"]) for r in rows(folder, "benchmark")]
    found = queries.benchmark_search(spark, folder)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    items = [i for i in items if i[0] is not None]
    assert {tuple(r) for r in found.where("item_id is not null").collect()} == plain_search(docs, items)


def test_document_fingerprints(spark, folder):
    docs = sorted((r["doc_id"], r["text"] or "") for r in rows(folder, "documents"))
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    assert len(found) == len(docs)
    for i, (key, text) in enumerate(docs):
        half, after = len(text) // 2, docs[(i + 1) % len(docs)][1]
        edited = text[: len(text) - half] + after[:half]
        assert (found[key].n_chars, found[key].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= found[key].near_edited <= 1 and 0 <= found[key].near_next <= 1
    prints = {}
    assert all(prints.setdefault(text, found[key].fingerprint) == found[key].fingerprint for key, text in docs)
    assert len(set(prints.values())) > 0.95 * len(prints)


def test_document_manifest(spark, folder):
    docs, groups = rows(folder, "documents"), {}
    leaf = lambda r, text: h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r["doc_id"], r["source"], r["lang"], r["n_chars"], text)])
    for r in sorted(docs, key=lambda r: r["doc_id"]):
        groups.setdefault(r["source"], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf(r, r["text"]) for r in groups[g]]) for g in names]
    root, tops = plain_tree([t[0] for t in trees])
    found = {r.doc_id: r for r in queries.document_manifest(spark, folder).collect()}
    assert len(found) == len(docs)
    for name, (subroot, proofs), top in zip(names, trees, tops, strict=True):
        for r, proof in zip(groups[name], proofs, strict=True):
            got, text = found[r["doc_id"]], r["text"]
            changed = zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 and text is not None and re.search("[A-Z]", text) is not None
            assert (got.leaf, got.subroot, got.root, got.proof_sha256) == (leaf(r, text), subroot, root, h(*proof, *top))
            assert got.verified == (got.folded_root == root) == (not changed)
