"""Token ids in binary shards with constant-time access by document key.

A shard is two files. ``.ids`` holds the ids of its documents one after the
other, as unsigned little-endian integers of 16 bits, or of 32 where the
vocabulary needs them. ``.index`` (numpy ``.npz``) holds the keys in file
order, where each document ends, and a minimal perfect hash over the keys:

* each level is a bit array; a key that meets no other key in a level owns the
  bit it hashes to, the rest go on to the next level;
* a key's slot is the number of bits set before its own;
* a slot stores the document's position and a 32-bit fingerprint of its key,
  so an unknown key is taken for a stored one once in 2^32 lookups.

Shards are ranges of ascending keys. ``manifest`` (Parquet) lists them and is
written last, so it names complete files only.
"""

from __future__ import annotations

import io
import os
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.llm.shared_files import new_name, open_folder
from batchwise.llm.texts import RunCache, gather_runs, mix64, split_words, text_blocks

#: Ids that a reader holds at once; a longer document is read on its own.
READ_IDS = 2 << 20


class WordEncoder:
    """Ids from the tokenizers library for vocabularies that drop white space,
    where every word can be encoded on its own.

    Spark already runs a task for each core, so the library's own threads are off
    unless the environment asks for them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.size = self.library.get_vocab_size()
        self.cache = RunCache(
            lambda words: [struct.pack(f"<{len(ids)}i", *ids) for ids in (e.ids for e in self.library.encode_batch_fast(words, add_special_tokens=False))]
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        words = split_words(texts)
        ids, lengths = self.cache.runs(words.types.to_pylist())
        starts, sizes = (np.cumsum(lengths) - lengths)[words.codes], lengths[words.codes]
        return ids[gather_runs(starts, sizes)], np.bincount(words.rows, sizes, len(texts)).astype(np.int64)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class PerfectHash:
    """Maps n distinct 64-bit keys to the slots 0 to n - 1."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes  # 64-bit words of all levels; words per level
        counts = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray, room: float = 2.0) -> PerfectHash:
        levels = []
        while len(keys):
            words = int(len(keys) * room) // 64 + 1
            at = mix64(keys + np.uint64(len(levels))) % np.uint64(words * 64)
            alone = np.bincount(at.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), np.array([len(x) for x in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for some keys that were not built in."""
        out, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.sizes):
            at = (mix64(keys[left] + np.uint64(level)) % np.uint64(words * 64)).astype(np.int64)
            word, bit = self.bits[first + at // 64], (at % 64).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[first + at // 64] + lower)[hit]
            left, first = left[~hit], first + words
        return out


def hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix64(keys.astype(np.int64).view(np.uint64))


class Shard:
    """One shard's files, for reading by key or in file order."""

    def __init__(self, folder: str, name: str):
        self.files, path = open_folder(folder)
        self.path = f"{path}/{name}"
        with self.files.open_input_file(f"{self.path}.index") as f:
            index = np.load(io.BytesIO(f.read()))
            self.keys, self.present, self.ends, self.width = (index[x] for x in ("keys", "present", "ends", "width"))
            self.hash = PerfectHash(index["bits"], index["sizes"])
            self.prints, self.positions = index["prints"], index["positions"]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position in the shard of the (first) document with each key; -1 if there is none."""
        hashed = hash_keys(keys)
        slots = self.hash.slots(hashed)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == (hashed[known] >> np.uint64(32)).astype(np.uint32)
        return np.where(known, self.positions[np.where(known, slots, 0)] if len(self.positions) else -1, -1)

    def read(self, first: int, last: int) -> list[np.ndarray]:
        """Ids of the documents at positions ``first`` to ``last - 1``."""
        begin, width = int(self.ends[first - 1]) if first else 0, int(self.width)
        with self.files.open_input_file(f"{self.path}.ids") as f:
            f.seek(begin * width)
            ids = np.frombuffer(f.read((int(self.ends[last - 1]) - begin) * width), f"<u{width}")
        return np.split(ids, self.ends[first : last - 1] - begin)


def _write_shard(folder: str, make_encoder: Callable, end_id: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, name = make_encoder(), new_name("shard")
    files, path = open_folder(folder)
    width = 2 if max(encode.size, end_id + 1) <= 1 << 16 else 4
    keys, sizes, out = [], [], None
    for block in text_blocks(batches, "text"):
        if out is None:
            files.create_dir(path, recursive=True)
            out = files.open_output_stream(f"{path}/{name}.ids")
        ids, counts = encode(block.column("text"))
        out.write(np.insert(ids, np.cumsum(counts), end_id).astype(f"<u{width}").tobytes())
        keys.append(block.column("key"))
        sizes.append(counts + 1)
    if out is None:
        return
    out.close()
    column, ends = pa.chunked_array(keys).combine_chunks(), np.cumsum(np.concatenate(sizes))
    present = column.is_valid().to_numpy(zero_copy_only=False)
    values = column.fill_null(0).to_numpy().astype(np.int64)
    stored, position = np.unique(values[present], return_index=True)
    position, hashed = np.flatnonzero(present)[position], hash_keys(stored)
    table = PerfectHash.build(hashed)
    slots = table.slots(hashed)
    prints, positions = np.zeros(len(slots), np.uint32), np.zeros(len(slots), np.int64)
    prints[slots], positions[slots] = (hashed >> np.uint64(32)).astype(np.uint32), position
    index = io.BytesIO()
    np.savez(index, keys=values, present=present, ends=ends, width=width, bits=table.bits, sizes=table.sizes, prints=prints, positions=positions)
    with files.open_output_stream(f"{path}/{name}.index") as f:
        f.write(index.getvalue())
    yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "name": [name], "documents": [len(ends)], "ids": [int(ends[-1])]})


def write_token_store(
    docs: DataFrame, folder: str, make_encoder: Callable, end_id: int, key: str = "doc_id", text: str = "text"
) -> str:
    """Encode every whole text of ``docs`` and write it under ``folder``, a new
    folder that all machines reach, in ascending order of the integer ``key``.

    ``make_encoder()`` gives an encoder in a task, such as :class:`WordEncoder`.
    Each document ends with ``end_id``; a null or empty text has that id only.
    Rows with a null key come first and are read in order only; of rows with
    equal keys, keyed access finds the first.
    """
    (
        docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _write_shard(folder, make_encoder, end_id, batches), "shard long, name string, documents long, ids long")
        .write.parquet(f"{folder}/manifest")
    )
    return folder


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """``key, start, n_tokens, ids`` of every document of a store: ``start`` counts
    the ids of all documents before it, ``ids`` are little-endian unsigned 32-bit.

    Each document is fetched through the index by its key.
    """
    shards = spark.read.parquet(f"{folder}/manifest")
    totals = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    shards = shards.select("name", F.coalesce(F.sum("ids").over(totals), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in ((r["name"], r["start"]) for b in batches for r in b.to_pylist()):
            shard, first = Shard(folder, name), 0
            begins = np.concatenate([[0], shard.ends[:-1]])
            while first < len(shard.ends):
                last = max(first + 1, int(np.searchsorted(shard.ends, begins[first] + READ_IDS, "right")))
                keys, present = shard.keys[first:last], shard.present[first:last]
                at = np.where(present, shard.find(keys), np.arange(first, last))
                if (shard.keys[at] != keys).any():
                    raise ValueError(f"the index of {name} leads to other documents")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=~present),
                        pa.array(start + begins[first:last]),
                        pa.array(shard.ends[first:last] - begins[first:last]),
                        pa.array([x.astype("<u4").tobytes() for x in shard.read(first, last)], pa.binary()),
                    ],
                    ["key", "start", "n_tokens", "ids"],
                )
                first = last

    return shards.repartition(max(1, shards.count())).mapInArrow(read, "key long, start long, n_tokens long, ids binary")
