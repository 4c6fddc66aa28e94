"""Finding benchmark items in documents, with a few words changed, added or left out.

Texts are sequences of words. The CGK embedding walks through a sequence and
writes down the word it stands on; after each step a random bit, chosen by the
step and the word, tells whether it moves on. Two sequences that differ by few
edits get back in step, so their embeddings agree in most places.

Documents are cut into windows whose size follows that of the items, one every
half window, and all windows of the items themselves are indexed. Each of several
repetitions has bits of its own and compares embeddings in a few random places; a
window that agrees in all of them with a window of an item is a candidate. The
candidate's surroundings are then searched for the whole item by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import Words, gather_runs, hash_strings, mix64, split_words, text_blocks

#: Places of the embeddings that a repetition compares.
PLACES = 3


def word_symbols(words: Words) -> np.ndarray:
    """A 64-bit symbol for each word, the same for either case."""
    return hash_strings(pc.utf8_lower(words.types))[words.codes]


def window_size(words: int) -> int:
    """The largest power of two such that an item holds a window at every half window of any text around it."""
    size = 1
    while 3 * size - 1 <= words:
        size *= 2
    return size


def best_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edit distance of ``item`` to a run of words in ``text``, and where
    the run ends (Myers' bit vectors, a bit for each word of the item)."""
    size, where = len(item), {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    up, down, now, best = every, 0, size, (size, 0)
    for at, word in enumerate(text.tolist(), 1):
        same = where.get(word, 0)
        flat = (((same & up) + up) ^ up) | same | down
        more, less = down | (~(flat | up) & every), up & flat
        now += bool(more & top) - bool(less & top)
        more, less = (more << 1) & every, (less << 1) & every
        up, down = less | (~(flat | more) & every), more & flat
        if now < best[0]:
            best = (now, at)
    return best


class ItemIndex:
    """Windows of a block of items, embedded in every repetition."""

    def __init__(self, items: list[np.ndarray], repetitions: int, similarity: float, seed: int = 11):
        self.items, self.similarity, rng = items, similarity, np.random.default_rng(seed)
        sizes = np.array([window_size(len(x)) for x in items])
        self.longest = int(sizes.max())
        salts = rng.integers(0, 2**63, repetitions, dtype=np.uint64)
        self.tables = []  # window size, seed, places, what is known after each place, keys, item and offset of each key
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            counts = np.array([len(items[i]) - size + 1 for i in own])
            item, offset = np.repeat(own, counts), gather_runs(np.zeros(len(own), np.int64), counts)
            flat, begins = np.concatenate([items[i] for i in own]), np.cumsum([0] + [len(items[i]) for i in own[:-1]])
            starts = np.repeat(begins, counts) + offset
            for salt in salts:
                # one place in the first half of each part of the walk: closer ones would often see the same word
                part = max(1, 2 * int(size) // PLACES)
                places = part * np.arange(min(PLACES, 2 * size)) + rng.integers(0, (part + 1) // 2, min(PLACES, 2 * size))
                known: list[np.ndarray] = []
                padded = self.padded(flat)
                keys, _ = self.walk(padded, mix64(padded ^ salt), starts, int(size), places, known, learn=True)
                order = np.argsort(keys, kind="stable")
                self.tables.append((int(size), salt, places, known, keys[order], item[order], offset[order]))

    def padded(self, text: np.ndarray) -> np.ndarray:
        return np.append(text, np.zeros(self.longest, np.uint64))

    @staticmethod
    def walk(text: np.ndarray, moves: np.ndarray, starts: np.ndarray, size: int, places: np.ndarray, known: list, learn: bool = False):
        """Hash of the words that the windows' embeddings have in ``places``, for
        windows that still agree with some item, and which windows these are."""
        left, at, keys = np.arange(len(starts)), starts.astype(np.int64), np.zeros(len(starts), np.uint64)
        for step in range(int(places[-1]) + 1):
            if step and step % 64 == 0:
                moves = mix64(moves)
            inside = at < starts[left] + size
            if step in places:
                keys = mix64(keys ^ np.where(inside, text[at], 0).astype(np.uint64))
                short, number = (keys >> np.uint64(48)).astype(np.int64), int(np.searchsorted(places, step))
                if learn:
                    known.append(np.bincount(short, minlength=1 << 16) > 0)
                else:
                    going = known[number][short]
                    left, at, keys, inside = left[going], at[going], keys[going], inside[going]
            at = at + (((moves[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64) & inside)
        return keys, left

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Distinct ``item, begin``: where items may begin, to within half a window."""
        out, padded, salted = [], self.padded(text), None
        for size, salt, places, known, keys, item, offset in sorted(self.tables, key=lambda t: t[1]):
            if salt != salted:  # all window sizes of a repetition share its random bits
                salted, moves = salt, mix64(padded ^ salt)
            starts = np.arange(0, len(text), max(1, size // 2))
            found, window = self.walk(padded, moves, starts, size, places, known)
            low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
            hit = gather_runs(low, high - low)
            begin = np.repeat(starts[window], high - low) - offset[hit]
            out.append(np.stack([item[hit], begin // max(1, size // 2) * max(1, size // 2)], 1))
        return np.unique(np.concatenate(out), axis=0) if out else np.zeros((0, 2), np.int64)

    def find(self, text: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``row, item, last word, distance`` of the items in the texts; the best place of each in a row."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        ends = np.searchsorted(rows, rows, "right") if len(rows) else rows
        for number, begin in self.candidates(text).tolist():
            item = self.items[number]
            allowed = int((1 - self.similarity) * len(item) + 1e-9)
            room = allowed + window_size(len(item)) // 2
            middle = min(max(begin + len(item) // 2, 0), len(text) - 1)
            row = int(rows[middle])
            first = max(begin - room, int(np.searchsorted(rows, row)))
            distance, end = best_distance(item, text[first : min(begin + len(item) + room, int(ends[middle]))])
            if distance <= allowed:
                place = (distance, first + end - 1 - int(np.searchsorted(rows, row)))
                best[row, number] = min(best.get((row, number), place), place)
        return [(row, number, last, distance) for (row, number), (distance, last) in sorted(best.items())]


def find_items(
    docs: DataFrame,
    items: DataFrame,
    similarity: float = 0.8,
    repetitions: int = 12,
    min_words: int = 5,
    block: int = 2000,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``key, item_key, last_word, distance`` for each document and item found in it.

    An item counts as found when a run of the document's words turns into it with
    at most ``(1 - similarity)`` edits for each of its words. ``last_word`` is the
    position of the run's last word, from 0; of several runs the closest counts.
    Exact copies are always found, others with a probability that grows with
    ``repetitions``. Items of fewer than ``min_words`` words are left out, since
    they occur by chance; null texts have no words. Repeated rows give repeated results.

    Items are looked up in blocks of about ``block``, each with a pass over the documents.
    """
    spark = docs.sparkSession
    own = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    asked = items.select(items[item_key].alias("item"), items[item_text].alias("text")).where("text is not null").distinct()
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, {item_key} {items.schema[item_key].dataType.simpleString()}, last_word long, distance long"
    found, blocks = spark.createDataFrame([], schema), -(-asked.count() // block)
    for number in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        words = split_words(pa.array([r["text"] for r in some], pa.string()))
        pieces = np.split(word_symbols(words), np.searchsorted(words.rows, np.arange(1, len(some))))
        long_enough = [i for i, p in enumerate(pieces) if len(p) >= min_words]
        names, symbols = [some[i]["item"] for i in long_enough], [pieces[i] for i in long_enough]
        if names:
            found = found.unionByName(own.mapInArrow(_search(names, symbols, repetitions, similarity, schema), schema))
    return found


def _search(names: list, symbols: list[np.ndarray], repetitions: int, similarity: float, schema: str):
    columns = [part.split(" ")[0] for part in schema.split(", ")]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for part in text_blocks(batches):
            index = index or ItemIndex(symbols, repetitions, similarity)
            words = split_words(part.column("text"))
            hits = index.find(word_symbols(words), words.rows)
            if hits:
                row, item, last, distance = zip(*hits, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(row)), pa.array([names[i] for i in item]), pa.array(last, pa.int64()), pa.array(distance, pa.int64())], columns
                )

    return search
