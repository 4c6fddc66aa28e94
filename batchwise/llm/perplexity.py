"""Quality rules: simple text statistics and n-gram perplexity.

Two models for each language are learned from all documents. The first spells
words: Spark counts character n-grams and estimates interpolated modified
Kneser-Ney probabilities, order by order. Words are spelled between a start and an
end mark, so each distinct word of a block is spelled once.

The second predicts each word from the word before it. Its counts of word pairs
are smoothed with those of single words, and these with the spelling, which also
gives words that occur nowhere else their probability. A text is left out of the
counts that it is scored with; else its own pairs would vouch for it. The
perplexity is that of this model.

The models are stored as sorted hash arrays: for each n-gram, in order of its
hash, the logarithm of its probability and of the weight that it gives
to shorter histories; for each word and pair, its count. The arrays are cut into parts by hash. A task holds
a few parts at a time, so its memory does not grow with the model, and goes through the counts once for each block of text.

A document is rejected when its spelling lies outside the band of its language, or
its perplexity above it; a low perplexity only shows that a text has copies. The
band's limits are the quartiles of the language's values, moved outwards by a
multiple of their distance; for texts shorter than usual, whose means vary more,
the band is wider. A document is also rejected when its words follow each other no
better than in random order, while the order of other texts in its language shows.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.shared_files import open_folder
from batchwise.llm.texts import Words, gather_runs, hash_strings, mix64, split_words, text_blocks
from batchwise.session import cut_lineage

START, END = 2, 3
SHARD_ROWS = 1 << 20
#: Occurrences that the smoothing of a word's count with its spelling, and of a pair's with its word, is worth.
PRIOR = 30.0
WORD, LINE_WORDS = r"[^ \t-\r]", 8
#: Bits kept of a context's hash: those of the part that it is counted in, then the upper and lower ones of its place there.
#: A context is taken for one of n others with a chance of n / 2^38.
PART_BITS, UPPER_BITS, LOWER_BITS = 12, 10, 16
UNUSED_BITS = np.uint64(64 - PART_BITS - UPPER_BITS - LOWER_BITS)
#: Contexts that a task gathers before it passes their counts on.
GATHERED = 1 << 20


# ---------------------------------------------------------------- n-grams of words


class Spelling:
    """Character n-grams of the distinct (language, word) pairs of a block.

    ``grams(k)`` hashes, for each character to predict, the k characters that end
    with it; ``histories(k)`` the k characters before it.
    """

    def __init__(self, words: list[str], order: int, language: np.ndarray):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        text = (chr(START) * (order - 1)).join(["", *(w + chr(END) for w in words)])
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.at = gather_runs(np.cumsum(self.sizes + order - 1) - self.sizes, self.sizes)
        self.seed = np.repeat(language, self.sizes)

    def grams(self, k: int, back: int = 0) -> np.ndarray:
        out = self.seed + np.uint64(k)
        for j in range(k):
            out = mix64(out ^ self.codes[self.at - back - j])
        return out

    def histories(self, k: int) -> np.ndarray:
        return self.grams(k, back=1)


def language_seed(names: pa.Array) -> np.ndarray:
    """A hash for each language name."""
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(n or "") & ~0xFF for n in names.to_pylist()], np.uint64)


def _language_words(block: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Distinct pairs of language and word: language code, word code; language
    names; and the pair of each word of the block."""
    spoken = pc.fill_null(block.column("language"), "").dictionary_encode()
    own = spoken.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.rows]
    pairs, each = np.unique(own * len(words.types) + words.codes, return_inverse=True)
    return pairs // max(len(words.types), 1), pairs % max(len(words.types), 1), spoken.dictionary, each


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """``language, gram, n``: how often each run of ``order`` characters occurs in
    the spelled words of all texts (columns ``language`` and ``text``)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block.column("text"))
            language, word, names, each = _language_words(block, words)
            if not len(word):
                continue
            spelled = Spelling(words.types.take(pa.array(word)).to_pylist(), order, language.astype(np.uint64) << np.uint64(8))
            weight = np.repeat(np.bincount(each, minlength=len(word)), spelled.sizes)
            _, first, same = np.unique(spelled.grams(order), return_index=True, return_inverse=True)
            window = spelled.codes[spelled.at[first][:, None] + np.arange(1 - order, 1)].astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    names.take(pa.array(np.repeat(language, spelled.sizes)[first])),
                    pa.array(np.ascontiguousarray(window).view(f"U{order}").ravel().tolist(), pa.string()),
                    pa.array(np.bincount(same, weight).astype(np.int64)),
                ],
                ["language", "gram", "n"],
            )

    return docs.mapInArrow(count, "language string, gram string, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- the model


def estimate(counts: DataFrame, order: int) -> DataFrame:
    """``language, gram, chance, back``: interpolated modified Kneser-Ney estimates.

    ``chance`` is a gram's last character given the ones before it; ``back`` the
    weight of the shorter history after the whole gram (1 if nothing followed it).
    Below the highest order, a gram counts once for each character seen before it.
    """
    levels = {order: cut_lineage(counts)}
    for k in range(order - 1, 0, -1):
        shorter = levels[k + 1].select("language", F.substring("gram", 2, k).alias("gram"))
        levels[k] = cut_lineage(shorter.groupBy("language", "gram").agg(F.count("*").alias("n")))
    lower, out = None, None
    for k in range(1, order + 1):
        grams = levels[k].withColumn("history", F.substring("gram", 1, k - 1))
        with_count = lambda c: F.count_if(F.col("n") == c).cast("double")
        y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
        # a small corpus may lack some counts of counts: the discount is then half the count
        raw = lambda c: c - (c + 1) * y * F.try_divide(F.col(f"n{c + 1}"), F.col(f"n{c}"))
        cut = lambda c: F.least(F.greatest(F.coalesce(raw(c), F.lit(c / 2)), F.lit(0.1)), F.lit(c - 0.1))
        discounts = grams.groupBy("language").agg(*[with_count(c).alias(f"n{c}") for c in (1, 2, 3, 4)], F.count("*").alias("kinds"))
        discounts = discounts.select("language", "kinds", *[cut(c).alias(f"d{c}") for c in (1, 2, 3)])
        taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        grams = grams.join(discounts, "language").withColumn("taken", taken)
        histories = grams.groupBy("language", "history").agg(F.sum("n").alias("all"), (F.sum("taken") / F.sum("n")).alias("back"))
        grams = grams.join(histories, ["language", "history"])
        if k == 1:
            chance = (F.col("n") - F.col("taken")) / F.col("all") + F.col("back") / (F.col("kinds") + 1)
            level = grams.select("language", "gram", chance.alias("chance"))
        else:
            shorter = lower.select("language", F.col("gram").alias("rest"), F.col("chance").alias("before"))
            grams = grams.withColumn("rest", F.substring("gram", 2, k - 1)).join(shorter, ["language", "rest"])
            chance = (F.col("n") - F.col("taken")) / F.col("all") + F.col("back") * F.col("before")
            level = grams.select("language", "gram", chance.alias("chance"))
        weights = histories.select("language", F.col("history").alias("gram"), "back")
        if out is not None:  # the histories of this order are grams of the last one, or runs of start marks
            out[-1] = out[-1].join(weights, ["language", "gram"], "full")
        lower = cut_lineage(level)
        out = [*(out or []), lower]
    out[-1] = out[-1].withColumn("back", F.lit(None).cast("double"))
    whole = out[0]
    for level in out[1:]:
        whole = whole.unionByName(level)
    return whole


def store_model(model: DataFrame, folder: str) -> int:
    """Write the model's sorted hash arrays under ``folder``; returns the number of shards, 0 without rows."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = language_seed(b.column("language"))
            grams = b.column("gram").to_pylist()
            sizes = np.fromiter(map(len, grams), np.int64, len(grams))
            codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).astype(np.uint64)
            ends, out = np.cumsum(sizes), out + sizes.astype(np.uint64)
            for j in range(int(sizes.max(initial=0))):
                longer = sizes > j
                out[longer] = mix64(out[longer] ^ codes[ends[longer] - 1 - j])
            log = lambda name: np.log(b.column(name).to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.float32)
            back = np.nan_to_num(log("back"), nan=0.0)  # nothing followed: all weight stays with shorter histories
            yield pa.RecordBatch.from_arrays([pa.array(out.view(np.int64)), pa.array(log("chance")), pa.array(back)], ["hash", "chance", "back"])

    rows = cut_lineage(model.mapInArrow(hashed, "hash long, chance float, back float"))
    count = rows.count()
    shards = count // SHARD_ROWS + 1
    (
        rows.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "hash")
        .write.partitionBy("shard")
        .parquet(folder)
    )
    return shards if count else 0


class StoredModel:
    """Reads a stored model shard by shard; the last few shards stay in memory."""

    def __init__(self, folder: str, shards: int, keep: int = 4):
        self.folder, self.shards, self.keep = folder, shards, keep
        self.held: OrderedDict[int, list[np.ndarray]] = OrderedDict()

    def shard(self, number: int) -> list[np.ndarray]:
        if number not in self.held:
            if len(self.held) >= self.keep:
                self.held.popitem(last=False)
            files, path = open_folder(self.folder)
            table = pq.read_table(f"{path}/shard={number}", filesystem=files, partitioning=None)
            arrays = [table[c].to_numpy() for c in ("hash", "chance", "back")]
            order = np.argsort(arrays[0], kind="stable")
            self.held[number] = [a[order] for a in arrays]
        self.held.move_to_end(number)
        return self.held[number]

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of chance (NaN if unknown) and of the weight of shorter histories."""
        keys = grams.view(np.int64)
        out = np.full(len(keys), np.nan, np.float32), np.zeros(len(keys), np.float32)
        for number in range(self.shards):
            own = np.flatnonzero(keys % self.shards == number) if self.shards > 1 else np.arange(len(keys))
            if not len(own):
                continue
            stored, *values = self.shard(number)
            at = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
            hit = stored[at] == keys[own]
            for column, value in zip(out, values, strict=True):
                column[own[hit]] = value[at[hit]]
        return out

    def score(self, spelled: Spelling, order: int) -> np.ndarray:
        """Log-probability of each word: the longest known gram, times the weights
        of the longer histories that were not followed by the character."""
        every, sure = spelled, np.zeros(len(spelled.at), np.float64)
        left, top = np.arange(len(spelled.at)), order
        at, seed = every.at, every.seed
        for k in range(top, 0, -1):
            every.at, every.seed = at[left], seed[left]
            chance, _ = self.find(every.grams(k))
            known = ~np.isnan(chance)
            sure[left[known]] += chance[known]
            left = left[~known]
            if not len(left):
                break
            every.at, every.seed = at[left], seed[left]
            sure[left] += self.find(every.histories(k - 1))[1] if k > 1 else -np.log(1 << 20)
        every.at, every.seed = at, seed
        return np.add.reduceat(sure, np.cumsum(every.sizes) - every.sizes) if len(every.sizes) else np.zeros(0)


# ---------------------------------------------------------------- words in context


class Contexts:
    """Hashes of each word of a block, of the pair that it forms with the word before
    it, and of its language's texts and words. A text's first word follows its start."""

    def __init__(self, words: Words, language: pa.Array):
        spoken = pc.fill_null(language, "").dictionary_encode()
        seed = language_seed(spoken.dictionary)[spoken.indices.to_numpy(zero_copy_only=False)][words.rows]
        self.rows, self.first = words.rows, np.append(True, words.rows[1:] != words.rows[:-1])[: len(words.rows)]
        self.word = mix64(hash_strings(words.types)[words.codes] ^ seed)
        self.texts, self.words = mix64(seed + np.uint64(1)), mix64(seed + np.uint64(2))
        self.before = np.where(self.first, self.texts, np.roll(self.word, 1))
        self.pair = self.after(self.before)

    def after(self, before: np.ndarray) -> np.ndarray:
        return mix64(mix64(before) ^ self.word)


def pack_counts(found: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sorted distinct hashes and their counts, as a row for each part.

    ``lower`` has 16 bits of each hash. ``upper`` has a one for each hash and a zero for each step of
    the bits above these: 2.4 bytes for each hash in all. Most counts fit in the byte that ``n`` has of them.
    """
    place = found & np.uint64((1 << UPPER_BITS + LOWER_BITS) - 1)
    part, start, each, size = np.unique(found >> np.uint64(UPPER_BITS + LOWER_BITS), return_index=True, return_inverse=True, return_counts=True)
    width = (size + (1 << UPPER_BITS) + 7) // 8
    first = np.cumsum(width) - width
    steps = np.zeros(8 * int(width.sum()), bool)
    steps[8 * first[each] + (place >> np.uint64(LOWER_BITS)).astype(np.int64) + np.arange(len(found)) - start[each]] = True

    def cut(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        ends = np.append(0, np.cumsum(sizes * values.itemsize)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])

    columns = [cut(np.packbits(steps), width), cut(place.astype(np.uint16), size), cut(n.astype(np.uint8), size), cut((n >> 8).astype(np.uint32), size)]
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *columns], ["part", "upper", "lower", "n", "n256"])


def unpack_counts(upper: bytes, lower: bytes, n: bytes, n256: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places in their part, and counts, of a row of :func:`pack_counts`."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(upper, np.uint8)))
    place = (ones - np.arange(len(ones)) << LOWER_BITS) + np.frombuffer(lower, np.uint16)
    return place, np.frombuffer(n, np.uint8) + (np.frombuffer(n256, np.uint32).astype(np.int64) << 8)


def add_up(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes, and the sums of their counts."""
    found, same = np.unique(np.concatenate(hashes), return_inverse=True)
    return found, np.bincount(same, np.concatenate(counts), len(found)).astype(np.int64)


def store_contexts(docs: DataFrame, folder: str) -> None:
    """Write how often each word, pair and start occurs in all texts, if more than once:
    for each part of the hashes, sorted places and their counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for block in text_blocks(batches):
            at = Contexts(split_words(block.column("text")), block.column("language"))
            gathered.append(np.unique(np.concatenate([at.word, at.pair, at.texts[at.first], at.words]) >> UNUSED_BITS, return_counts=True))
            if sum(len(found) for found, _ in gathered) >= GATHERED:
                yield pack_counts(*add_up(*zip(*gathered, strict=True)))
                gathered = []
        if gathered:
            yield pack_counts(*add_up(*zip(*gathered, strict=True)))

    def merge(group: pa.Table) -> pa.Table:
        rows = zip(*(group[c].to_pylist() for c in ("upper", "lower", "n", "n256")), strict=True)
        place, n = add_up(*zip(*(unpack_counts(*row) for row in rows), strict=True))
        often = n > 1
        stored = {"place": place[often].astype(np.uint32).tobytes(), "n": np.minimum(n[often], 0xFFFFFFFF).astype(np.uint32).tobytes()}
        return pa.table({"part": group["part"][:1], **{c: pa.array([x], pa.binary()) for c, x in stored.items()}})

    parts = docs.mapInArrow(count, "part int, upper binary, lower binary, n binary, n256 binary")
    parts.groupBy("part").applyInArrow(merge, "part int, place binary, n binary").write.parquet(folder)


class StoredCounts:
    """Reads the counts under ``folder``, a few parts at a time."""

    def __init__(self, folder: str):
        self.folder = folder

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Counts of sorted distinct hashes; 0 for those not stored."""
        out = np.zeros(len(keys), np.int64)
        low = np.uint64(UPPER_BITS + LOWER_BITS)
        starts = np.searchsorted(keys, np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << low)
        places = (keys & ((np.uint64(1) << low) - np.uint64(1))).astype(np.uint32)
        files, path = open_folder(self.folder)
        for file in files.get_file_info(FileSelector(path)):
            if not file.path.endswith(".parquet"):
                continue
            with files.open_input_file(file.path) as opened:
                for rows in pq.ParquetFile(opened).iter_batches(64):
                    for part, place, n in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                        stored, own = np.frombuffer(place, np.uint32), slice(starts[part], starts[part + 1])
                        if len(stored):
                            at = np.minimum(np.searchsorted(stored, places[own]), len(stored) - 1)
                            out[own] = np.where(stored[at] == places[own], np.frombuffer(n, np.uint32)[at], 0)
        return out

    def find_all(self, asked: list[np.ndarray]) -> list[np.ndarray]:
        """Counts of several arrays of hashes, for which the stored ones are read once."""
        kinds = [np.unique(a >> UNUSED_BITS, return_inverse=True) for a in asked]
        keys, _ = np.unique(np.concatenate([k for k, _ in kinds]), return_counts=True)  # by sorting, which is faster here
        found = self.find(keys)
        return [found[np.searchsorted(keys, k)][each] for k, each in kinds]


def score_contexts(at: Contexts, spelling: np.ndarray, counts: StoredCounts, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the log-probability of its words; the mean by which a word's is
    higher than after a random other word of the text; and that mean's standard error.

    ``spelling`` is the log-probability of each word's spelling.
    """
    size = np.bincount(at.rows, minlength=rows)
    if not len(at.rows):
        return np.zeros(rows), np.zeros(rows), np.zeros(rows)
    own_row = mix64(at.rows.astype(np.uint64))
    place = np.arange(len(at.rows)) - np.searchsorted(at.rows, at.rows)
    mixed = np.lexsort([mix64(place.astype(np.uint64)), at.rows])
    other = at.after(at.before[mixed])
    first, text = np.flatnonzero(at.first), np.cumsum(at.first) - 1
    n_word, n_pair, n_other, n_texts, n_words = counts.find_all([at.word, at.pair, other, at.texts[first], at.words[first]])
    # a text's own words and pairs don't count; of a pair that it doesn't hold, a single occurrence
    # is not stored, so none may count for those that it holds
    _, each, n = np.unique(at.word ^ own_row, return_inverse=True, return_counts=True)
    word = np.maximum(n_word - n[each], 0)
    inside, each, n = np.unique(at.pair ^ own_row, return_inverse=True, return_counts=True)
    place = np.minimum(np.searchsorted(inside, other ^ own_row), len(inside) - 1)
    often = lambda others: np.where(others > 1, others, 0)
    n_pair, n_other = often(n_pair - n[each]), often(n_other - np.where(inside[place] == other ^ own_row, n[place], 0))
    starts, words = np.maximum(n_texts - 1, 0)[text], np.maximum(n_words - size[at.rows[first]], 0)[text]
    before = np.where(at.first, starts, np.roll(word, 1))
    with np.errstate(divide="ignore"):
        alone = np.logaddexp(np.log(word), np.log(PRIOR) + spelling) - np.log(words + PRIOR)
        chance = lambda n, before: np.logaddexp(np.log(n), np.log(PRIOR) + alone) - np.log(before + PRIOR)
        real = chance(n_pair, before)
        gain = real - chance(n_other, before[mixed])
    total, mean = np.bincount(at.rows, real, rows), np.bincount(at.rows, gain, rows) / np.maximum(size, 1)
    spread = np.bincount(at.rows, (gain - mean[at.rows]) ** 2, rows)
    return total, mean, np.sqrt(spread) / np.maximum(size, 1)


# ---------------------------------------------------------------- rules


def _repeated_words(words: Words, rows: int, size: int = LINE_WORDS) -> np.ndarray:
    """Words of each row that lie in a window of ``size`` words found twice in it."""
    n = len(words.codes) - size + 1
    if n < 1:
        return np.zeros(rows, np.int64)
    window = words.rows[:n].astype(np.uint64)
    for j in range(size):
        window = mix64(window * np.uint64(31) ^ words.codes[j : n + j].astype(np.uint64))
    window, at = window[inside := words.rows[:n] == words.rows[size - 1 :]], np.flatnonzero(inside)
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    twice = at[order[np.append(same, False) | np.append(False, same)]] if len(order) else at
    cover = np.bincount(twice, minlength=n + size) - np.bincount(twice + size, minlength=n + size)
    return np.bincount(words.rows[np.cumsum(cover)[: len(words.rows)] > 0], minlength=rows)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    parts = pc.split_pattern(texts, "\n")
    coded = pc.list_flatten(parts).dictionary_encode()
    full = pc.match_substring_regex(coded.dictionary, WORD).to_numpy(zero_copy_only=False)
    codes, rows = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    codes, rows = codes[full[codes]], rows[full[codes]]
    once = np.unique(rows * np.int64(len(full) + 1) + codes) // (len(full) + 1)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(once, minlength=len(texts))


def text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Counts for each text: see :func:`score_documents`."""
    rows = len(texts)
    sizes = pc.utf8_length(words.types).to_numpy(zero_copy_only=False)
    return {
        "n_words": np.bincount(words.rows, minlength=rows),
        "word_chars": np.bincount(words.rows, sizes[words.codes], rows).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _repeated_words(words, rows),
    }


def score_documents(docs: DataFrame, folder: str, order: int = 4, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Learn a model from all texts, store it under ``folder``, and return for every
    row ``key, language``, the statistics below, ``log_perplexity`` and ``log_spelling``
    (the same without context; both per character and null without words),
    ``spelled``, the number of characters they are means of, and ``order_gain`` and
    ``order_error``: see :func:`score_contexts`.

    ``n_words`` words; ``word_chars`` characters in them; ``n_symbols`` characters
    of ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words`` words in 8-word windows found twice or more. A null text
    has no words; rows without a language share a model.
    """
    own = docs.select(docs[key].alias("key"), docs[text].alias("text"), docs[language].alias("language"))
    shards = store_model(estimate(count_ngrams(own.select("language", "text"), order), order), f"{folder}/model")
    store_contexts(own.select("language", "text"), f"{folder}/contexts")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, contexts = StoredModel(f"{folder}/model", shards), StoredCounts(f"{folder}/contexts")
        for block in text_blocks(batches):
            texts = pc.fill_null(block.column("text"), "")
            words = split_words(texts)
            found = text_statistics(texts, words)
            spoken, word, names, each = _language_words(block, words)
            spelled = Spelling(words.types.take(pa.array(word, pa.int64())).to_pylist(), order, language_seed(names)[spoken])
            spelling = model.score(spelled, order)[each]
            total, gain, error = score_contexts(Contexts(words, block.column("language")), spelling, contexts, len(block))
            size = found["word_chars"] + found["n_words"]
            mean = lambda sums, size=size: pa.array(-sums / np.maximum(size, 1), mask=size == 0)
            columns = {"key": block.column("key"), "language": block.column("language"), **found, "spelled": size, "log_perplexity": mean(total)}
            columns |= {"log_spelling": mean(np.bincount(words.rows, spelling, len(block))), "order_gain": gain, "order_error": error}
            yield pa.RecordBatch.from_pydict(columns)

    counts = ", ".join(f"{c} long" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "spelled"))
    means = ", ".join(f"{c} double" for c in ("log_perplexity", "log_spelling", "order_gain", "order_error"))
    kinds = {f.name: f.dataType.simpleString() for f in own.schema}
    own.mapInArrow(score, f"key {kinds['key']}, language {kinds['language']}, {counts}, {means}").write.parquet(f"{folder}/scores")
    return docs.sparkSession.read.parquet(f"{folder}/scores")


def judge_documents(scores: DataFrame, fence: float = 3.0, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """``scores`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` percent
    of them in repeated windows. ``kept``: not that, and a spelling between the
    language's quartiles or at most ``fence`` times their distance outside, a
    perplexity at most so far above them, and words in order. For a text of fewer
    characters than the median, that room grows with the square root of the ratio.
    Words are out of order if their gain is less than half the language's lower
    quartile, and that quartile over three times the gain's standard error. The
    quartiles are those of texts that pass the base rules.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    scores = scores.withColumn("base_failed", failed)
    quartiles = lambda c: F.percentile_approx(c, [0.25, 0.75]).alias(f"of_{c}")
    bands = scores.where(~F.col("base_failed")).groupBy("language").agg(
        quartiles("log_spelling"), quartiles("log_perplexity"), quartiles("order_gain"), F.percentile_approx("spelled", 0.5).alias("usual")
    )
    low, high = (lambda c: F.col(f"of_{c}")[0]), (lambda c: F.col(f"of_{c}")[1])
    wider = F.sqrt(F.greatest(F.try_divide(F.col("usual"), F.col("spelled")), F.lit(1)))  # a text without words has failed already
    room = lambda c: fence * F.greatest(high(c) - low(c), F.lit(0.01)) * wider
    inside = F.col("log_spelling").between(low("log_spelling") - room("log_spelling"), high("log_spelling") + room("log_spelling"))
    inside &= F.col("log_perplexity") <= high("log_perplexity") + room("log_perplexity")
    inside &= ~((F.col("order_gain") < low("order_gain") / 2) & (low("order_gain") > 3 * F.col("order_error")))
    joined = scores.join(bands.withColumnRenamed("language", "band"), F.col("language").eqNullSafe(F.col("band")), "left")
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return joined.withColumn("kept", kept).select(*scores.columns, "kept")
