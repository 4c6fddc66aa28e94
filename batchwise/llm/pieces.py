"""SentencePiece encoding and decoding for merge-type vocabularies.

A text becomes pieces by merging adjacent symbols: an agenda holds every
adjacent pair that forms a piece, the pair with the best score merges first
(the leftmost on a tie), and the two pairs beside the new symbol join the
agenda. Characters that no piece covers become one piece per UTF-8 byte.

White space is written as U+2581. When no piece has that mark after another
character, merges never cross from one word to the next, so each distinct word
of a block is encoded once. The sentencepiece library encodes the same words,
and a difference stops the job.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from batchwise.llm.texts import RunCache, gather_runs, text_blocks

SPACE = "▁"


class PieceEncoder:
    """The vocabulary at ``model_path`` with the merging agenda."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=model_path)
        every = range(sp.vocab_size())
        names = sp.id_to_piece(list(every))
        normal = [i for i in every if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) or sp.is_unused(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in normal):
            raise ValueError("the vocabulary has pieces that span words")
        self.ids = {names[i]: i for i in normal}
        self.cost = {names[i]: -sp.get_score(i) for i in normal}
        self.bytes = {int(names[i][3:5], 16): i for i in every if sp.is_byte(i)}
        self.cache = RunCache(self.encode_words)

    def encode_word(self, word: str) -> list[int]:
        """Piece ids of a word that begins with its white-space marks."""
        size, cost = len(word), self.cost
        end = list(range(1, size + 1))  # end of the symbol that begins here; 0 once merged away
        before = list(range(-1, size - 1))  # where the previous symbol begins
        agenda = [(cost[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in cost]
        heapq.heapify(agenda)
        while agenda:
            _, left, stop = heapq.heappop(agenda)
            right = end[left]
            if not right or right >= size or end[right] != stop:
                continue  # one of the two symbols has merged with another meanwhile
            end[left], end[right] = stop, 0
            if stop < size:
                before[stop] = left
                if (c := cost.get(word[left : end[stop]])) is not None:
                    heapq.heappush(agenda, (c, left, end[stop]))
            if left and (c := cost.get(word[before[left] : stop])) is not None:
                heapq.heappush(agenda, (c, before[left], stop))
        out, at = [], 0
        while at < size:
            piece = word[at : end[at]]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.bytes.get(b, self.library.unk_id()) for b in piece.encode()]
            at = end[at]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        own = [self.encode_word(w) for w in words]
        theirs = self.library.encode([w[1:] for w in words], num_threads=1)  # it adds the first mark, but not to an empty text
        if any(a != b for a, b, w in zip(own, theirs, words, strict=True) if w != SPACE):
            raise ValueError("pieces differ from those of the sentencepiece library")
        return [np.array(ids, "<i4").tobytes() for ids in own]

    def encode(self, texts: pa.Array, end_id: int | None) -> pa.ListArray:
        """Ids of each text, with ``end_id`` after them; a null text counts as empty."""
        marked = pc.replace_substring(pc.fill_null(texts, ""), " ", SPACE)
        spaced = pc.or_(pc.equal(marked, ""), pc.or_(pc.match_substring(marked, SPACE * 2), pc.or_(pc.starts_with(marked, SPACE), pc.ends_with(marked, SPACE))))
        rows = np.arange(len(texts))
        odd = spaced.to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(marked.filter(pc.invert(spaced)), SPACE)
        coded = pc.list_flatten(parts).dictionary_encode()
        words = [SPACE + w for w in coded.dictionary.to_pylist()]
        codes = coded.indices.to_numpy(zero_copy_only=False)
        owner = rows[~odd][pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)]
        # texts with runs of white space: a word takes all the marks before it
        found = [re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + t) if t else [] for t in marked.filter(spaced).to_pylist()]
        codes = np.concatenate([codes, len(words) + np.arange(sum(map(len, found)))])
        owner = np.concatenate([owner, np.repeat(rows[odd], [len(f) for f in found])])
        words += [w for f in found for w in f]
        if end_id is not None:
            codes, owner = np.concatenate([codes, np.full(len(rows), len(words))]), np.concatenate([owner, rows])
        order = np.argsort(owner, kind="stable")
        ids, lengths = self.cache.runs(words)
        if end_id is not None:
            ids, lengths = np.append(ids, np.int32(end_id)), np.append(lengths, 1)
        starts, codes = np.cumsum(lengths) - lengths, codes[order]
        of_row = np.bincount(owner[order], lengths[codes], len(rows)).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(of_row)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[gather_runs(starts[codes], lengths[codes])])


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_path: str) -> PieceEncoder:
    """The encoder of this process for a vocabulary file."""
    if model_path not in _encoders:
        _encoders[model_path] = PieceEncoder(model_path)
    return _encoders[model_path]


def encode_pieces(
    docs: DataFrame, model_path: str, end_id: int | None = 2, decode: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, ids`` for every row of ``docs``, and ``decoded``, the text that the
    ids stand for, if asked.

    Whole texts are encoded. A null or empty text has the end id only. Other
    columns are not read; repeated rows give repeated results. ``model_path``
    must be readable on every executor.
    """
    fields = [T.StructField(key, docs.schema[key].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField("decoded", T.StringType())] * decode

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_path)
        for block in text_blocks(batches, "text"):
            ids = own.encode(block.column("text"), end_id)
            columns = [block.column("key"), ids]
            if decode:
                columns.append(pa.array([own.library.decode(x.tolist()) for x in np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(encode, T.StructType(fields))
