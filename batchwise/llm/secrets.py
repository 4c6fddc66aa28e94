"""Secrets in texts: fixed patterns, and strings that nothing around them explains.

Besides assignments to names such as ``password``, access keys and long hexadecimal
numbers, a text may hold secrets of any form. Every long string shortly after a
sensitive word is a candidate. Its novelty is the number of bytes by which it
lengthens the zstandard compression of the text around it, primed with a
dictionary of identifiers that are usual near such words in the whole corpus.
Version names, paths and example values compress away; random strings do not.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import text_blocks

NAMES = "password|passwd|secret|token|api_?key"
#: In the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(rf"(?i:({NAMES}))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")
#: Words near which strings are looked at, and those strings.
SENSITIVE = "pass|pwd|secret|token|key|auth|cred|bearer|private|signature"
STRING = re.compile(r"(?<![A-Za-z0-9+/_.$!@-])[A-Za-z0-9+/_.$!@-][A-Za-z0-9+/_.=$!@-]*", re.ASCII)
#: Characters of the same line after a sensitive word in which a string may begin.
REACH = 40
IDENTIFIER = re.compile("[A-Za-z_][A-Za-z0-9_.-]{3,}", re.ASCII)
AROUND = 200
#: Characters on each side that tell an identifier's contexts apart, and how many contexts make it usual:
#: more than a secret has that was pasted into a few texts.
BESIDE, CONTEXTS = 20, 10
#: Precedes short texts, which don't show by themselves how usual each letter is.
PLAIN = (
    "When a text is only a few words long, nothing in it shows which letters people write often and which they hardly ever use, "
    "so any long word would seem as strange as a random string. Some lines of simple prose, like these, make up for what is missing: "
    "they give common letters short codes, just as a full page of the same kind could have done by now, and leave the rare ones expensive."
)
#: Size limit of the identifier dictionary.
DICTIONARY_BYTES = 64 << 10


def usual_identifiers(docs: DataFrame) -> bytes:
    """The identifiers with the most different contexts near sensitive words in all
    texts, up to the dictionary's size, the most usual last, where they are cheapest to
    refer to. Copies of a text share their contexts, so they don't make a secret usual."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            near = pc.match_substring_regex(block.column("text"), f"(?i)(?:{SENSITIVE})")
            found: set[tuple[str, str]] = set()
            for text in block.column("text").filter(near).to_pylist():
                end = 0
                for m in re.finditer(f"(?i:{SENSITIVE})", text, re.ASCII):
                    for i in IDENTIFIER.finditer(text, max(end, m.start() - AROUND), m.end() + AROUND):
                        found.add((i[0], f"{text[max(0, i.start() - BESIDE) : i.start()]}\n{text[i.end() : i.end() + BESIDE]}"))
                    end = m.end() + AROUND
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in found], pa.string()), "beside": pa.array([b for _, b in found], pa.string())})

    contexts = docs.mapInArrow(count, "word string, beside string").select("word", F.xxhash64("beside").alias("beside")).distinct()
    counts = contexts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= CONTEXTS)
    out, size = [], 0
    for (word,) in counts.orderBy(F.desc("n"), "word").limit(DICTIONARY_BYTES // 5).select("word").collect():
        if size + len(word) + 1 <= DICTIONARY_BYTES:
            out.append(word)
            size += len(word) + 1
    return " ".join(reversed(out)).encode()


class Novelty:
    """Marginal compressed bytes of strings against their surroundings."""

    def __init__(self, dictionary: bytes):
        import zstandard

        primed = zstandard.ZstdCompressionDict(dictionary or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False).compress

    def bytes(self, text: str, start: int, end: int) -> int:
        around = f"{text[max(0, start - AROUND) : start]} {text[end : end + AROUND]}"
        around = (PLAIN[: max(0, 2 * AROUND - len(around))] + around).encode()
        return len(self.compress(around + text[start:end].encode())) - len(self.compress(around))


def strings_near(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each string within reach of a sensitive word, once and in order."""
    done, ahead = 0, STRING.search(text)
    for word in re.finditer(f"(?i:{SENSITIVE})", text, re.ASCII):
        line_end = text.find("\n", word.end(), word.end() + REACH)
        last = line_end if line_end >= 0 else word.end() + REACH
        while ahead:
            first = max(done, word.end())
            if ahead.start() < first:  # else no string begins between the two, and the text there isn't read again
                ahead = STRING.search(text, first)
            if not ahead or ahead.start() > last:
                break
            done = ahead.end()
            yield ahead.span()


def secrets_of(text: str, novelty: Novelty, least: int, share: float) -> list[tuple[int, int, str]]:
    """``start, kind's place in KINDS, end`` of the secrets of a text."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((s, e) for s, _, e in found)
    for start, end in strings_near(text):
        while known and known[0][1] <= start:
            known.pop(0)
        if end - start >= least and not (known and known[0][0] < end) and novelty.bytes(text, start, end) >= share * (end - start):
            found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, least: int = 12, share: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, spans`` for every row of ``docs``: an array of ``start, order, end,
    kind`` sorted by start, in code points with an exclusive end.

    Kinds are assign, access and hex for fixed patterns and novel for strings of
    ``least`` characters or more whose novelty in bytes is at least ``share`` of
    their length; these never overlap the others. A null text has no spans, and
    repeated rows give repeated results.
    """
    own = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    dictionary = usual_identifiers(own)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(dictionary)
        for block in text_blocks(batches):
            texts = block.column("text")
            worth = pc.fill_null(pc.match_substring_regex(texts, f"(?i:{SENSITIVE})|AKIA|[0-9a-f]{{16}}"), False).to_pylist()
            rows = [secrets_of(t.as_py(), novelty, least, share) if w else [] for t, w in zip(texts, worth, strict=True)]
            spans = [[{"start": s, "order": k, "end": e, "kind": KINDS[k]} for s, k, e in row] for row in rows]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(spans, kind)], [key, "spans"])

    return own.mapInArrow(scan, f"{key} {docs.schema[key].dataType.simpleString()}, spans array<struct<start:int,order:int,end:int,kind:string>>")
