"""Language identification with a bidirectional gated recurrent network.

The network reads UTF-8 bytes in windows, once forwards and once backwards,
and gives every byte a probability for each language. A document's
probabilities are the means over all its bytes. Training is plain numpy:
backpropagation through time over windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.llm.texts import text_blocks

#: Bytes that the network reads in one go; the state starts anew for the next ones.
WINDOW = 128
#: What a text without letters gets.
UNKNOWN = "und"


@dataclass
class Direction:
    """Weights of one reading direction, for the gates z and r and the candidate."""

    bytes: np.ndarray  # 256 x 3h: what each byte adds
    state: np.ndarray  # h x 3h

    def run(self, text: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte of ``text`` (time x windows), and what training needs."""
        h = len(self.state)
        states = np.empty((len(text) + 1, text.shape[1], h), np.float32)
        states[0], trace = 0, []
        for t, now in enumerate(text):
            old = states[t]
            own, past = np.take(self.bytes, now, axis=0), old @ self.state
            gates = own[:, : 2 * h] + past[:, : 2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)  # a sigmoid is 0.5 + 0.5 tanh(x / 2)
            gates += 1
            gates *= 0.5
            z, r = gates[:, :h], gates[:, h:]
            new = np.tanh(own[:, 2 * h :] + r * past[:, 2 * h :])
            np.add(new, z * (old - new), out=states[t + 1])
            if keep:
                trace.append((gates, new, past[:, 2 * h :]))
        return states, trace

    def gradients(self, text: np.ndarray, states: np.ndarray, trace: list, above: np.ndarray) -> list[np.ndarray]:
        """Of the loss by ``bytes`` and ``state``; ``above``: by each state from the labels."""
        h, back = len(self.state), np.zeros_like(states[0])
        by_byte, by_state = np.zeros_like(self.bytes), np.zeros_like(self.state)
        for t in range(len(text) - 1, -1, -1):
            (gates, new, past), old = trace[t], states[t]
            z, r = gates[:, :h], gates[:, h:]
            back = back + above[t]
            by_new = back * (1 - z) * (1 - new * new)
            by_gates = np.concatenate([back * (old - new), by_new * past], 1) * gates * (1 - gates)
            np.add.at(by_byte, text[t], np.concatenate([by_gates, by_new], 1))
            inner = np.concatenate([by_gates, by_new * r], 1)
            by_state += old.T @ inner
            back = back * z + inner @ self.state.T
        return [by_byte, by_state]


@dataclass
class LanguageModel:
    """Two directions and the layer that labels every position."""

    labels: list[str]
    forward: Direction
    backward: Direction
    weights: np.ndarray  # 2h x labels
    bias: np.ndarray

    @classmethod
    def new(cls, labels: list[str], hidden: int, rng: np.random.Generator) -> LanguageModel:
        some = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        one = lambda: Direction(some(256, 3 * hidden), some(hidden, 3 * hidden))
        return cls(labels, one(), one(), some(2 * hidden, len(labels)), np.zeros(len(labels), np.float32))

    def positions(self, text: np.ndarray, keep: bool = False):
        """Label probabilities of each byte (time x windows x labels), and the runs."""
        ahead, back = self.forward.run(text, keep), self.backward.run(text[::-1], keep)
        both = np.concatenate([ahead[0][1:], back[0][:0:-1]], 2)
        out = both @ self.weights + self.bias
        out -= out.max(2, keepdims=True)
        np.exp(out, out=out)
        out /= out.sum(2, keepdims=True)
        return out, both, ahead, back

    def documents(self, texts: pa.Array, rows: int = 4096) -> np.ndarray:
        """Mean label probabilities over all bytes of each text; zeros for empty ones."""
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer(b"".join(x.as_buffer() for x in texts.cast(pa.binary()) if len(x.as_buffer())), np.uint8)
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), windows)
        inside = (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)) * WINDOW
        starts, lengths = (np.cumsum(sizes) - sizes)[owner] + inside, np.minimum(sizes[owner] - inside, WINDOW)
        total, step = np.zeros((len(sizes), len(self.labels))), np.arange(WINDOW)[:, None]
        for a in range(0, len(owner), rows):
            real = step < lengths[a : a + rows]
            text = np.where(real, data[np.minimum(starts[a : a + rows] + step, len(data) - 1)], 0)
            chance = self.positions(text)[0]
            np.add.at(total, owner[a : a + rows], np.einsum("twk,tw->wk", chance, real.astype(np.float32)))
        return total / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], labels: list[str], hidden: int = 8, steps: int = 300, batch: int = 128, span: int = 64, seed: int = 7) -> LanguageModel:
    """Fit a model to labelled texts, with Adam over random spans of them."""
    rng, names = np.random.default_rng(seed), sorted(set(labels))
    model = LanguageModel.new(names, hidden, rng)
    data = np.frombuffer(b"".join(t + bytes(span) for t in texts), np.uint8)
    starts = np.cumsum([0] + [len(t) + span for t in texts[:-1]])
    truth, sizes = np.array([names.index(x) for x in labels]), np.array([len(t) for t in texts])
    by_label = [np.flatnonzero(truth == k) for k in range(len(names))]
    weights = [model.forward.bytes, model.forward.state, model.backward.bytes, model.backward.state, model.weights, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for n in range(1, steps + 1):
        pick = np.array([rng.choice(by_label[k]) for k in rng.integers(0, len(names), batch)])
        at = starts[pick] + (rng.random(batch) * np.maximum(sizes[pick] - span, 1)).astype(np.int64)
        text = data[at + np.arange(span)[:, None]]
        chance, both, ahead, back = model.positions(text, keep=True)
        loss = chance.copy()
        loss[:, np.arange(batch), truth[pick]] -= 1
        loss /= loss.shape[0] * loss.shape[1]
        above = loss @ model.weights.T
        slopes = model.forward.gradients(text, *ahead, above[:, :, :hidden])
        slopes += model.backward.gradients(text[::-1], *back, above[::-1, :, hidden:])
        slopes += [np.einsum("twi,twk->ik", both, loss), loss.sum((0, 1))]
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)
    return model


def labelled_sample(docs: DataFrame, rows: int, length: int, label: str = "lang", text: str = "text", seed: int = 7) -> tuple[list[bytes], list[str]]:
    """About ``rows`` excerpts of ``length`` characters for each label, from anywhere in the texts."""
    known = docs.select(docs[text].alias("text"), docs[label].alias("label")).where("label is not null and text is not null")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, rows / n)])
    start = (F.rand(seed) * F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    some = known.where(F.rand(seed + 1) < share[F.col("label")]).select(F.substr("text", start, F.lit(length)).alias("text"), "label").collect()
    return [r["text"].encode() for r in some], [r["label"] for r in some]


def identify_languages(
    docs: DataFrame, learn_from: Column, sample_rows: int = 300, excerpt: int = 600, key: str = "doc_id", text: str = "text", label: str = "lang"
) -> DataFrame:
    """``key, language, score`` for every row of ``docs``.

    The network learns from a sample of the rows where ``learn_from`` holds:
    about ``sample_rows`` excerpts of ``excerpt`` characters for each label.
    Whole texts are labelled. ``score`` is the language's mean probability over
    the text's bytes. A null text, one without letters, and every text when no
    row has a label, get ``und`` and 0.
    """
    texts, labels = labelled_sample(docs.where(learn_from), sample_rows, excerpt, label, text)
    model = train(texts, labels) if texts else None

    def label_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 1 << 20):
            lettered = pc.fill_null(pc.match_substring_regex(block.column("text"), r"\p{L}"), False)
            names, scores = np.full(len(block), UNKNOWN, object), np.zeros(len(block))
            if model and pc.any(lettered).as_py():
                chance = model.documents(block.column("text").filter(lettered))
                best, real = chance.argmax(1), lettered.to_numpy(zero_copy_only=False)
                names[real], scores[real] = np.array(model.labels, object)[best], np.clip(chance.max(1), 0, 1)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(names, pa.string()), pa.array(scores)], [key, "language", "score"])

    fields = [T.StructField(key, docs.schema[key].dataType), T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(label_texts, T.StructType(fields))
