"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of ``WINDOW`` bytes, all of a text one after another, labels every
byte position from what stands on both sides of it, and averages the positions' probabilities
over the whole document.  It is trained here, in NumPy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

WINDOW = 64
UNITS = 8
AT_ONCE = 1024
DOCS_PER_LANGUAGE = 1000
SPAN_CHARS = 512
UNKNOWN = "und"


@dataclass
class Network:
    """Weights of both directions side by side: columns up to ``units`` read forwards, the others backwards.

    ``gate`` and ``new`` turn the byte read forwards ([0]) and backwards ([1]) into inputs of
    the update gate and of the candidate state; ``gate_state`` and ``new_state`` do so with
    the state before.  ``out`` turns the states into language scores.
    """

    languages: list[str]
    gate: np.ndarray
    new: np.ndarray
    gate_state: np.ndarray
    new_state: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.gate, self.new, self.gate_state, self.new_state, self.out, self.bias]


def _masks(units: int) -> tuple[np.ndarray, np.ndarray]:
    """Which byte inputs and which pairs of states exist: those within one direction."""
    own = np.repeat(np.eye(2, dtype="f4"), units, axis=1)
    return own[:, None, :], own.T @ own


def new_network(languages: list[str], units: int = UNITS, seed: int = 5) -> Network:
    rng = np.random.default_rng(seed)
    inputs, states = _masks(units)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype("f4")

    k = len(languages)
    return Network(languages, draw(2, 256, 2 * units) * inputs, draw(2, 256, 2 * units) * inputs,
                   draw(2 * units, 2 * units) * states, draw(2 * units, 2 * units) * states,
                   draw(2 * units, k), np.zeros(k, "f4"))


def _states(net: Network, codes: np.ndarray, keep: bool = False):
    """States after every step, ``(steps, windows, 2 * units)``.

    Step t reads byte t forwards and byte t from the end backwards.  With ``keep`` also the
    gates and candidate states, which training needs.
    """
    n, steps = codes.shape
    hidden = np.zeros((steps, n, len(net.gate_state)), "f4")
    gates, news = (np.empty_like(hidden), np.empty_like(hidden)) if keep else (None, None)
    z, c, part = (np.empty_like(hidden[0]) for _ in range(3))
    by_time = np.ascontiguousarray(codes.T.astype(np.intp))
    h = np.zeros_like(z)
    for t in range(steps):
        for value, state, inputs in ((z, net.gate_state, net.gate), (c, net.new_state, net.new)):
            np.matmul(h, state, out=value)
            for table, read in zip(inputs, (by_time[t], by_time[steps - 1 - t])):
                value += table.take(read, 0, out=part, mode="clip")
            np.tanh(value, out=value)
        if keep:
            gates[t], news[t] = (1 + z) / 2, c
        c -= h  # the new state is h + (1 + z) / 2 * (c - h)
        c *= 0.5
        z *= c
        z += c
        h = np.add(h, z, out=hidden[t])
    return hidden, gates, news


def _positions(net: Network, hidden: np.ndarray) -> np.ndarray:
    """Language probabilities of every byte position, ``(languages, positions, windows)``."""
    steps, n, both = hidden.shape
    flat, units, k = hidden.reshape(-1, both).T, both // 2, len(net.bias)
    scores = (net.out[:units].T @ flat[:units]).reshape(k, steps, n)
    scores += (net.out[units:].T @ flat[units:]).reshape(k, steps, n)[:, ::-1]
    scores += net.bias[:, None, None]
    np.exp(scores, out=scores)  # states lie between -1 and 1, so scores stay small
    scores /= scores.sum(0)
    return scores


def _gradients(net: Network, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    hidden, gates, news = _states(net, codes, keep=True)
    n, steps = codes.shape
    units = hidden.shape[2] // 2
    error = _positions(net, hidden)
    error[labels, :, np.arange(n)] -= 1
    error = error.transpose(1, 2, 0) / (n * steps)
    ahead, back = slice(None, units), slice(units, None)
    grads = [np.zeros_like(w) for w in net.weights()]
    grads[4][ahead] = np.tensordot(hidden[..., ahead], error, ((0, 1), (0, 1)))
    grads[4][back] = np.tensordot(hidden[::-1, :, back], error, ((0, 1), (0, 1)))
    grads[5][:] = error.sum((0, 1))
    flow, every_byte = np.zeros_like(hidden[0]), np.eye(256, dtype="f4")
    for t in range(steps - 1, -1, -1):
        h = hidden[t - 1] if t else np.zeros_like(flow)
        flow[:, ahead] += error[t] @ net.out[ahead].T
        flow[:, back] += error[steps - 1 - t] @ net.out[back].T
        z, c = gates[t], news[t]
        dz, dc = flow * (c - h) * 2 * z * (1 - z), flow * z * (1 - c * c)
        for k, g in enumerate((dz, dc)):
            grads[k][0] += every_byte[codes[:, t]].T @ g
            grads[k][1] += every_byte[codes[:, steps - 1 - t]].T @ g
            grads[k + 2] += h.T @ g
        flow = flow * (1 - z) + dz @ net.gate_state.T + dc @ net.new_state.T
    inputs, states = _masks(units)
    return [grads[0] * inputs, grads[1] * inputs, grads[2] * states, grads[3] * states, *grads[4:]]


def train(texts: Iterable[tuple[str, str]], steps: int = 400, batch: int = 256, rate: float = 0.02,
          seed: int = 5) -> Network:
    """Fit a network on ``(text, language)`` pairs; each step draws windows evenly over languages (Adam).

    A quarter of the windows begin with blanks, as those of short texts do.
    """
    by_language: dict[str, list[np.ndarray]] = {}
    for text, language in texts:
        windows, _ = windows_of([text])
        by_language.setdefault(language, []).append(windows)
    languages = sorted(by_language)
    pools = [np.concatenate(by_language[x]) for x in languages]
    net, rng = new_network(languages, seed=seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        labels = rng.integers(0, len(languages), batch)
        codes = np.stack([pools[k][rng.integers(len(pools[k]))] for k in labels])
        for row in codes[::4]:
            row[:rng.integers(WINDOW)] = ord(" ")
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(net.weights(), _gradients(net, codes, labels), moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``WINDOW``, and each row's text.

    A text's last row ends with its last byte: it repeats bytes of the row before, or blanks
    if the text is shorter than a row.
    """
    rows, owner = [], []
    for k, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass")
        whole = len(raw) // WINDOW
        if whole:
            rows.append(np.frombuffer(raw, np.uint8, whole * WINDOW).reshape(-1, WINDOW))
        if len(raw) % WINDOW:
            rows.append(np.frombuffer(raw[-WINDOW:].rjust(WINDOW), np.uint8).reshape(1, WINDOW))
        owner.append(np.full(-(-len(raw) // WINDOW), k))
    return np.concatenate(rows or [np.zeros((0, WINDOW), np.uint8)]), np.concatenate(owner or [np.zeros(0, int)])


def probabilities(net: Network, texts: list[str]) -> np.ndarray:
    """One row per text: the mean of its positions' language probabilities."""
    sums, n = np.zeros((len(texts), len(net.languages))), np.zeros(len(texts))
    held, held_bytes, first = [], 0, 0
    for k, text in enumerate(texts):
        held.append(text)
        held_bytes += len(text)
        if held_bytes >= AT_ONCE * WINDOW or k + 1 == len(texts):
            codes, owner = windows_of(held)
            for at in range(0, len(codes), AT_ONCE):
                part = _positions(net, _states(net, codes[at:at + AT_ONCE])[0]).mean(1).T
                np.add.at(sums, owner[at:at + AT_ONCE] + first, part)
            n[first:k + 1] = np.bincount(owner, minlength=len(held))
            held, held_bytes, first = [], 0, k + 1
    return sums / np.maximum(n, 1)[:, None]


def predicted(net: Network | None, text: str = "text") -> Column:
    """``language`` and ``score`` of a text: the language with the highest mean probability.

    ``und`` with score 0 if the text is null or has no letter, or if no language was learned.
    """
    schema = StructType([StructField("language", StringType()), StructField("score", DoubleType())])

    @F.pandas_udf(schema)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        known = np.array([net is not None and t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        language, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            share = probabilities(net, list(texts[known]))
            language[known] = np.array(net.languages, object)[share.argmax(1)]
            score[known] = np.minimum(share.max(1), 1)
        return pd.DataFrame({"language": language, "score": score})

    return of_batch(F.col(text).cast("string"))


def fitted(labelled: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> Network | None:
    """Train on a sample of ``text`` and ``lang``: ``per_language`` different texts at most for each language.

    The sample is drawn by a hash of the text and gives a span of ``SPAN_CHARS`` characters of
    each text, so its size is bounded.  Copies count once, so every language has its share.  Null texts and languages are left out.  None if
    there is nothing to learn from.
    """
    usable = labelled.where("lang is not null and text is not null and length(text) > 0").select("lang", "text")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    share = {r["lang"]: min(1.0, (1.2 * per_language + 20) / r["n"])
             for r in usable.groupBy("lang").agg(F.countDistinct(draw).alias("n")).collect()}
    if not share:
        return None
    wanted = F.element_at(F.create_map(*(F.lit(x) for pair in share.items() for x in pair)), F.col("lang"))
    span = F.substring("text", (F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(
        F.lit(1), F.length("text") - SPAN_CHARS)) + 1).cast("int"), F.lit(SPAN_CHARS))
    drawn = (usable.where(draw < wanted * float(1 << 40)).groupBy("lang", draw.alias("draw")).agg(F.min(span).alias("span"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
             .where(F.col("rank") <= per_language).orderBy("draw", "lang").collect())
    return train((row["span"], row["lang"]) for row in drawn)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every row, by a network fitted on those not held out."""
    net = fitted(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), predicted(net).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is in no language: null texts and texts without a letter.

    A null ``lang`` is filled with the predicted language.  It stays null if there were no
    labelled documents to learn from.
    """
    net = fitted(docs.where(~held_out()))
    if net is None:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    language = F.coalesce("doc.lang", "found.language").alias("lang")
    return (docs.select(F.struct("*").alias("doc"), predicted(net).alias("found"))
            .where(F.col("found.language") != UNKNOWN)
            .select(*(language if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns)))
