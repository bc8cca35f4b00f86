"""Exact top-k search by BM25 with whole documents as queries.

The corpus is indexed in parts of about ``SHARD_DOCS`` documents, each one row of a stored
table.  Queries are packed about ``ASKED`` to a row.  A task keeps such a row's best matches so
far while up to ``GROUP_DOCS`` documents pass by, part after part.  So no query is copied to the
shards, and only the best ``k`` of many parts leave a task.

In a part, words that many documents hold form a matrix, and the others have posting lists.
The lists are added up first.  With each word's highest weight in a block of documents, they bound
what the block can reach, and blocks below a query's k-th best score are skipped.  These sums are in single precision;
whatever may be among the best is scored again in double precision, word by word in one order, so that equal texts tie.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions.batches import arrow_rows, in_slices
from featurelake.llm.tables import stored

SHARD_DOCS = 8_192  # at most 65,536, as places in a part take two bytes
SHARD_POSTINGS = 4_000_000
GROUP_DOCS = 1_000_000
ASKED = 1_024
TOGETHER = 64
BLOCK_DOCS = 256
MATRIX_WORDS = 512
K1, B = 1.2, 0.75
COUNTED_WORDS = 500_000
# More than sums of positive single-precision numbers can be off, as a share.
SLACK = 1e-4

PART = {"part_words": "S", "part_starts": "i8", "part_docs": "u2", "part_counts": "i4", "part_ids": "i8", "part_lengths": "i8",
        "part_alike": "u2"}
QUERIES = {"words": "S", "holders": "i8", "queries": "i8", "ids": "i8", "starts": "i8", "numbers": "i4"}


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _character(words: Counter) -> bytes:
    """The word of up to three letters that a document uses most: a cheap mark of its language and style."""
    return max((w for w in words if len(w) <= 3), key=lambda w: (words[w], w), default=b"")


def _row(columns: dict[str, str], values: list) -> pa.RecordBatch:
    """One row of packed arrays; words hold no white space, so a line feed ends each."""
    packed = [b"\n".join([*v, b""]) if kind == "S" else np.asarray(v).astype(kind).tobytes() for kind, v in zip(columns.values(), values)]
    return pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], list(columns))


def _unpacked(batch: pa.RecordBatch, row: int, columns: dict[str, str]) -> list:
    packed = (batch.column(c)[row].as_buffer() for c in columns)
    return [_lines(p) if kind == "S" else np.frombuffer(p, kind) for kind, p in zip(columns.values(), packed)]


def _lines(text: pa.Buffer) -> pa.Array:
    """All lines, each with its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), text])


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{c} binary" for c in columns)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each word; the row without a word counts documents and all their words."""
    docs = total = 0
    seen: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([None, *seen], pa.binary()), pa.array([docs, *seen.values()], pa.int64()),
                                           pa.array([total] + [0] * len(seen), pa.int64())], ["word", "docs", "words"])

    for batch in batches:
        for text in batch.column(0):
            words = _words(text.as_py())
            docs, total = docs + 1, total + len(words)
            seen.update(set(words))
            if len(seen) > COUNTED_WORDS:
                yield rows()
                docs = total = 0
                seen.clear()
    yield rows()


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges from ``starts`` to ``ends``, one after another."""
    n = ends - starts
    return np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())


def _counted(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """All different words of some texts, and for each text and word in it the text's place, the word's and its count."""
    listed = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    word, doc = pc.list_flatten(listed).view(pa.binary()), pc.list_parent_indices(listed)
    there = pc.greater(pc.binary_length(word), 0)
    coded, doc = word.filter(there).dictionary_encode(), doc.filter(there).to_numpy().astype(np.int64)
    words = coded.dictionary.to_pylist()
    pairs, counts = np.unique(doc * max(1, len(words)) + coded.indices.to_numpy(), return_counts=True)
    return words, *np.divmod(pairs, max(1, len(words))), counts.astype(np.int32)


def _index(most_docs: int):
    """Turns ``id, text`` rows into rows of ``PART``, each of about ``most_docs`` documents at most."""
    def part(numbers: dict[bytes, int], found: list[tuple]) -> pa.RecordBatch:
        words = sorted(numbers)
        rank = np.empty(len(words), np.int64)
        rank[[numbers[w] for w in words]] = np.arange(len(words))
        # Documents with like words and lengths share blocks, which keeps the blocks' bounds low.
        found.sort(key=lambda d: d[:3])
        word = rank[np.concatenate([d[3] for d in found])]
        doc = np.repeat(np.arange(len(found)), [len(d[3]) for d in found])
        by_word = np.argsort(word, kind="stable")
        first: dict[bytes, int] = {}
        alike = [first.setdefault(d[5], place) for place, d in enumerate(found)]
        return _row(PART, [words, np.searchsorted(word[by_word], np.arange(len(words) + 1)), doc[by_word],
                           np.concatenate([d[4] for d in found])[by_word], [d[2] for d in found], [d[1] for d in found], alike])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found, postings = {}, [], 0
        for batch in in_slices(batches, 2_048):
            words, doc, own, counts = _counted(batch.column(1))
            short = np.fromiter(map(len, words), np.int64, len(words)) <= 3
            known = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            for id_, start, end in zip(batch.column(0).to_pylist(), ends, ends[1:]):
                if start == end:
                    continue
                n, used = counts[start:end], own[start:end]
                mark = np.argmax(n * short[used])
                order = np.argsort(known[used])
                mine, n_mine = known[used][order], n[order]
                digest = hashlib.sha256(mine.tobytes() + n_mine.tobytes()).digest()  # of the counts of all words
                found.append((words[used[mark]] if short[used[mark]] else b"", int(n.sum()), id_, mine, n_mine, digest))
            postings += len(own)
            if len(found) >= most_docs or postings >= SHARD_POSTINGS:
                yield part(numbers, found)
                numbers, found, postings = {}, [], 0
        if found:
            yield part(numbers, found)

    return index


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        counted = [Counter(_words(text.as_py())) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([_character(c) for c in counted], pa.binary()),
             pa.array([list(c) for c in counted], pa.list_(pa.binary()))], ["query", "id", "mark", "words"])


def _packed_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All ``query, id, mark, word, docs`` rows of a partition become one row of ``QUERIES``, like queries next to each other."""
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    coded = table["word"].chunk(0).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    number, holders = rank[coded.indices.to_numpy()], np.zeros(len(order), np.int64)
    holders[number] = table["docs"].to_numpy()
    mark = table["mark"].chunk(0).dictionary_encode().indices.to_numpy()
    query = table["query"].to_numpy()
    by_query = np.lexsort((number, query, mark))
    query = query[by_query]
    starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
    yield _row(QUERIES, [coded.dictionary.take(pa.array(order)).to_pylist(), holders, query[starts], table["id"].to_numpy()[by_query][starts],
                         np.append(starts, len(query)), number[by_query]])


class Part:
    """A part of the index, ready for search."""

    def __init__(self, batch: pa.RecordBatch, row: int, mean_words: float):
        self.words, self.starts, self.docs, self.counts, self.ids, lengths, self.alike = _unpacked(batch, row, PART)
        self.norms = K1 * (1 - B + B * lengths / mean_words)
        holders = np.diff(self.starts)
        self.keys = np.repeat(np.arange(len(holders)) << 16, holders)
        self.keys += self.docs
        counts = self.counts.astype(np.float32)
        self.weights = counts * np.float32(K1 + 1) / (counts + self.norms.astype(np.float32)[self.docs])
        self.by_id = np.argsort(self.ids, kind="stable")
        self.blocks = -(-len(self.ids) // BLOCK_DOCS)
        common = np.argsort(-holders, kind="stable")[:MATRIX_WORDS]
        common = common[holders[common] * 20 > len(self.ids)]
        self.columns = np.full(len(holders) + 1, -1)  # the last one stands for words that are not here
        self.columns[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), self.blocks * BLOCK_DOCS), np.float32)
        for row_, word in enumerate(common):
            held = slice(self.starts[word], self.starts[word + 1])
            self.matrix[row_, self.docs[held]] = self.weights[held]
        self.most = self.matrix.reshape(len(common), self.blocks, BLOCK_DOCS).max(axis=2)

    def scores(self, words: np.ndarray, values: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; words that are not here have number -1."""
        keys = (words << 16) + docs[:, None]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        counts = np.where(self.keys[at] == keys, self.counts[at], 0)
        return (values * (counts * (K1 + 1) / (counts + self.norms[docs][:, None]))).sum(axis=1)


class Queries:
    """Some queries and the ``k`` best documents for each among the parts seen so far."""

    def __init__(self, batch: pa.RecordBatch, row: int, n_docs: int, k: int):
        self.words, holders, self.queries, self.ids, self.starts, self.numbers = _unpacked(batch, row, QUERIES)
        self.values = np.log1p((n_docs - holders + 0.5) / (holders + 0.5))
        self.found, self.best = np.zeros((len(self.ids), k), np.int64), np.zeros((len(self.ids), k))

    def search(self, part: Part) -> None:
        places = pc.index_in(self.words, value_set=part.words).fill_null(-1).to_numpy().astype(np.int64)
        for first in range(0, len(self.ids), TOGETHER):
            asked = np.arange(first, min(first + TOGETHER, len(self.ids)))
            scores = self._quick_scores(part, places, asked)
            left, right = (np.searchsorted(part.ids, self.ids[asked], side, sorter=part.by_id) for side in ("left", "right"))
            for own in np.flatnonzero(left < right):
                scores[own, part.by_id[left[own]:right[own]]] = 0
            for row, query in zip(scores, asked):
                self._take(part, places, query, row)

    def _quick_scores(self, part: Part, places: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Scores in single precision; 0 in blocks that cannot reach any query's best."""
        scores = np.zeros((len(asked), part.blocks * BLOCK_DOCS), np.float32)
        common = np.zeros((len(asked), len(part.matrix)), np.float32)
        for row, query in enumerate(asked):
            own = self.numbers[self.starts[query]:self.starts[query + 1]]
            words, values = places[own], self.values[own]
            columns = part.columns[words]
            common[row, columns[columns >= 0]] = values[columns >= 0]
            rare = (words >= 0) & (columns < 0)
            starts, ends = part.starts[words[rare]], part.starts[words[rare] + 1]
            postings = _spread(starts, ends)
            scores[row] = np.bincount(part.docs[postings], part.weights[postings] * np.repeat(values[rare], ends - starts), scores.shape[1])
        by_block = scores.reshape(len(asked), part.blocks, BLOCK_DOCS)
        bounds = by_block.max(axis=2) + common @ part.most
        opened = (bounds * (1 + SLACK) >= self.best[asked, -1:]).any(axis=0)
        for block in range(part.blocks):
            if opened[block]:
                by_block[:, block] += common @ part.matrix[:, block * BLOCK_DOCS:(block + 1) * BLOCK_DOCS]
            else:
                by_block[:, block] = 0
        return scores

    def _take(self, part: Part, places: np.ndarray, query: int, scores: np.ndarray) -> None:
        """Score what may be among the best exactly, and keep the best."""
        k = self.best.shape[1]
        docs = np.flatnonzero(scores >= max(self.best[query, -1] * (1 - SLACK), 1e-30))
        if len(docs) > k:
            near = scores[docs]
            docs = docs[near >= np.partition(near, -k)[-k] * (1 - 2 * SLACK)]
        if not len(docs):
            return
        own = self.numbers[self.starts[query]:self.starts[query + 1]]
        alike, which = np.unique(part.alike[docs], return_inverse=True)
        exact = part.scores(places[own], self.values[own], alike.astype(np.int64))[which]
        ids, scores = np.append(self.found[query], part.ids[docs]), np.append(self.best[query], exact)
        order = np.lexsort((ids, -scores))[:k]
        self.found[query], self.best[query] = ids[order], scores[order]

    def rows(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.best)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.queries[row], self.ids[row], self.found[row, place], self.best[row, place])],
                                          ["query", "query_id", "doc_id", "score"])


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, doc_id, score, rank``: for each query document the ``k`` best of all other ``docs``.

    Words are runs without white space, letters A-Z in lower case; each distinct word of a
    query counts once.  Equal scores go by the smaller id.  Null and empty texts match nothing;
    rows without an id are left out; repeated rows compete each, but none with its own id.
    """
    id_and_text = F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").cast("binary").alias("text")
    texts = docs.where("doc_id is not null").select(*id_and_text)
    counts = stored(texts.select("text").mapInArrow(_word_counts, "word binary, docs long, words long")
                    .groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")), "word_counts")
    corpus = counts.where("word is null").first()
    n, mean_words = (corpus["docs"], max(1.0, corpus["words"] / max(1, corpus["docs"]))) if corpus else (0, 1.0)
    shards, groups = max(1, -(-n // SHARD_DOCS)), max(1, -(-n // GROUP_DOCS))
    parts = stored(texts.repartitionById(shards, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                   .mapInArrow(_index(2 * SHARD_DOCS), _schema(PART)), "index_parts")

    asked = stored(queries.where("doc_id is not null").select(F.monotonically_increasing_id().alias("query"), *id_and_text)
                   .mapInArrow(_asked, "query long, id long, mark binary, words array<binary>"), "query_words")
    packs = max(1, -(-asked.count() // ASKED))
    pack = F.pmod(F.xxhash64("query"), F.lit(packs)).cast("int")
    packed = stored(asked.select("query", "id", "mark", F.explode("words").alias("word")).join(counts.select("word", "docs"), "word")
                    .select("query", "id", "mark", "word", "docs").repartitionById(packs, pack)
                    .mapInArrow(_packed_queries, _schema(QUERIES)).withColumn("pack", F.spark_partition_id()), "packed_queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Queries] = {}
        for batch in batches:
            for row, number in enumerate(batch.column("pack").to_pylist()):
                if number not in held:
                    held[number] = Queries(batch, row, n, k)
                held[number].search(Part(batch, row, mean_words))
        for found in held.values():
            yield found.rows()

    # Every task holds one row of queries, and a group of parts streams past it, one at a time as each takes megabytes.
    best = (parts.coalesce(groups).hint("shuffle_replicate_nl").crossJoin(packed.repartitionById(packs, F.col("pack")))
            .mapInArrow(search, "query long, query_id long, doc_id long, score double"))
    with arrow_rows(docs.sparkSession, 1):
        matches = stored(best, "shard_matches")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return matches.withColumn("rank", place).where(F.col("rank") <= k).drop("query")
