"""Packing tokenised documents into fixed-length training sequences by best fit over lengths.

The plan is made from the histogram of piece lengths, which has at most as many entries as
a sequence has tokens, whatever the size of the corpus.  It says where the pieces of each
length go by their rank; pieces then take their places by a join on length and rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.tables import running, stored

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
CACHED_WORDS = 400_000
ROWS_AT_ONCE = 2000
END_WORD = b"\x01"
MARKERS = (b"<|startoftext|>", b"<|endoftext|>")  # one token each, if spelled exactly so
MARKS = b"!#$%&()*+,-./:;<=>?@[]^_`{|}~"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, next_rank long, sequence long, copies long, at long"

_tokenizers: dict = {}


def _encoder(path: str):
    """A function from text to token ids, which looks up words after their first use.

    The tokenizer treats words between blanks independently and ignores case.  It also treats
    the marks after a letter or digit apart, so most new words need only their stem encoded.
    Words of small letters a-z are in the vocabulary's own form already and skip all preparation;
    the vocabulary marks the tokens that end them.
    Words with one of ``MARKERS`` keep their case and are encoded whole.
    Both tables start anew when they are full, and go with the function.
    """
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        letters = Tokenizer(tokenizer.model)
        letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        last = np.zeros(max(vocabulary.values()) + 1, bool)
        last[[k for token, k in vocabulary.items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True
        _tokenizers[path] = tokenizer, letters, last
    (tokenizer, letters, last), known, parts = _tokenizers[path], {}, {}
    marked: dict[bytes, bytes] = {}
    end_word = tokenizer.encode(END_WORD.decode(), add_special_tokens=False).ids[0]

    def learn(words: set[bytes]) -> None:
        whole, split = [], []
        for word in words:
            stem = word.rstrip(MARKS)
            if len(stem) < len(word) and stem[-1:].isalnum():
                split.append((word, stem, word[len(stem):]))
            else:
                whole.append(word)
        new = {*whole, *(stem for _, stem, _ in split), *(marks for _, _, marks in split)}.difference(parts)
        simple = [p for p in new if p.isalpha() and p.islower()]
        if simple:
            ids = np.array(letters.encode_batch_fast([b" ".join(simple).decode()], add_special_tokens=False)[0].ids, "<u4")
            keep(simple, ids, np.flatnonzero(last[ids]) + 1, 0)
        other = new.difference(simple)
        # One call for many: a control character ends each word, and its id tells them apart.
        for group in ([p for p in other if END_WORD not in p], *([p] for p in other if END_WORD in p)):
            text = b"".join([p + b" " + END_WORD + b" " for p in group]).decode("utf-8")
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == end_word)
            keep(group, ids, ends[-1:] if len(group) == 1 else ends, 4)
        for word in whole:
            known[word] = parts[word]
        for word, stem, marks in split:
            known[word] = parts[stem] + parts[marks]

    def keep(group: list[bytes], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Note the ids of each word of ``group``, which end before ``ends``; ``gap`` bytes follow each."""
        raw, start = ids.tobytes(), 0
        for part, end in zip(group, (4 * ends).tolist()):
            parts[part] = raw[start:end]
            start = end + gap

    def with_markers(word: bytes) -> bytes:
        if word not in marked:
            if len(marked) > CACHED_WORDS:
                marked.clear()
            tokenizer.encode_special_tokens = False
            marked[word] = np.array(tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids, "<u4").tobytes()
            tokenizer.encode_special_tokens = True
        return marked[word]

    def encode(text: str) -> np.ndarray:
        raw = text.encode("utf-8", "replace")
        if any(marker in raw for marker in MARKERS):
            return np.frombuffer(b"".join([
                *(with_markers(word) if any(marker in word for marker in MARKERS) else plain(word) for word in raw.split()),
                END_ID.to_bytes(4, "little")]), "<u4")
        return np.frombuffer(plain(raw) + END_ID.to_bytes(4, "little"), "<u4")

    def plain(raw: bytes) -> bytes:
        if b"\xcc" not in raw and b"\xcd" not in raw:  # no accents apart from their letters, which case may affect
            raw = raw.lower()
        words = raw.split()
        if len(known) > CACHED_WORDS:
            known.clear()
        if len(parts) > CACHED_WORDS:
            parts.clear()
        found = list(map(known.get, words))
        if None in found:
            learn({word for word, ids in zip(words, found) if ids is None})
            found = map(known.__getitem__, words)
        return b"".join(found)

    return encode


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS,
                     with_ids: bool = False) -> DataFrame:
    """Each document's token ids and the end mark, cut into pieces of ``length`` tokens.

    ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.  A null text
    counts as empty: one piece with the end mark alone.
    """
    path = os.path.join(tokenizer_dir, TOKENIZER)
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        names = [c.split()[0] for c in schema.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]

        def made(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        rows = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((doc_id.as_py(), piece, start, len(part), zlib.crc32(part), part.astype("i4"))[:len(names)])
                    if len(rows) == ROWS_AT_ONCE:
                        yield made(rows)
                        rows = []
        yield made(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan sequences for ``counts`` pieces of each length, longest first, each where least room is left.

    Sequences filled alike form runs, which the plan treats as one.  A row ``(length,
    first_rank, next_rank, sequence, copies, at)`` puts the pieces of these ranks into a run
    that begins at ``sequence``, ``copies`` to each, from offset ``at``.
    """
    plan, rooms, runs, n_sequences = [], [], {}, 0

    def put_back(room: int, run: tuple[int, int]) -> None:
        if room > 0:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append(run)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[k]
            else:
                room, first, n = capacity, n_sequences, -(-(total - rank) // (capacity // length))
                n_sequences += n
            copies = min(room // length, total - rank)
            used = min(n, (total - rank) // copies)
            plan.append((length, rank, rank + used * copies, first, copies, capacity - room))
            rank += used * copies
            put_back(room - copies * length, (first, used))
            if used < n:
                put_back(room, (first + used, n - used))
    return plan


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces``, none longer than ``capacity``.

    Pieces of one length are ranked by hash bucket and id, so a length that very many pieces
    share is spread over tasks.  The plan has a bounded number of rows for a ``capacity``.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit(counts, capacity), PLAN)
    ranked = running(pieces, ["length"], F.lit(1), ["doc_id", "piece", "ids_crc32"], "rank")
    of_run = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("first_rank"))
                        & (F.col("rank") < F.col("next_rank")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(of_run / F.col("copies")))
            .withColumn("offset", F.col("at") + of_run % F.col("copies") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes, and with ``with_ids`` its tokens.

    Repeated rows and ids are packed each; no rows give none.
    """
    return packed(stored(tokenized_pieces(docs, tokenizer_dir, capacity, with_ids), "token_pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences: ``sequence_id``, the ``doc_ids`` in it by place, and its token ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pack_documents(docs, tokenizer_dir, capacity, with_ids=True).groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids")))
