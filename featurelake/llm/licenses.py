"""Finding licence notices in texts, by phrases and by similarity to known notices.

The similarity search is an exact containment join of notices with blocks of text.  A notice's
words are ordered by how many documents of the corpus hold them.  To hold ``LEAST_SHARE`` of
the words, a block must hold one of the rarest few, so only blocks around these are looked at,
and only while the words still to come can reach the share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 0.8
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _named(name: str) -> str:
    """A pattern for a licence's name where it stands for the licence, not for its maker or a product."""
    return f" under (the |an? )?{name} | {name} (\\d clause |style |x11 |expat |software |public )?licen[sc]es? "


# Opening sentences of common licence notices.  Where another licence's notice has nearly the
# same words, a pattern tells them apart: it must be found in the words around the match.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", _named("apache")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     " attribution (?!non ?commercial|share ?alike|no ?deriv)"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation", " gnu general public "),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", " person (?!or organization )"),
    ("mit", "Released under the MIT License", _named("mit")),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     _named("mozilla")),
    ("apache-2.0", "Released under the Apache License 2.0", _named("apache")),
    ("bsd", "Released under the BSD License", _named("bsd")),
    ("mpl-2.0", "Released under the Mozilla Public License 2.0", _named("mozilla")),
    ("bsl-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license", " person or organization "),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License as published by the Free Software Foundation", " (lesser|library) general public "),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License as published by the Free Software Foundation", " affero general public "),
    *((label, f"This work is licensed under a Creative Commons Attribution-{terms} 4.0 International License", pattern)
      for label, terms, pattern in [
          ("cc-by-nc", "NonCommercial", " attribution non ?commercial (?!share ?alike|no ?deriv)"),
          ("cc-by-nc-nd", "NonCommercial-NoDerivatives", " attribution non ?commercial no ?deriv"),
          ("cc-by-nc-sa", "NonCommercial-ShareAlike", " attribution non ?commercial share ?alike "),
          ("cc-by-nd", "NoDerivatives", " attribution no ?deriv"),
          ("cc-by-sa", "ShareAlike", " attribution share ?alike ")]),
]
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD_BYTES = bytes(b if b >= 128 or re.match(rb"[a-z0-9]", bytes([b])) else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_WORD_BYTES).split()


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents of the whole corpus each of a few ``words`` stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
                                         ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class Notice:
    """A notice's distinct words, rarest first, and what a block needs to match it."""

    def __init__(self, label: str, text: str, frequencies: dict[bytes, int], pattern: str = ""):
        words = words_of(text)
        self.label, self.length, self.pattern = label, len(words), re.compile(pattern.encode())
        self.words = sorted(set(words), key=lambda w: (frequencies.get(w, 0), w))
        self.needed = math.ceil(LEAST_SHARE * len(self.words))
        self.rare = frozenset(self.words[:len(self.words) - self.needed + 1])

    def best_share(self, words: list[bytes], places: dict[bytes, list[int]]) -> float:
        """The largest share of the notice that one block holds; 0 below ``LEAST_SHARE`` or without its pattern.

        Blocks are twice as long as the notice and begin every length of it, so each stretch
        of its length lies within one.
        """
        blocks = {max(0, b) for w in self.rare for p in places.get(w, ())
                  for b in (p // self.length, p // self.length - 1)}
        best = 0
        for block in blocks:
            around = words[block * self.length:(block + 2) * self.length]
            held = set(around)
            if len(held) < self.needed:
                continue
            found = 0
            for rank, word in enumerate(self.words):
                found += word in held
                if found + len(self.words) - rank - 1 < self.needed:
                    break
            else:
                if found > best and self.pattern.search(b" " + b" ".join(around) + b" "):
                    best = found
        return best / len(self.words)


def _scan(text: str | None, notices: list[Notice], rare: frozenset[bytes]) -> tuple:
    words = words_of(text)
    line = b" " + b" ".join(words) + b" "
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        counted = place = 0
        at = line.find(wanted := f" {phrase} ".encode())
        while at >= 0:
            place += line.count(b" ", counted, at)
            counted = at
            starts.append(place)
            base.add(label)
            at = line.find(wanted, at + 1)
    labels, score = set(base), float(bool(base))
    if found := rare.intersection(words):
        places: dict[bytes, list[int]] = {}
        for k, word in enumerate(words):
            if word in found:
                places.setdefault(word, []).append(k)
        for notice in notices:
            if share := notice.best_share(words, places):
                labels.add(notice.label)
                score = max(score, share)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def found_licenses(docs: DataFrame, notices: list[tuple[str, ...]] = NOTICES) -> DataFrame:
    """``doc_id`` and what its text says about licences, one row per row of ``docs``.

    ``notices`` are labels and texts, and where needed a pattern as in ``NOTICES``.

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and ``last_word`` are the first
    and last of them in words from 0.  ``labels`` adds the notices that some block holds to
    ``LEAST_SHARE`` of their words.  ``score`` is that share, or 1 with a phrase.  A null text
    counts as empty: no words, no labels, score 0.
    """
    frequencies = word_frequencies(docs, {w for _, text, *_ in notices for w in words_of(text)})
    known = [Notice(label, text, frequencies, *pattern) for label, text, *pattern in notices]
    rare = frozenset().union(*(n.rare for n in known))

    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([_scan(t, known, rare) for t in texts], columns=[c.split()[0] for c in FOUND.split(", ")])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", F.pandas_udf(scan, FOUND)(F.col("text").cast("string")).alias("found")).select(
        "doc_id", "found.*")
