"""Corpus operators on small made-up rows, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelake.llm import language, licenses, lines, mixing, packing, search, secrets, sharding, simhash
from featurelake.llm.tables import components, stored

TOKENIZERS = os.environ["TOKENIZER_DIR"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row int, size string, doc string"
WORDS = "river stone light paper garden window summer engine market bridge forest letter copper silver".split()


def prose(seed: int, words: int = 60) -> str:
    """Made-up text in lines of twelve words."""
    rnd = random.Random(seed)
    drawn = [rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(words)]
    return "\n".join(" ".join(drawn[i:i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, null and repeated ids, repeated rows and one very long text.

    Columns named like the operators' own ones must not disturb them.
    """
    texts = [(1, prose(1)), (2, prose(1)), (2, prose(1)), (3, None), (4, ""), (None, prose(2)), (None, None),
             (5, prose(5, 30_000)), (6, "é 한글 ..."), (7, "!!! ???"), (8, prose(8)), (9, " \n\t ")]
    return spark.createDataFrame([(i, t, "en" if i != 4 else None, "s" if i != 3 else None, len(t or ""), 0, "x", "y")
                                  for i, t in texts], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def docs(spark):
    """300 made-up documents: one source holds a third, and every fifth text is copied from another one."""
    rows = [(i, prose(i % 240 if i % 5 else 7, 20 + i % 90), "en", "big" if i % 3 == 0 else f"s{i % 4}", 0) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_mix_meets_targets(docs):
    rows = mixing.mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target, size = Counter(), {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS for s in target)


def test_mix_weighs_sources_and_ignores_partitions(spark):
    """Made-up documents: sources a, b and c have enough words to take their full 5, 2 and 1 parts."""
    rows = [(i, "w " * (5 + i % 40), s) for i, s in enumerate("a" * 600 + "b" * 400 + "c" * 300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mixed_sizes(table.repartition(3), share=0.5).collect()}
    targets = {s: got[i].target for i, s in ((0, "a"), (600, "b"), (1000, "c"))}
    assert targets["a"] == pytest.approx(2.5 * targets["b"]) and targets["b"] == pytest.approx(2 * targets["c"])
    again = {r.doc_id: r for r in mixing.mixed_sizes(table.repartition(7, "text"), share=0.5).collect()}
    assert got == again
    assert all(bool(r.shards) == (r.taken > 0) for r in got.values())


def test_mixed_texts_are_parts_of_their_documents(docs):
    texts = {r.doc_id: " ".join(r.text.split()) for r in docs.collect()}
    mixed = mixing.mixed_documents(docs).collect()
    assert all(" ".join(r.text.split()) in texts[r.doc_id] for r in mixed)
    total = {r.doc_id: r.taken for r in mixing.mixed_sizes(docs).collect()}
    assert sum(len(r.text.split()) for r in mixed) == pytest.approx(sum(total.values()), rel=0.05)


def test_best_fit_fills_sequences():
    rnd = np.random.default_rng(3)
    counts = {int(n): int(c) for n, c in zip(rnd.choice(100, 40, replace=False) + 1, rnd.integers(1, 500, 40))}
    used, placed = defaultdict(list), Counter()
    for length, first, end, sequence, copies, at in packing.best_fit(counts, 100):
        for k in range(end - first):
            used[sequence + k // copies].append((at + k % copies * length, length))
        placed[length] += end - first
    assert placed == counts
    for parts in used.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 100
    assert len(used) <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_packed_pieces_give_the_tokens_back(odd_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, packing.TOKENIZER))
    ids = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in odd_docs.collect()]
    want = Counter(zlib.crc32(np.array(x[i:i + 2048], "<u4")) for x in ids for i in range(0, len(x), 2048))
    pieces = packing.pack_documents(odd_docs, TOKENIZERS).collect()
    assert Counter(r.ids_crc32 for r in pieces) == want
    sequences = packing.packed_sequences(odd_docs, TOKENIZERS).collect()
    assert sum(len(r.ids) for r in sequences) == sum(map(len, ids)) and max(len(r.ids) for r in sequences) <= 2048


def test_marker_texts_are_single_tokens(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, packing.TOKENIZER))
    # Made-up texts with the tokenizer's own markers in them.
    texts = ["One <|endoftext|> two", "Ab,<|startoftext|>C's<|endoftext|><|endoftext|> D", "<|ENDOFTEXT|> x <|endoftext|>",
             "<|ENDOFTEXT|> only", "e\u0301<|endoftext|>E\u0301 \u00c9", "plain <|endoftext |>"]
    pieces = packing.tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1),
                                      TOKENIZERS, with_ids=True).collect()
    assert {r.doc_id: r.ids for r in pieces} == {
        k: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}


def test_words_known_and_new_give_the_tokenizer_s_ids():
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, packing.TOKENIZER)
    tokenizer, encode = Tokenizer.from_file(path), packing._encoder(path)
    for text in ("stone light", "Stone, light; glasshouse glasshouse! x1 don't", "\u00e9t\u00e9 stone\x01 ... a\x01b glasshouse, 12:30", "", "light"):
        assert encode(text).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_near_copies_match_all_pairs(docs):
    rows = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_copies(docs).collect()}
    root = {i: i for i in rows}
    for _ in rows:
        new = {i: min(root[j] for j in rows if (rows[i][0] ^ rows[j][0]).bit_count() <= 3) for i in rows}
        if new == root:
            break
        root = new
    assert root == {i: c for i, (_, c) in rows.items()}
    assert {r.doc_id for r in simhash.without_near_copies(docs).collect()} == set(root.values())


def test_repeated_passages_go_once(spark):
    passage = "\n".join(prose(50 + k, 12) for k in range(12))
    long_line = prose(90, 80).replace("\n", " ")
    texts = [prose(1) + "\n" + passage + "\n" + prose(2), prose(3) + "\n" + passage, prose(4) + "\n" + long_line,
             long_line + "\n" + prose(5), prose(6)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in lines.without_repeated_chunks(df).collect()}
    assert [out[i].text for i in (0, 2, 4)] == [texts[i] for i in (0, 2, 4)]
    assert out[3].text == prose(5) and out[3].removed_chunks == [long_line]
    assert 0 < len(out[1].removed_chunks) and len(out[1].text) < len(texts[1]) - len(passage) / 3
    assert prose(3, 12) in out[1].text


def test_passages_are_sought_in_few_texts_at_a_time(spark, monkeypatch):
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, limits = spark.conf.get(limit), {}

    def noted(df, name):
        limits[name] = int(spark.conf.get(limit))
        return stored(df, name)

    monkeypatch.setattr(lines, "stored", noted)
    df = spark.createDataFrame([(k, prose(1)) for k in range(3)], "doc_id long, text string")
    assert sum(len(r.removed_chunks) for r in lines.without_repeated_chunks(df).collect()) == 2
    assert max(limits["line_runs"], limits["original_passages"]) <= 1000 and spark.conf.get(limit) == before


def test_whole_passages_go_wherever_lines_are_cut(spark):
    passages = [prose(200 + k, 60) for k in range(30)] + [
        "\n".join(prose(300 + k + j, 30).replace("\n", " ") for j in (0, 50)) for k in range(30)]
    texts = [prose(400 + k, 36) + "\n" + p + "\n" + prose(500 + k, 36) for k, p in enumerate(passages)]
    again = [prose(600 + k, 36) + "\n" + p + "\n" + prose(700 + k, 36) for k, p in enumerate(passages)]
    chant = "\n".join(["la la la la la"] * 40)
    df = spark.createDataFrame(list(enumerate([*texts, *again, chant])), "doc_id long, text string")
    out = {r.doc_id: r for r in lines.without_repeated_chunks(df).collect()}
    assert [out[k].text for k in range(60)] == texts
    for k, passage in enumerate(passages):
        assert out[60 + k].text == prose(600 + k, 36) + "\n" + prose(700 + k, 36)
        assert out[60 + k].removed_chunks == [passage]
    assert 50 <= len(out[120].text.split()) < 100


def test_language_on_held_out_texts(spark):
    # Made-up words of two alphabets' habits.
    rows = [(i, " ".join(w[::-1] if i % 2 else w for w in re.sub(r"\d", "", prose(i)).split()), "ab"[i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = language.identified(df).join(df, "doc_id").where("held_out").collect()
    assert len(out) > 30 and sum(r.lang == r.lang_pred for r in out) >= 0.95 * len(out)


def test_languages_of_few_texts_with_many_copies_are_learned(spark):
    rows = [(prose(i), "a") for i in range(100)] + [(prose(1000 + k), x) for k, x in enumerate("bcdefg") for _ in range(500)]
    net = language.fitted(spark.createDataFrame(rows, "text string, lang string"), per_language=5)
    assert net.languages == list("abcdefg")


def test_unlabelled_documents_stay_and_missing_languages_are_filled(spark):
    # Made-up words of two alphabets' habits.
    rows = [(i, " ".join(w[::-1] if i % 2 else w for w in re.sub(r"\d", "", prose(i)).split()), "ab"[i % 2]) for i in range(200)]
    none = [(200, "123 ...", None), (201, None, None)]
    schema = "doc_id long, text string, lang string"
    unlabelled = spark.createDataFrame([(i, t, None) for i, t, _ in rows] + none, schema)
    assert {r.doc_id for r in language.with_known_language(unlabelled).collect()} == set(range(200))
    some = spark.createDataFrame([(i, t, x if i % 10 > 1 else None) for i, t, x in rows] + none, schema)
    out = {r.doc_id: r.lang for r in language.with_known_language(some).collect()}
    assert len(out) == 200 and sum(out[i] == x for i, _, x in rows) >= 195


def test_search_matches_full_scores(docs, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 100)
    texts = {r.doc_id: Counter(r.text.lower().split()) for r in docs.collect()}
    n, mean = len(texts), sum(sum(c.values()) for c in texts.values()) / len(texts)
    df = Counter(w for c in texts.values() for w in c)
    found = defaultdict(list)
    for r in search.best_matches(docs, docs.where("doc_id % 60 = 0"), 5).orderBy("rank").collect():
        found[r.query_id].append(r.score)
    assert len(found) == 5
    for q, got in found.items():
        scores = [sum(np.log1p((n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2
                      / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in texts[q] if w in c) for d, c in texts.items() if d != q]
        assert got == pytest.approx(sorted(scores, reverse=True)[:5], rel=1e-12)


def test_search_keeps_one_copy_of_queries_and_matches(spark, monkeypatch):
    # Made-up texts; the first 40 are equal and so tie for every query, whatever part of the index holds them.
    rows = [(i, prose(1 if i < 40 else i)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    written, write = {}, search.stored

    def stored(df, name):
        written[name] = write(df, name)
        return written[name]

    monkeypatch.setattr(search, "SHARD_DOCS", 50)
    monkeypatch.setattr(search, "stored", stored)
    found = defaultdict(list)
    for r in search.best_matches(docs, docs.where("doc_id % 20 = 0"), 5).orderBy("rank").collect():
        found[r.query_id].append(r.doc_id)
    assert len(found) == 20 and found[0] == [1, 2, 3, 4, 5] and found[20] == [0, 1, 2, 3, 4]
    assert written["index_parts"].count() >= 8
    assert written["packed_queries"].count() == 1 and written["shard_matches"].count() == 20 * 5


def test_many_pairs_of_equal_texts_stay_together(spark):
    rows = [(i, f"pair {i // 2} " + "x" * (i // 2 % 50)) for i in range(3000)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert (got.assign(pair=got.doc_id // 2).groupby("pair").shard.nunique() == 1).mean() > 0.999
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() / sizes.min() < 1.05


def test_documents_that_share_lines_meet(spark):
    # Made-up families of ten different texts with three common lines, among texts without any.
    rows = [(i, "\n".join([f"family {i // 10} says this in line {k} of everyone" for k in range(3)] + [prose(i, 12)])) for i in range(1000)]
    rows += [(i, prose(i)) for i in range(1000, 3000)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas().set_index("doc_id").shard
    together = [got[k:k + 10].value_counts().iloc[0] for k in range(0, 1000, 10)]
    assert sum(together) > 900  # at random, about 450 would be with most of their family


def test_places_of_phrases_in_a_long_text(spark):
    text = "CC-by x " * 60_000 + "all rights reserved"
    r = licenses.found_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (180_003, 60_001, 0, 180_000, "cc-by,reserved")


def test_secrets_by_place_and_owner(spark):
    # Made-up credentials.
    copied, own = "Abcdefgh1jklmnopqrstuvwxyz12", "Zyxwvut5rqponmlkjihgfedcba98"
    rows = [(1, "a", 'x Token = "0123456789abcdef"! secret=token: abcdefghijklmnop'), (2, "a", f"k {copied} {own}"),
            (3, "b", f"k {copied}"), (4, "b", "AKIAABCDEFGHIJKLMN \U0001f600 AKIASHORT"), (5, "b", None)]
    out = {r.doc_id: r for r in secrets.found_secrets(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert out[1].spans == "assign:2:27,hex:11:27" and (out[1].n_assign, out[1].n_hex) == (1, 1)
    assert out[2].spans == "opaque:31:59" and out[3].spans == "" and out[5].spans == ""
    assert out[4].spans == "access:0:18" and out[4].n_access == 1


def test_shards_are_even_and_keep_copies(docs):
    rows = sharding.balanced_shards(docs, 6).join(docs.select("doc_id", "text"), "doc_id").collect()
    size, slots, shards_of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards_of[r.text].add(r.shard)
    assert len(rows) == 300 and len(size) == 6
    assert max(size.values()) <= 1.03 * sum(size.values()) / 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in shards_of.values()) <= 1


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES[4][1]
    rows = [(1, "x CC-BY by cc by. All Rights\nreserved"), (2, prose(1) + " " + notice.replace("charge", "cost") + " " + prose(2)),
            (3, "permission granted"), (4, None)]
    out = {r.doc_id: r for r in licenses.found_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (out[1].n_base, out[1].first_word, out[1].last_word, out[1].base_labels) == (3, 1, 6, "cc-by,reserved")
    assert out[2].labels == "mit" and out[2].base_labels == "" and 0.8 <= out[2].score < 1
    assert out[3].labels == "" and (out[4].n_words, out[4].first_word, out[4].score) == (0, None, 0.0)


def test_similar_notices_keep_their_own_label(spark):
    work = "This work is licensed under a Creative Commons Attribution"
    texts = {
        "Released under the BSD License": "bsd", "Released under the MIT License": "mit",
        "Written at MIT. Released under the BSD License": "bsd", "Released under the MIT and BSD licenses": "bsd,mit",
        "Licensed under the GNU General Public License, version 2.0": "gpl", "Released under the Foo License": "",
        "Licensed under the Apache License, Version 2.0": "apache-2.0", f"{work} 4.0 International License": "cc-by",
        f"{work}-NonCommercial 4.0 International License": "cc-by-nc",
        f"{work}-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        f"{work} 4.0 International License. {work}-ShareAlike 4.0 International License": "cc-by,cc-by-sa"}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.labels for r in licenses.found_licenses(df).collect()}
    assert {t: out[k] for k, t in enumerate(texts)} == texts


OPERATORS = {
    "mixed sizes": (mixing.mixed_sizes, 12), "packing": (lambda d: packing.pack_documents(d, TOKENIZERS).where("piece = 0"), 12),
    "near copies": (simhash.near_copies, 12), "lines": (lines.without_repeated_chunks, 12), "languages": (language.identified, 12),
    "secrets": (secrets.found_secrets, 12), "shards": (sharding.balanced_shards, 12), "licences": (licenses.found_licenses, 12),
    "search": (lambda d: search.best_matches(d, d).where("rank = 1"), 5),
    "known languages": (language.with_known_language, 7), "one of near copies": (simhash.without_near_copies, 8),
    "unique lines": (lines.with_unique_lines, None), "mixed documents": (mixing.mixed_documents, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_missing_rows(odd_docs, no_docs, name):
    operator, n = OPERATORS[name]
    got = operator(odd_docs).collect()
    assert n is None or len(got) == n
    assert operator(no_docs).count() == 0
