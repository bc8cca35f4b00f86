"""Quality measures against a plain count, and the rules' verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from featurelake.llm import quality

COLUMNS = "doc_id long, text string, n_words string, kept int"


def measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    covered = {j for found in places.values() if len(found) > 1 for i in found for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n\t\r\n", "one", "a b", "a a a", "a a a a", "é ü 한글 😀 |", "x\n\nx\n x\nx", "b " * 50_000]
    texts += ["".join(rnd.choice(["a", "b", "c# ", " ", "\n", "\t", "|", " and "]) for _ in range(rnd.randrange(200)))
              for _ in range(300)]
    rows = [(i % 290 if i else None, t, "x", 0) for i, t in enumerate(texts)]
    got = quality.judged(spark.createDataFrame(rows, COLUMNS).coalesce(1)).collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        want = measures(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row.kept == (not row.broken_rules) and not (row.kept and row.base_failed)


def test_verdicts(spark):
    rnd = random.Random(5)
    prose = " ".join(rnd.choice(["the", "of", "and", "in", f"river{i}", f"stone{i}", f"light{i}"]) for i in range(80))
    texts = {"good": prose, "long_name": "q" * 90 + " " + prose, "symbols": prose.replace(" ", " ## "),
             "stop_words": prose.upper(), "too_short": "Short and good.", "repeated_wording": "buy it now " * 40,
             "unfinished_lines": prose + "...", "repeated_lines": prose + "\nmenu" * 9, "bullet_lines": "- " + prose}
    rows = [(i, t, "", 0) for i, t in enumerate(texts.values())]
    got = dict(zip(texts, quality.judged(spark.createDataFrame(rows, COLUMNS).coalesce(1)).collect()))
    assert got["good"].kept and got["long_name"].kept
    for name in list(texts)[2:]:
        assert name in got[name].broken_rules and not got[name].kept


def test_rules_are_a_parameter_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "a b c", "", 0)], COLUMNS)
    few = [quality.Rule("many_words", "n_words", most=2)]
    assert quality.judged(docs, few, ()).first().broken_rules == ["many_words"]
    assert quality.judged(docs, (), ()).first().kept
    assert quality.judged(docs.limit(0)).count() == 0
