"""Rule-based text quality: a table of thresholds on ratios, compiled into one projection.

Every measure is counted by built-in functions over the whole text.  A rule divides one
measure by another and states the least and most that a good text has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.tables import SPACE, WORD

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Frequent words that nearly every longer text in these languages holds.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was were with",
    "de": "als auf auch das dem den der des die ein eine für ist im in mit nicht sich sie und von zu",
    "fr": "au avec ce dans de des du en est et il la le les ne pas pour que qui sur un une",
    "es": "como con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """``measure``, divided by ``per`` unless that is None, must lie between ``least`` and ``most``."""
    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# A text that breaks one of these is never kept.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_wording", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("unfinished_lines", "n_unfinished_lines", "n_lines", most=0.3),
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeat_words(words: Column) -> Column:
    """How many words stand in a window of ``WINDOW_WORDS`` words that the text holds twice or more.

    Equal windows are neighbours once windows are sorted, so the cost stays near linear.
    """
    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return _with(placed, lambda p: F.array_sort(F.array_distinct(F.flatten(F.zip_with(
            F.slice(p, 1, F.greatest(F.size(p) - 1, F.lit(0))), F.slice(p, 2, F.size(p)),
            lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))))

    windows = F.when(F.size(words) >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1),
        lambda i: F.array_join(F.slice(words, i, WINDOW_WORDS), " "))).otherwise(F.array().cast("array<string>"))
    return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        _with(repeated(w), covered)))


def _of_words(words: Column) -> Column:
    stop_words = sorted({w for known in STOP_WORDS.values() for w in known.split()})
    either_case = [*stop_words, *(w.capitalize() for w in stop_words if len(w) > 1)]
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size(F.filter(words, lambda w: w.isin(either_case))).cast("long").alias("n_stop_words"),
        _repeat_words(words).cast("long").alias("n_repeat_words"))


def _of_lines(lines: Column) -> Column:
    def count(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern))).cast("long")

    return F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        count(f"^[{SPACE}]*[-*•‣●]").alias("n_bullet_lines"),
        count(rf"(\.\.\.|…)[{SPACE}]*$").alias("n_unfinished_lines"))


def _broken(rule: Rule) -> Column:
    """The rule's name if a text breaks it, else null.  Nothing divided by nothing is 0."""
    value = F.col(rule.measure).cast("double")
    if rule.per:
        value = F.coalesce(F.try_divide(value, F.col(rule.per)), F.lit(0.0))
    low = F.lit(False) if rule.least is None else value < rule.least
    high = F.lit(False) if rule.most is None else value > rule.most
    return F.when(low | high, rule.name)


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES, base_rules: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """``doc_id``, the measures of every text, ``base_failed``, ``broken_rules`` and ``kept``.

    Words stand between white space; a line counts if it has a word.  A null or empty text
    has measures of 0 and is not kept.  Rows are judged one by one, so repeated rows and null
    ids return as they came, and no rows give none.  Text in capitals has no stop words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = docs.select("doc_id", _with(words, _of_words).alias("_words"), _with(lines, _of_lines).alias("_lines"),
                           F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    return (measured.select("doc_id", "_words.*", "n_symbols", "_lines.*")
            .withColumn("_base", F.array_compact(F.array(*map(_broken, base_rules))))
            .withColumn("broken_rules", F.concat("_base", F.array_compact(F.array(*map(_broken, rules)))))
            .withColumn("base_failed", F.size("_base") > 0)
            .withColumn("kept", F.size("broken_rules") == 0).drop("_base"))
