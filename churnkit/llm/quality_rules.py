"""Quality rules for texts: measures of length, symbols, stop words and lines, held against a table of thresholds.

The table is compiled into one projection of built-in expressions, so documents are judged where
they are read, without a shuffle or a user function.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, VISIBLE = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "with", "as", "on", "are",
              "der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "ein", "eine", "im",
              "le", "la", "les", "des", "et", "est", "un", "une", "du", "que", "dans", "pour",
              "el", "los", "las", "de", "en", "y", "por", "se", "del", "para", "con", "su"]


class Rule(NamedTuple):
    """A text fails a rule when its measure lies below ``least`` or above ``most``; either may be None."""

    name: str
    measure: str
    least: float | None
    most: float | None


RULES = [
    Rule("too short or too long", "n_words", 20, 100_000),
    Rule("repeats itself", "repeated_share", None, 0.3),
    Rule("odd word length", "mean_word_chars", 2, 12),
    Rule("too many symbols", "symbols_per_word", None, 0.1),
    Rule("too few stop words", "stop_word_share", 0.05, None),
    Rule("repeated lines", "repeated_line_share", None, 0.3),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row."""
    return F.get(F.transform(F.array(value), body), 0)


def _window_hashes(words: Column) -> Column:
    """Hashes of all windows of eight words, each made of two halves' hashes."""
    joined = lambda step: lambda half: F.transform(half, lambda h, i: F.xxhash64(h, F.get(half, i + step)))
    return F.slice(_let(_let(joined(1)(words), joined(2)), joined(4)), 1, F.size(words) - WINDOW + 1)


def _covered(windows: Column, size: int) -> Column:
    """How many words lie in windows whose hash occurs twice or more in ``windows``."""
    def repeated(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        return F.filter(ordered, lambda w, i: same(w, F.get(ordered, i - 1)) | same(w, F.get(ordered, i + 1)))

    def total(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    return _let(F.sort_array(F.transform(_let(ordered, repeated), lambda w: w["place"])), total)


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows as a struct ``row``, with the measures that rules can name.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines with a word;
    those equal to an earlier one), ``n_repeat_words`` (words in eight-word windows found twice or more
    in the text) and ``n_stop_words``.  Ratios: ``mean_word_chars``, ``symbols_per_word``,
    ``stop_word_share``, ``repeated_share`` and ``repeated_line_share``; 0 for a text without words.
    """
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BLANK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(VISIBLE))
    staged = (docs.select(F.struct("*").alias("row"))
              .withColumns({"words": words, "lines": lines})
              .withColumn("windows", F.when(F.size("words") >= WINDOW, _let(
                  F.transform("words", lambda w: F.xxhash64(w)), _window_hashes)).otherwise(F.array().cast("array<bigint>"))))
    counted = staged.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, BLANK, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0)
        .otherwise(_covered(F.col("windows"), WINDOW)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return counted.withColumns({
        "mean_word_chars": share("word_chars", "n_words"), "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"), "repeated_share": share("n_repeat_words", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines")})


def failed_rules(rules: list[Rule]) -> Column:
    """The names of the rules that a measured text fails, in the table's order."""
    def fails(rule: Rule) -> Column:
        low = F.lit(False) if rule.least is None else F.col(rule.measure) < rule.least
        high = F.lit(False) if rule.most is None else F.col(rule.measure) > rule.most
        return F.when(low | high, F.lit(rule.name))
    return F.array_compact(F.array(*map(fails, rules))) if rules else F.array().cast("array<string>")


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """Measure every text and name the rules it fails; ``kept`` marks those that fail none.

    Returns the input row as a struct ``row``, so that its columns can't clash with the measures, the
    measures of :func:`measure_texts`, ``failed`` and ``kept``.  A null text has no words; equal rows are
    judged alike, one by one; an empty table gives no rows.
    """
    return measure_texts(docs, text_col).withColumn("failed", failed_rules(rules)).withColumn("kept", F.size("failed") == 0)
