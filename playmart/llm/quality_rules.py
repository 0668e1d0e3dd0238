"""Quality rules applied as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the
rules decides how much work is done but never which documents stay. The order
is estimated on a sample: each rule is timed alone and its rejections are
counted, and rules run by falling rejections per second. The cascade is one
``CASE WHEN`` expression, whose later branches are not evaluated for rows that
an earlier one rejects. Everything is built-in expressions on single rows;
nothing is shuffled.

A NULL or empty text has no words, so it breaks ``too_few_words``. Equal rows
get equal verdicts.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.storage import documents, written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
SAMPLE_ROWS = 2000


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def n_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.length(F.translate(F.coalesce(text, F.lit("")), SPACES, "")).cast("long")


def n_symbols(text: Column) -> Column:
    filled = F.coalesce(text, F.lit(""))
    return (F.length(filled) - F.length(F.translate(filled, SYMBOLS, ""))).cast("long")


def n_capitals(text: Column) -> Column:
    filled = F.coalesce(text, F.lit(""))
    return F.length(F.regexp_replace(filled, r"\P{Lu}+", "")).cast("long")


def _lines(text: Column) -> Column:
    """Lines with a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def n_lines(text: Column) -> Column:
    return F.size(_lines(text)).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = _lines(text)
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _three_word_hashes(words: Column) -> Column:
    """A 64-bit hash for each three consecutive words, in order."""
    return F.when(
        F.size(words) > 2,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _covered(hashes: Column) -> Column:
    """Words in windows whose hash occurs twice or more.

    Sorting (hash, position) puts equal windows side by side; the repeated
    positions in text order then each cover up to three words not yet covered.
    """
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(ordered),
        F.lit(0).cast("long"),
        lambda total, s: total + F.aggregate(
            F.array(F.array_sort(F.transform(
                F.filter(s, lambda x, j: (x.h == F.get(s, j + 1).h).eqNullSafe(True) | ((j > 0) & (x.h == F.get(s, F.greatest(j - 1, F.lit(0))).h))),
                lambda x: x.i,
            ))),
            F.lit(0).cast("long"),
            lambda part, p: part + F.aggregate(
                F.transform(p, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - at, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda a, b: a + b,
            ),
        ),
    )


def n_repeat_words(text: Column) -> Column:
    """Words in three-word windows that the text has twice or more, the first included.

    The inner ``aggregate`` over a one-element array binds the hashes to a
    variable, so they are computed once per row. Only texts with a repeated
    window are sorted.
    """
    return F.aggregate(
        F.array(words_of(text)),
        F.lit(0).cast("long"),
        lambda total, w: total + F.aggregate(
            F.array(_three_word_hashes(w)),
            F.lit(0).cast("long"),
            lambda part, h: part + F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0),
        ),
    )


MEASURES = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_capitals": n_capitals,
    "n_lines": n_lines,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}


@dataclass(frozen=True)
class Rule:
    """``broken`` takes a function from a measure's name to its column."""

    name: str
    broken: callable


RULES = (
    Rule("too_few_words", lambda m: m("n_words") < MIN_WORDS),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 5 * m("n_symbols") > m("n_words")),
    Rule("capitals", lambda m: 2 * m("n_capitals") > m("word_chars")),
    Rule("repeated_lines", lambda m: 10 * m("n_dup_lines") > 3 * m("n_lines")),
)


def by_rejection_per_cost(docs: DataFrame, rules=RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules in the order in which the cascade should try them.

    About ``sample_rows`` documents are drawn evenly from all of them, however
    many there are. Each rule is timed alone, less the time of a plain pass
    over the sample.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = written(docs.select(F.col(text).alias("t")).sample(share, seed=7), "quality-sample")

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.length("t") < 0)
    plain, _ = timed(F.length("t") < 0)

    def worth(rule: Rule) -> float:
        seconds, rejected = timed(rule.broken(lambda name: MEASURES[name](F.col("t"))))
        return rejected / max(seconds - plain, 1e-3)

    return sorted(rules, key=worth, reverse=True)


def first_broken(rules: list[Rule], measure) -> Column:
    """Name of the first rule in order that is broken; NULL if none is."""
    cascade = F.when(rules[0].broken(measure), rules[0].name)
    for rule in rules[1:]:
        cascade = cascade.when(rule.broken(measure), rule.name)
    return cascade


def keep_good(docs: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """The documents that break no rule, with their columns unchanged."""
    order = by_rejection_per_cost(docs, rules, text)
    return docs.where(first_broken(order, lambda name: MEASURES[name](F.col(text))).isNull())


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures, whether it breaks a base rule, and the cascade's verdict.

    The measures shown are needed for every row; the others are left to the
    cascade, which skips them for rows that an earlier rule rejects.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    order = by_rejection_per_cost(docs)
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = docs.select("doc_id", "text", *(MEASURES[name](F.col("text")).alias(name) for name in shown))
    base = [r for r in RULES if r.name in ("too_few_words", "repeated_words")]
    broken = first_broken(order, lambda name: F.col(name) if name in shown else MEASURES[name](F.col("text")))
    return measured.select(
        "doc_id", *shown,
        first_broken(base, F.col).isNotNull().alias("base_failed"),
        broken.isNull().alias("kept"),
    )
