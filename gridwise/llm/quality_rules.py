"""Quality rules: text ratios held against a table of thresholds, in SQL expressions only.

``RULES`` is the whole configuration.  It is compiled into one projection of
boolean columns; no Python runs on the executors and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very common words of the languages that the rules know.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "was", "for", "on", "that", "by", "with", "as", "at", "it", "from"),
    "de": ("der", "die", "das", "und", "in", "den", "von", "zu", "mit", "ist", "ein", "eine", "auf", "für", "nicht"),
    "fr": ("le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "est", "pour", "dans", "par", "pas"),
    "es": ("el", "la", "los", "las", "de", "y", "en", "un", "una", "que", "es", "por", "con", "para", "del", "se"),
}


@dataclass(frozen=True)
class Rule:
    """A ratio of two measures must lie between ``low`` and ``high``; its denominator counts as 1 at least."""
    name: str
    part: str
    whole: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("stop_words_per_word", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.3),
    Rule("shouted_words", "n_shouted_words", "n_words", high=0.3),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORD = r"[^\\x20\\x09-\\x0D]+"


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column per measure; null texts count as empty.

    ``n_repeat_words`` counts the words inside any three-word window that
    the text holds twice or more.  Windows are compared by 64-bit hashes,
    sorted so that equal ones are neighbours.
    """
    common = ", ".join(sorted({f"'{w}'" for words in STOP_WORDS.values() for w in words}))
    body = f"coalesce({text}, '')"
    steps = [
        {"_words": f"regexp_extract_all({body}, '{_WORD}', 0)",
         "_lines": f"filter(split({body}, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')"},
        {"_windows": "transform(slice(_words, 1, greatest(size(_words) - 2, 0)), "
                     "(w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))"},
        {"_sorted": "case when size(array_distinct(_windows)) < size(_windows) "
                    "then sort_array(transform(_windows, (h, i) -> struct(h, i))) end"},
        {"_starts": "sort_array(filter(transform(_sorted, (x, k) -> case when get(_sorted, k - 1).h = x.h "
                    "or get(_sorted, k + 1).h = x.h then x.i end), i -> i is not null))"},
        {"n_words": "size(_words)",
         "word_chars": f"char_length(regexp_replace({body}, '[\\\\x20\\\\x09-\\\\x0D]+', ''))",
         "n_symbols": f"regexp_count({body}, '[#*$%&|<>]')",
         "n_lines": "size(_lines)",
         "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
         "n_repeat_words": "coalesce(aggregate(transform(_starts, (s, k) -> least(3, coalesce(get(_starts, k + 1) - s, 3))),"
                           " 0, (a, b) -> a + b), 0)",
         "n_stop_words": f"size(filter(_words, w -> lower(w) in ({common})))",
         "n_bullet_lines": "size(filter(_lines, x -> x rlike '^\\\\s*[-*•]'))",
         "n_ellipsis_lines": "size(filter(_lines, x -> x rlike '(…|[.][.][.])\\\\s*$'))",
         "n_shouted_words": f"regexp_count({body}, '!!')"},
    ]
    for step in steps:
        docs = docs.withColumns({name: F.expr(sql).cast("long") if not name.startswith("_") else F.expr(sql)
                                 for name, sql in step.items()})
    return docs.drop("_words", "_lines", "_windows", "_sorted", "_starts")


def compiled(rules: tuple[Rule, ...] = RULES) -> dict[str, Column]:
    """One boolean column per rule: true if the text breaks it."""
    return {f"fails_{r.name}": ~(F.col(r.part) / F.greatest(F.col(r.whole), F.lit(1))).between(r.low, r.high)
            for r in rules}


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures, one ``fails_`` column per rule and the verdict for each row of ``docs (doc_id, text)``.

    ``base_failed`` marks texts under 50 words and texts of which more than
    half the words repeat; ``kept`` is true if neither that nor any rule
    fails.  Null, empty and blank texts have no words and are not kept.
    Every row is judged by itself, repeated rows alike; other columns are
    ignored; an empty table gives an empty result.
    """
    judged = _judged(measures(docs.select("doc_id", "text")), rules)
    return judged.drop("text")


def _judged(measured: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    failed = compiled(rules)
    base = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    judged = measured.select("*", F.expr(base).alias("base_failed"), *[c.alias(k) for k, c in failed.items()])
    return judged.withColumn("kept", ~F.expr(" or ".join(["base_failed", *failed])))


def passing_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is kept.

    The verdict filters as a generator of one row or none: a plain filter
    would be moved below the projections and repeat their work in itself.
    """
    judged = _judged(measures(docs.select(F.struct("*").alias("_row"), "text")), rules)
    return judged.select("_row", F.explode(F.expr("case when kept then array(true) end"))).select("_row.*")
