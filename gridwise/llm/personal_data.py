"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks (digit counts, checksums, ranges) give the
proven spans.  People also write ``name [at] example [dot] org``, phone
numbers without ``+`` or cards with dots.  Wider patterns propose such spans,
overlapping ones included, and boosted trees judge them by format and
context: how many digits and groups, what the last group looks like, whether
a telling word stands before.  The trees learn from all proposed spans of the
corpus which formats mostly belong to proven ones; the mark that sets the
proven ones apart is not among the features.  Thresholds are calibrated on
documents that the trees did not see.

Everything on the executors is SQL expressions within a row.  The only data
that reaches the driver is a table of counts, one row for each combination of
feature values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.boosting import calibrated_threshold, fit_trees, tree_value, trees_sql


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    ``hint`` is a cheap test that every text with a match passes; ``check``
    is SQL over the match ``x``.  ``wide`` proposes further spans,
    which ``plausible`` describes in the same way; ``cues`` are words that
    stand before such data.
    """
    name: str
    hint: str
    strict: str
    check: str
    wide_hint: str
    wide: str
    plausible: str
    cues: str


_DIGITS = "char_length(regexp_replace(x.m, '[^0-9]', ''))"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_LOCAL = "[A-Za-z0-9._%+-]"
#: In the order in which spans of one start are listed.  A match starts where the last one ended or a word begins:
#: other places inside a word cannot start one, and trying them would take quadratic time on very long words.
KINDS = (
    Kind("email", "@[A-Za-z0-9-]+[.]",
         rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true",
         r"@|[\[(]at[\])]",
         rf"(?<!{_LOCAL}){_LOCAL}++(?:@| ?[\[(]at[\])] ?)[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)*+",
         r"x.m rlike r'(?:@|at[\])]).*(?:\.|dot)'", "mail|contact|write|correo|schreib"),
    Kind("ip", "[0-9][.][0-9]+[.][0-9]",
         r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"x.m rlike r'^(?:{_BYTE}\.){{3}}{_BYTE}$'",
         r"[0-9]\[?[.]\]?[0-9]+\[?[.]\]?[0-9]",
         r"(?<![0-9.])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9])",
         rf"regexp_replace(x.m, r'[\[\]]', '') rlike r'^(?:{_BYTE}\.){{3}}{_BYTE}$'", "ip|host|server|address|adres"),
    Kind("card", "(?:[0-9][ -]?){12}",
         "[0-9](?:[ -]?+[0-9])++", f"{_DIGITS} between 12 and 19 and luhn_check(regexp_replace(x.m, '[^0-9]', ''))",
         "(?:[0-9][ ./-]{0,2}){12}",
         "(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){11,18}(?![0-9])",
         "luhn_check(regexp_replace(x.m, '[^0-9]', ''))", "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", "[+][0-9]",
         "[+][0-9][ ().0-9-]+[0-9]", f"{_DIGITS} between 9 and 15",
         "(?:[0-9][ ().-]{0,2}){9}",
         "(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?![0-9])",
         f"{_DIGITS} between 9 and 15", "phone|tel|call|fax|mobil|llam|appel|anruf"),
)
#: Whole numbers of few values: 4 kinds x 20 x 7 x 7 x 2 x 2 x 2 combinations at most.
FEATURES = {
    "digits": f"least({_DIGITS}, 19)",
    "parts": "least(size(regexp_extract_all(x.m, '[A-Za-z0-9]+', 0)), 6)",
    "last_part": "least(char_length(regexp_extract(right(x.m, 8), '([A-Za-z0-9]+)[^A-Za-z0-9]*$', 1)), 6)",
    "cue": "int(x.before rlike '(?i){kind.cues}')",
    "glued": "int(x.before rlike '[A-Za-z0-9_]$')",
    "plausible": "int({kind.plausible})",
}
#: Least share of proven spans among those of one calibrated score.
SHARE = 0.5
#: Characters before a span in which telling words are looked for.
CONTEXT = 30


def _matches(pattern: str, hint: str) -> str:
    """SQL for all matches in ``_text``, in order: start and end in characters, the text and what is before.

    Spark gives matches without places, so those follow from the lengths of the matches and of the gaps between them.
    """
    none = "cast(array() as array<struct<start:int,stop:int,m:string,before:string>>)"
    pairs = (f"filter(zip_with(regexp_extract_all(_text, r'{pattern}', 0), split(_text, r'{pattern}', -1), "
             "(m, gap) -> struct(m, gap)), x -> x.m is not null)")
    start = "a.at + char_length(x.gap)"
    step = (f"named_struct('at', {start} + char_length(x.m), 'found', array_append(a.found, named_struct("
            f"'start', {start}, 'stop', {start} + char_length(x.m), 'm', x.m, 'before', right(x.gap, {CONTEXT}))))")
    return (f"case when _text rlike r'{hint}' then aggregate({pairs}, named_struct('at', 0, 'found', {none}), "
            f"(a, x) -> {step}, a -> a.found) else {none} end")


def _proven_and_proposed(docs: DataFrame) -> DataFrame:
    """``doc_id``, proven spans and proposed ones with their features, each as an array over all kinds."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    strict, wide = {}, {}
    for number, kind in enumerate(KINDS):
        strict[f"_s{number}"] = (f"transform(filter({_matches(kind.strict, kind.hint)}, x -> {kind.check}), "
                                 f"x -> struct(x.start, {number} as kind, x.stop))")
        features = ", ".join(f"{sql.replace('{kind.cues}', kind.cues).replace('{kind.plausible}', kind.plausible)} as {name}"
                             for name, sql in FEATURES.items())
        wide[f"_w{number}"] = (f"transform({_matches(kind.wide, kind.wide_hint)}, "
                               f"x -> struct(x.start, {number} as kind, x.stop, {features}))")
    found = docs.withColumns({name: F.expr(sql) for name, sql in (strict | wide).items()})
    return found.selectExpr("doc_id", "_text", f"array_sort(concat({', '.join(strict)})) proven",
                            f"concat({', '.join(wide)}) proposed")


_MEETS = "p.start < x.stop and p.stop > x.start"
_NAMES = f"array({', '.join(repr(kind.name) for kind in KINDS)})"
#: The text with each span replaced by its kind; spans that overlap become one.
_REDACTED = ("aggregate(array_sort(concat(proven, learnt)), struct(0 as at, '' as done), (a, s) -> struct(greatest(a.at, s.stop) as at, "
             "case when s.start < a.at then a.done else concat(a.done, substring(_text, a.at + 1, s.start - a.at), "
             f"'[', {_NAMES}[s.kind], ']') end as done), a -> a.done || substring(_text, a.at + 1))")


def span_counts(found: DataFrame) -> DataFrame:
    """Proposed spans by kind and features: how many, and how many of them are proven, in two parts of the documents."""
    spans = (found.where("size(proposed) > 0")
             .selectExpr("coalesce(pmod(xxhash64(doc_id), 5) = 0, false) held_out",
                         f"explode(transform(proposed, x -> struct(x, exists(proven, p -> p.kind = x.kind and {_MEETS}) as known))) s"))
    return (spans.groupBy("s.x.kind", *[f"s.x.{name}" for name in FEATURES])
            .agg(*[F.count_if(F.expr(test)).alias(name) for name, test in (
                ("n", "not held_out"), ("known", "not held_out and s.known"),
                ("n_held", "held_out"), ("known_held", "held_out and s.known"))]))


def learn_spans(found: DataFrame) -> str:
    """SQL that tells whether a proposed span ``x`` is personal data, learnt from all of them."""
    rows = np.array([tuple(r) for r in span_counts(found).orderBy("kind", *FEATURES).collect()], np.int64)
    verdicts = []
    for number in range(len(KINDS)):
        own = rows[rows[:, 0] == number] if len(rows) else rows
        if len(own) and own[:, -3].sum():
            x, (n, known, n_held, known_held) = own[:, 1:-4], own[:, -4:].T
            trees = fit_trees(x, n, known)
            limit = calibrated_threshold(sum(tree_value(tree, x) for tree in trees), n_held, known_held, SHARE)
            if np.isfinite(limit):
                score = trees_sql(trees, [f"x.{name}" for name in FEATURES])
                # The sum may differ in its last bits from the one that set the limit.
                verdicts.append(f"when x.kind = {number} then {score} >= {limit - 1e-9!r}d")
    return f"case {' '.join(verdicts)} else false end" if verdicts else "false"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs (doc_id, text)``, and the text without them.

    ``proven`` holds the spans of the strict patterns and ``learnt`` those
    that the trees add where no proven one is; both are arrays of ``(start,
    kind, stop)`` by start, in characters with ``stop`` exclusive, and
    ``kind`` is an index into ``KINDS``.  ``redacted`` has ``[email]``,
    ``[ip]``, ``[card]`` or ``[phone]`` in place of each span.

    Null and empty texts have no spans.  Repeated rows give repeated results
    and other columns are ignored.  A corpus without proven spans of a kind
    gets no learnt ones of it; an empty table gives an empty result.
    """
    found = _proven_and_proposed(docs)
    keep = f"not exists(proven, p -> {_MEETS}) and {learn_spans(found)}"
    return (found.selectExpr("doc_id", "_text", "proven", f"array_sort(transform(filter(proposed, x -> {keep}), "
                                                          "x -> struct(x.start, x.kind, x.stop))) learnt")
            .selectExpr("doc_id", "proven", "learnt", f"{_REDACTED} redacted"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Proven spans of every document counted by kind, their digest, and all spans as text."""
    listed = f"array_join(transform({{}}, s -> concat_ws(':', {_NAMES}[s.kind], s.start, s.stop)), ',')"
    counts = [f"cast(size(filter(proven, s -> s.kind = {k})) as bigint) n_{kind.name}" for k, kind in enumerate(KINDS)]
    return find_personal_data(docs).selectExpr(
        "doc_id", *counts, f"sha2({listed.format('proven')}, 256) base_sha256",
        f"{listed.format('array_sort(concat(proven, learnt))')} spans")
